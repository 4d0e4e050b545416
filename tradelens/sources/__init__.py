"""Table schemas and readers, landed-file readers, the versioned store and sinks."""
