"""tradelens: market and trading analytics as Spark DataFrame jobs.

The package turns order books, daily price history, account feeds and kill
reports into the reports a trader uses: how fast each item sells, what is
worth importing from a hub, what a basket costs, realized and unrealized
profit, where each region's hub lies and when a place is busy or quiet.

Layout:

* ``functions``  column expressions (rounding, guarded division, UTC time parts, text)
* ``sources``    table schemas, readers of landed files, the versioned store and sinks
* ``operators``  DataFrame-to-DataFrame steps, one module per subject
* ``plans``      the jobs: each reads the tables under a root folder and returns a DataFrame
* ``streaming``  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
