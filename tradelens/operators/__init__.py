"""DataFrame-to-DataFrame steps, one module per subject: catalog, history, books,
routes, portfolio, hubs, activity, reports, refresh and validation."""
