"""Statistical models on the silver layer. Each is fitted on aggregates, so iterations never rescan the orders."""
