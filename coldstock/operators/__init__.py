"""DataFrame-to-DataFrame operators: gates, cleaning, fact, dimensions, analytics."""
