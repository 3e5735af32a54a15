"""DataFrame operators for archive indexing, maintenance, search, ranking and analysis."""
