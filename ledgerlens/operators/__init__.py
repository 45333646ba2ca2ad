"""DataFrame operators: audit aggregates, panels, analytics, data quality, reconciliation, billing, graph, models."""
