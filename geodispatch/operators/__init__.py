"""DataFrame operators not built into Spark: spatial and fuzzy joins, skew-tolerant sequence operations, graph searches."""
