"""Statistical models. Spark scans the full data; only fixed-size aggregates and weights reach the driver."""
