"""Column-level helpers: missing values, returns, bins, signals and statistics."""
