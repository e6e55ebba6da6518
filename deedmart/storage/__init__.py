"""Storage layer: per-run scratch tables and versioned Parquet tables with atomic commits."""
