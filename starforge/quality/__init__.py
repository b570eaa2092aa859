"""Source data quality checks, and reconciliation across the sources and warehouse layers."""
