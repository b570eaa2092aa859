"""The star schema: dimensions, facts and aggregates derived from the sources."""
