"""Storage layer: shared scratch space, JSON and CSV exports, and Parquet tables with upsert support."""
