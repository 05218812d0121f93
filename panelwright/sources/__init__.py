"""Data sources: stored tables, the statistics API, archived API responses and record files."""
