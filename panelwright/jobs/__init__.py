"""Batch jobs that write output: the full analysis pipeline, table loads, and incremental refreshes."""
