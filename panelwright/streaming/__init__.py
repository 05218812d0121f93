"""Structured Streaming jobs that keep stored tables up to date.

These jobs do not set a watermark: revisions arrive weeks after publication and must still be
applied, so results do not depend on arrival order or batching. State therefore grows with the
number of keys, and large deployments should use Spark's RocksDB state store.
"""
