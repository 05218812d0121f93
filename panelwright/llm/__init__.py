"""Prepare a text corpus for training a language model: filter, deduplicate, decontaminate, mix, shard and archive it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column (for web pages: ``page_id``, ``url``
and ``html``) and return it with result columns added. Other input columns pass through unchanged, unless they
share a name with a result column, in which case they are overwritten. Empty input produces empty output.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so losing an executor
only requires rerunning its tasks.
"""
