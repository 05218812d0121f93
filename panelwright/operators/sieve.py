"""Pre-filter a large table, before any shuffle, to the rows whose keys may occur in a smaller one.

A join shuffles both sides once the smaller one is too large to broadcast. A bitmap of hashed keys can be
broadcast at any key cardinality. More keys raise the false positive rate, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap takes at most BLOCKS rows of WORDS_PER_BLOCK 64-bit words: 16 MB.
BLOCKS = 2**17
WORDS_PER_BLOCK = 16


class KeyFilter:
    """A single-hash Bloom filter on the ``keys`` of ``wanted``. Filtered tables need the same key columns and types.

    A match depends only on the key, so rows that share a key are kept or dropped together, in every table.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]) -> None:
        key_hash = F.xxhash64(*keys)
        block_index = F.pmod(F.shiftright(key_hash, 32), F.lit(BLOCKS))
        word_index = F.pmod(F.shiftright(key_hash, 6), WORDS_PER_BLOCK)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
        )
        words = [
            F.expr(f"bit_or(if(_word = {index}, _bit, 0))")
            for index in range(WORDS_PER_BLOCK)
        ]
        bit_positions = wanted.select(
            block_index.alias("_block"),
            word_index.alias("_word"),
            bit_mask.alias("_bit"),
        )
        self._blocks = F.broadcast(
            bit_positions.groupBy("_block").agg(F.array(*words).alias("_words"))
        )
        self._passes = (block_index == F.col("_block")) & (
            F.get("_words", word_index.cast("int")).bitwiseAND(bit_mask) != 0
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return every row whose key is in ``wanted``, plus any false positives."""
        return rows.join(self._blocks, self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``candidates`` excludes. None of their keys are in ``wanted``."""
        return rows.join(self._blocks, self._passes, "left_anti")
