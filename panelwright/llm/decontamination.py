"""Detect benchmark passages in a corpus with a prefix-filtered set similarity join, using only DataFrame operations.

Each window of a benchmark item is a set of shingles at fixed offsets. A document that contains the required fraction
of them must contain at least one shingle from the window's prefix: its k + 1 rarest shingles, where k may be missing
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only prefixes are therefore joined with
the corpus. Length and position filters prune the candidate alignments, and the remaining candidates are verified.

The corpus is shingled once and prefiltered by hash to the few shingles that may also be in the benchmark. All later
steps compare those shingles as text, so a hash collision alone never causes a false positive.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    unused_column_name,
    aggregate_by_key,
    stage,
    text_bytes,
    with_lookup,
)
from panelwright.storage.workspace import new_scratch_path, scratch_scope

# All non-alphanumeric ASCII characters. Java regex uses a lookup table for listed characters but tests ranges in turn.
SEPARATORS = "".join(
    rf"\x{code_point:02X}" for code_point in range(128) if not chr(code_point).isalnum()
)
WORD = f"[^{SEPARATORS}]+"
BROADCAST_BENCHMARK_BYTES = 2 << 20
SIEVE_SLOTS = 1 << 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_BENCHMARK_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. Only A to Z are lowercased; a word is a run of ASCII letters, digits and
    non-ASCII characters. A window is ``window`` consecutive words of an item, or the whole item if shorter. It matches
    where a document has at least a ``containment`` fraction of its shingles at their offsets; 1 requires every word.
    Tables derived from the benchmark are broadcast if its text totals at most ``broadcast_bytes``, otherwise shuffled.

    Adds ``n_words``, ``hit_words`` (sorted 0-based positions), ``n_hit``, ``item_ids`` (sorted) and ``contaminated``.

    Null text is treated as empty in both inputs. Item ids are deduplicated, and an item with a null id flags words
    but is not listed. Each row is evaluated on its own text, so null and duplicate document ids are safe.
    """
    hits = _find_contamination_hits(
        documents, benchmark, window, shingle_words, containment, broadcast_bytes
    )
    key_column = unused_column_name(documents)
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")

    def build_result(match: Column) -> Column:
        hit_words, item_ids = (
            F.coalesce(match[name], F.array()) for name in ("hit_words", "item_ids")
        )
        return F.struct(
            hit_words.alias("hit_words"),
            F.size(hit_words).cast("long").alias("n_hit"),
            item_ids.alias("item_ids"),
            match.isNotNull().alias("contaminated"),
        )

    keyed_df = documents.withColumns({key_column: _row_key(), "n_words": n_words})
    return with_lookup(keyed_df, F.col(key_column), hits, build_result).drop(key_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    hits = _find_contamination_hits(
        documents, benchmark, window, shingle_words, containment, broadcast_bytes
    )
    contaminated_keys = broadcast_if_small(hits.select("key"))
    return documents.join(
        contaminated_keys, _row_key() == contaminated_keys["key"], "left_anti"
    )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    # Fast path: on pure ASCII text, Spark's built-in lower() gives the same result and is much cheaper.
    lowercase_text = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(ascii_lower(text))
    return F.regexp_extract_all(lowercase_text, F.lit(WORD), 0)


def _explode_ngrams(rows: DataFrame, width: int, position_column: str) -> DataFrame:
    """Explode the ``words`` array into one row per n-gram of ``width`` words. Shorter arrays are kept whole."""
    max_start = F.greatest(F.size("words") - width, F.lit(0))
    exploded_df = rows.withColumn(
        position_column, F.explode(F.sequence(F.lit(0), max_start))
    )
    return exploded_df.withColumn(
        "words", F.slice("words", F.col(position_column) + 1, width)
    )


def _find_contamination_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    shingle_words: int,
    containment: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``item_ids`` for each contaminated row."""
    if window < 1 or shingle_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Windows and shingles need at least one word, and the containment must lie in (0, 1]."
        )
    spark = documents.sparkSession
    benchmark_bytes = benchmark.agg(F.sum(text_bytes())).first()[0] or 0
    use_broadcast = benchmark_bytes <= broadcast_bytes
    maybe_broadcast = F.broadcast if use_broadcast else lambda df: df

    result_path = new_scratch_path(spark, "hits")
    with scratch_scope(spark):
        items = benchmark.select("item_id", _words().alias("words")).filter(
            F.size("words") > 0
        )
        item_windows = _explode_ngrams(items, window, "start").select(
            "item_id", "words"
        )
        windows = stage(
            item_windows.select("words")
            .distinct()
            .withColumn("window", F.monotonically_increasing_id())
        )
        window_shingles = stage(
            _window_shingles(windows, shingle_words, Fraction(str(containment)))
        )
        doc_shingles = _document_shingles(documents, window_shingles)
        doc_shingles, join_key = (
            (doc_shingles, "code")
            if use_broadcast
            else (_apply_bloom_filter(doc_shingles, window_shingles), "shingle")
        )
        vocabulary = maybe_broadcast(
            aggregate_by_key(window_shingles, join_key, F.count("*")).select(join_key)
        )
        matches = stage(doc_shingles.join(vocabulary, join_key).drop("code"))

        occurrences = _verify_alignments(
            _find_candidate_alignments(matches, window_shingles, maybe_broadcast),
            matches,
            window_shingles,
            maybe_broadcast,
        )
        window_item_ids = (
            item_windows.join(windows, "words").select("window", "item_id").distinct()
        )
        occurrences_by_key = occurrences.join(
            maybe_broadcast(window_item_ids), "window"
        ).groupBy("key")
        spans = F.collect_set(F.struct("start", "width"))
        positions = F.transform(
            spans,
            lambda span: F.sequence(span["start"], span["start"] + span["width"] - 1),
        )
        hits = occurrences_by_key.agg(
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return stage(hits, result_path)


def _window_shingles(
    windows: DataFrame, shingle_words: int, containment: Fraction
) -> DataFrame:
    """Return each window's shingles and their offsets, with its shingle count and the number required for a match."""
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1)).cast("long")
    n_required = F.ceil(n_shingles * containment.numerator / containment.denominator)
    windows_with_counts = windows.withColumns(
        {"width": F.size("words"), "shingles": n_shingles, "required": n_required}
    )
    return (
        _explode_ngrams(windows_with_counts, shingle_words, "offset")
        .withColumns(
            {"shingle": F.concat_ws(" ", "words"), "shingle_words": F.size("words")}
        )
        .withColumn("code", F.xxhash64("words"))
        .drop("words")
    )


def _document_shingles(documents: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return every corpus shingle with its position. Only very short benchmark items add extra shingle widths.

    ``code`` hashes the shingle's words. With a broadcast join on it, Spark only builds strings for shingles that match.
    """
    widths = sorted(
        row[0] for row in window_shingles.select("shingle_words").distinct().collect()
    ) or [1]
    tokenised_df = documents.select(_row_key().alias("key"), _words().alias("words"))
    # An inner explode would make Spark add a filter that tokenises every text a second time.
    exploded_df = tokenised_df.select(
        "key", "words", F.posexplode_outer("words").alias("position", "word")
    )
    spans = exploded_df.withColumn(
        "width", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
    )
    position = F.col("position")
    width = F.col("width")
    n_words = F.size("words")
    # xxhash64 skips nulls, so this equals the hash of the shingle's words as an array.
    next_words = (
        F.when(width > offset, F.get("words", position + offset))
        for offset in range(1, widths[-1])
    )
    shingle_hash = F.xxhash64("word", *next_words).alias("code")
    shingle = F.concat_ws(" ", F.slice("words", position + 1, width)).alias("shingle")
    return spans.filter(position + width <= n_words).select(
        "key", n_words.alias("n_words"), "position", shingle_hash, shingle
    )


def _apply_bloom_filter(
    doc_shingles: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Use a fixed-size Bloom filter to drop nearly all shingles absent from the benchmark before the shuffle."""
    slot = F.pmod(F.shiftright("code", 32), F.lit(SIEVE_SLOTS)).alias("slot")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(code, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = window_shingles.groupBy(slot).agg(F.bit_or(mask).alias("seen"))
    filtered_df = (
        doc_shingles.select("*", slot)
        .join(F.broadcast(bloom_filter), "slot")
        .filter(mask.bitwiseAND(F.col("seen")) == mask)
    )
    return filtered_df.select(*doc_shingles.columns)


def _find_candidate_alignments(
    matches: DataFrame,
    window_shingles: DataFrame,
    small: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Derive candidate window start positions from prefix shingle matches, keeping those that fit in the document."""
    frequencies = matches.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked_df = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rarity", F.row_number().over(rarest_first)
    )
    prefixes = ranked_df.filter("rarity <= shingles - required + 1 AND frequency > 0")

    candidates = matches.join(
        small(prefixes.select("shingle", "window", "width", "offset", "required")),
        "shingle",
    )
    alignments = candidates.withColumn("start", F.col("position") - F.col("offset"))
    in_bounds_df = alignments.filter(
        "width <= n_words AND start BETWEEN 0 AND n_words - width"
    )
    return in_bounds_df.select("key", "window", "start", "width", "required").distinct()


def _verify_alignments(
    alignments: DataFrame,
    matches: DataFrame,
    window_shingles: DataFrame,
    small: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep the alignments where the document has the required number of window shingles at their expected offsets."""
    expected_df = alignments.join(
        small(window_shingles.select("window", "offset", "shingle")), "window"
    )
    expected_df = expected_df.withColumn("position", F.col("start") + F.col("offset"))
    matched_df = expected_df.join(matches.distinct(), ["key", "position", "shingle"])
    return matched_df.groupBy(*alignments.columns).count().filter("count >= required")
