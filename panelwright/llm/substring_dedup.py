"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a word window is the smallest hash among its n-grams, so identical windows always share a
minimiser and adjacent windows usually do. Consecutive windows with the same minimiser form a super-k-mer,
which is shuffled to the minimiser's bucket as a single string. This shuffles about three copies of the text
instead of one copy per word in the window. Sorting the windows in each bucket then finds the exact duplicates.

Adapted from disk-based k-mer counters (Deorowicz et al., "KMC 2", 2015), with words in place of bases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm import parcels
from panelwright.llm.frames import (
    deterministic_uniform,
    aggregate_by_key,
    stage,
    make_text_udf,
    total_text_bytes,
    with_lookup,
)
from panelwright.llm.texts import (
    TokenizedTexts,
    run_start_mask,
    iter_chunks,
    expand_run_lengths,
    ngram_hashes,
    mix64,
    offsets,
    duplicate_mask,
    sliding_reduce,
)

BLOCK_BYTES = 4 << 20
SAMPLE_BYTES = 8 << 20
FREQUENT_COUNT = 8
MAX_FREQUENT_RUNS = 200_000

# ``windows`` consecutive windows of one row, the first beginning at word offset ``start``.
SUPER_KMER = np.dtype(
    [
        ("doc", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("is_repeat", "?"),
    ]
)
SPANS = "doc long, text_hash long, start int, stop int"

_LAST_ID = np.iinfo(np.int64).max
_NO_MINIMISER = np.iinfo(np.uint64).max
_WORD_AND_GAP = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, minimiser_words: int = 4
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII whitespace and compared
    without normalisation. Duplicates are detected in the original input, not in the text left after removal.
    Adds ``n_words``, ``n_removed`` and ``kept_text``, which preserves the whitespace after each retained word.

    Null text is treated as empty, and no words are removed from text shorter than the window. Null ids sort last.
    Rows that share an id are ordered by position only, so duplicate rows are not deduplicated against each other.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("A window and a minimiser need at least one word each.")
    ngram_size = min(minimiser_words, window)
    total_bytes = total_text_bytes(documents)
    mean_windows = (window - ngram_size + 2) / 2
    num_buckets = parcels.bucket_count(
        documents.sparkSession, total_bytes * (1 + (window - 1) / mean_windows)
    )
    partitioning = _Partitioning(
        window,
        ngram_size,
        _find_frequent_ngrams(documents, ngram_size, total_bytes),
        num_buckets,
    )

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc")
    text_hash = F.xxhash64("text").alias("text_hash")
    packed = documents.select(doc_id, text_hash, "text").mapInArrow(
        partitioning.pack, parcels.PARCELS
    )
    spans = stage(
        parcels.shuffle_by_bucket(packed).mapInArrow(partitioning.repeated_spans, SPANS)
    )
    keyed_spans = spans.withColumn("key", F.struct("doc", "text_hash"))
    spans_by_row = aggregate_by_key(
        keyed_spans, "key", F.collect_set(F.array("start", "stop")).alias("spans")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    return with_lookup(
        documents,
        F.struct(doc_id, text_hash),
        spans_by_row,
        lambda match: remove_spans_udf("text", match["spans"]),
    )


def _find_frequent_ngrams(
    documents: DataFrame, ngram_size: int, total_bytes: int
) -> np.ndarray:
    """Return hashes of n-grams that would cause bucket skew as minimisers. They affect partitioning, never results."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_chunks(batch["text"], BLOCK_BYTES):
                ngrams, counts = np.unique(
                    ngram_hashes(TokenizedTexts.of(texts).hashes(), ngram_size),
                    return_counts=True,
                )
                yield pa.record_batch({"run": ngrams.view(np.int64), "n": counts})

    sample = documents.filter(
        deterministic_uniform("doc_id", "text") < SAMPLE_BYTES / max(total_bytes, 1)
    ).select("text")
    counts = (
        sample.mapInArrow(count_ngrams, "run long, n long")
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
    )
    frequent = (
        counts.filter(F.col("n") >= FREQUENT_COUNT)
        .orderBy(F.desc("n"), "run")
        .limit(MAX_FREQUENT_RUNS)
    )
    return frequent.toArrow()["run"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _Partitioning:
    window: int
    run_words: int
    frequent_runs: np.ndarray
    buckets: int

    def _routes(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each window's partition key: its minimiser, or its own hash if all of its n-grams are frequent."""
        hashes = tokens.hashes()
        ngrams = ngram_hashes(hashes, self.run_words)
        is_frequent = pc.is_in(pa.array(ngrams), pa.array(self.frequent_runs)).to_numpy(
            zero_copy_only=False
        )
        minimisers = sliding_reduce(
            np.where(is_frequent, _NO_MINIMISER, ngrams),
            self.window - self.run_words + 1,
            np.minimum,
        )
        return np.where(
            minimisers == _NO_MINIMISER, ngram_hashes(hashes, self.window), minimisers
        )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into super-k-mers and assign them to buckets.

        A super-k-mer with an earlier occurrence in the same block is a known duplicate. It is sent to an arbitrary
        bucket without its string, so passages shared by much of the corpus do not cause skew.
        """
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"], BLOCK_BYTES):
                texts_by_key = dict(
                    zip(
                        zip(
                            batch["doc"][rows].to_pylist(),
                            batch["text_hash"][rows].to_pylist(),
                        ),
                        texts,
                    )
                )
                row_keys = np.array(list(texts_by_key))
                tokens = TokenizedTexts.of(list(texts_by_key.values()))
                text_idx, word_idx = tokens.windows(self.window)
                partition_keys = self._routes(tokens)[word_idx]
                run_starts = np.flatnonzero(
                    run_start_mask(partition_keys) | run_start_mask(text_idx)
                )
                text_idx = text_idx[run_starts]
                word_idx = word_idx[run_starts]

                kmers = np.zeros(len(run_starts), SUPER_KMER)
                kmers["doc"], kmers["text_hash"] = row_keys[text_idx].T
                kmers["start"], kmers["windows"] = word_idx - tokens.bounds[
                    text_idx
                ], np.diff(run_starts, append=len(partition_keys))
                strings = tokens.runs(
                    word_idx, word_idx + kmers["windows"] + self.window - 1
                )
                kmers["is_repeat"] = repeat_mask = _has_earlier_occurrence(
                    strings, kmers["doc"], kmers["start"]
                )
                partition_keys = np.where(
                    repeat_mask,
                    mix64((kmers["doc"] + text_idx).view(np.uint64)),
                    partition_keys[run_starts],
                )
                strings = [
                    b"" if is_repeat else string
                    for string, is_repeat in zip(strings, repeat_mask.tolist())
                ]
                yield parcels.pack(partition_keys, self.buckets, kmers, strings)

    def repeated_spans(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered_kmers = np.zeros(0, SUPER_KMER)
        buffered_strings = []
        for chunk, strings, is_complete in parcels.unpack_buckets(batches, SUPER_KMER):
            known_repeats = chunk[chunk["is_repeat"]]
            yield self._spans(
                known_repeats, known_repeats["start"], known_repeats["windows"]
            )
            kmers = np.concatenate([buffered_kmers, chunk[~chunk["is_repeat"]]])
            tokens = TokenizedTexts.of([*buffered_strings, strings])
            bounds = offsets(kmers["windows"] + self.window - 1)
            if is_complete:
                yield self._repeated_windows(kmers, tokens, bounds)
                buffered_kmers, buffered_strings = kmers[:0], []
            else:
                repeat_mask = _has_earlier_occurrence(
                    tokens.runs(bounds[:-1], bounds[1:]), kmers["doc"], kmers["start"]
                )
                yield self._spans(
                    kmers[repeat_mask],
                    kmers["start"][repeat_mask],
                    kmers["windows"][repeat_mask],
                )
                remaining_idx = np.setdiff1d(
                    np.unique(kmers, return_index=True)[1], np.flatnonzero(repeat_mask)
                )
                buffered_kmers = kmers[remaining_idx]
                buffered_strings = tokens.runs(
                    bounds[remaining_idx], bounds[remaining_idx + 1]
                )

    def _repeated_windows(
        self, kmers: np.ndarray, tokens: TokenizedTexts, bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Return a bucket's duplicate spans, finding candidate windows by hash and verifying them by content."""
        kmer_idx, window_offset = expand_run_lengths(kmers["windows"])
        word_idx = bounds[kmer_idx] + window_offset
        candidates = np.flatnonzero(
            duplicate_mask(ngram_hashes(tokens.hashes(), self.window)[word_idx])
        )
        kmer_idx, start, word_idx = (
            kmer_idx[candidates],
            kmers["start"][kmer_idx[candidates]] + window_offset[candidates],
            word_idx[candidates],
        )
        repeat_mask = _has_earlier_occurrence(
            tokens.runs(word_idx, word_idx + self.window), kmers["doc"][kmer_idx], start
        )

        kmer_idx = kmer_idx[repeat_mask]
        start = start[repeat_mask]
        run_starts = np.flatnonzero(
            run_start_mask(kmer_idx) | run_start_mask(start - np.arange(len(start)))
        )
        return self._spans(
            kmers[kmer_idx[run_starts]],
            start[run_starts],
            np.diff(run_starts, append=len(start)),
        )

    def _spans(
        self, kmers: np.ndarray, start: np.ndarray, window_counts: np.ndarray
    ) -> pa.RecordBatch:
        stop = start + window_counts + self.window - 1
        columns = [
            kmers["doc"].copy(),
            kmers["text_hash"].copy(),
            start.astype(np.int32),
            stop.astype(np.int32),
        ]
        return pa.record_batch(columns, ["doc", "text_hash", "start", "stop"])


def _has_earlier_occurrence(
    strings: Sequence[bytes], doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that also occur at a smaller (document id, start) position."""
    table = pa.table(
        {
            "string": pa.array(strings, pa.large_binary()),
            "doc": doc_ids.copy(),
            "start": starts.copy(),
        }
    )
    order = pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    ).to_numpy()
    is_run_start = run_start_mask(np.array(strings, object)[order])
    earliest_idx = order[is_run_start][np.cumsum(is_run_start) - 1]
    mask = np.zeros(len(order), bool)
    mask[order] = (doc_ids[order] != doc_ids[earliest_idx]) | (
        starts[order] != starts[earliest_idx]
    )
    return mask


def _remove_spans(
    texts: list[bytes], spans: list[list[list[int]] | None]
) -> Iterator[tuple]:
    def remove_from_text(
        text: bytes, text_spans: list[list[int]] | None
    ) -> tuple[int, int, str]:
        if not text_spans:
            return len(text.split()), 0, text.decode(errors="replace")
        words = _WORD_AND_GAP.findall(text)
        keep_mask = np.ones(len(words), bool)
        for start, stop in text_spans:
            keep_mask[start:stop] = False
        return (
            len(words),
            len(words) - keep_mask.sum(),
            b"".join(compress(words, keep_mask.tolist())).decode(errors="replace"),
        )

    return zip(*map(remove_from_text, texts, spans))
