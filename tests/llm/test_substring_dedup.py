from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from panelwright.llm import parcels, substring_dedup
from panelwright.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def brute_force_substring_dedup(corpus: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (float("inf") if doc_key is None else doc_key, (text or "").encode().split())
        for doc_key, text in corpus
    ]
    first_seen = {}
    for doc_key, tokens in tokenized:
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            first_seen[ngram] = min(
                first_seen.get(ngram, (doc_key, start)), (doc_key, start)
            )
    results = []
    for (doc_id, _), (doc_key, tokens) in zip(corpus, tokenized):
        duplicate_starts = [
            s
            for s in range(len(tokens) - window + 1)
            if first_seen[tuple(tokens[s : s + window])] < (doc_key, s)
        ]
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                [token for pos, token in enumerate(tokens) if pos not in removed],
            )
        )
    return sorted(results, key=repr)


def outcome(result_df) -> list[tuple]:
    collected = rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    return sorted(((*row[:3], row[3].encode().split()) for row in collected), key=repr)


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    corpus = [(2, "x\na b  c\ny\tz"), (1, "a b c d"), (3, "A b c"), (4, "p q r p q r")]
    result_df = remove_repeated_passages(documents(spark, corpus), window=3)
    assert rows(result_df, "doc_id", "n_words", "n_removed", "kept_text") == [
        (1, 4, 0, "a b c d"),
        (2, 6, 3, "x\ny\tz"),
        (3, 3, 0, "A b c"),
        (4, 6, 3, "p q r "),
    ]


@pytest.mark.parametrize(("window", "vocabulary"), [(20, 50_000), (6, 3), (1, 900)])
@pytest.mark.parametrize("portion_bytes", [parcels.PORTION_BYTES, 500])
def test_matches_brute_force(spark, monkeypatch, window, vocabulary, portion_bytes):
    monkeypatch.setattr(parcels, "PORTION_BYTES", portion_bytes)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3_000)
    rng = random.Random(window)
    passages = [words(rng, length, vocabulary) for length in (19, 20, 21, 60)]
    corpus = []
    for doc_id in rng.sample(range(-50, 500), 90):
        tokens = words(rng, rng.randrange(70), vocabulary)
        insert_at = rng.randrange(len(tokens) + 1)
        corpus.append(
            (
                doc_id,
                rng.choice(" \n\t").join(
                    tokens[:insert_at] + rng.choice(passages) + tokens[insert_at:]
                ),
            )
        )
    long_text = " ".join(words(rng, 9_000, vocabulary) * 2)
    min_id_row = min(corpus)
    corpus += [
        *make_edge_case_rows(1_000),
        min_id_row,
        corpus[0],
        (corpus[1][0], corpus[2][1]),
        (None, corpus[3][1]),
        (None, None),
    ]
    corpus += [(600, long_text), (601, "again " * 100)]
    assert outcome(
        remove_repeated_passages(documents(spark, corpus), window)
    ) == brute_force_substring_dedup(corpus, window)


def test_boilerplate_line_does_not_cause_bucket_skew(spark):
    rng = random.Random(1)
    boilerplate = words(rng, 18)
    corpus = [
        (doc_id, " ".join(words(rng, 3) + boilerplate + words(rng, 3)))
        for doc_id in range(2_000)
    ]
    frequent_ngrams = substring_dedup._find_frequent_ngrams(
        documents(spark, corpus), 4, total_bytes=1
    )
    batch = pa.record_batch(
        {
            "doc": range(2_000),
            "text_hash": range(2_000),
            "text": [text for _, text in corpus],
        }
    )
    packed = substring_dedup._Partitioning(20, 4, frequent_ngrams, buckets=32).pack(
        iter([batch])
    )
    bucket_sizes = [
        len(strings)
        for _, strings, _ in parcels.unpack_buckets(packed, substring_dedup.SUPER_KMER)
    ]
    assert len(bucket_sizes) == 32 and max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


def test_empty_table(spark):
    result_df = remove_repeated_passages(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text"]
        and not result_df.collect()
    )


def test_preserves_extra_columns(spark):
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, [(1, "a a")]), "n_removed"), window=1
    )
    assert_conflicting_columns_preserved(result_df)
    assert rows(result_df, "n_removed") == [(1,)]
