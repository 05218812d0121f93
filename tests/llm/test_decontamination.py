from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from panelwright.llm import decontamination
from panelwright.llm.decontamination import drop_contaminated, find_contamination
from panelwright.llm.frames import stage
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import configured, get_physical_plan, rows, table

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    corpus: list[tuple], items: list[tuple], window: int, width: int, containment: float
) -> list[tuple]:
    def build_ngrams(tokens: list[bytes], length: int) -> list[list[bytes]]:
        return (
            [
                tokens[start : start + length]
                for start in range(max(len(tokens) - length, 0) + 1)
            ]
            if tokens
            else []
        )

    windows = [
        (item_id, len(ngram), build_ngrams(ngram, width))
        for item_id, text in items
        for ngram in build_ngrams(split(text), window)
    ]
    results = []
    for doc_id, text in corpus:
        tokens, hit_positions, matched_item_ids = split(text), set(), set()
        for item_id, length, shingles in windows:
            for start in range(len(tokens) - length + 1):
                n_matches = sum(
                    tokens[start + offset : start + offset + len(shingle)] == shingle
                    for offset, shingle in enumerate(shingles)
                )
                if n_matches >= math.ceil(containment * len(shingles)):
                    hit_positions |= set(range(start, start + length))
                    matched_item_ids |= {item_id} - {None}
        results.append(
            (
                doc_id,
                len(tokens),
                sorted(hit_positions),
                len(hit_positions),
                sorted(matched_item_ids),
                bool(hit_positions),
            )
        )
    return sorted(results, key=repr)


def outcome(result) -> list[tuple]:
    return sorted(
        rows(
            result,
            "doc_id",
            "n_words",
            "hit_words",
            "n_hit",
            "item_ids",
            "contaminated",
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    ("window", "width", "containment", "vocabulary", "broadcast_bytes"),
    [(10, 5, 1.0, 50_000, 10**6), (6, 2, 1.0, 3, 0), (10, 3, 0.5, 50_000, 10**6)],
)
def test_matches_brute_force(
    spark, window, width, containment, vocabulary, broadcast_bytes
):
    rng = random.Random(width)
    passages = [words(rng, length, vocabulary) for length in (4, 5, 9, 10, 11, 25)] + [
        ["lone"],
        ["a", "pair"],
    ]
    items = [
        (item_id, " ".join(passage)) for item_id, passage in enumerate(passages, 7)
    ]
    items += [
        (1, items[5][1]),
        items[3],
        (None, "without any id"),
        (2, None),
        (3, "?!"),
        (4, "É é"),
    ]
    corpus = []
    for doc_id in range(50):
        passage = apply_random_edits(rng, rng.choice(passages), rng.randrange(2))[
            rng.randrange(2) :
        ]
        padding = [words(rng, rng.randrange(6), vocabulary) for _ in range(2)]
        corpus.append(
            (
                doc_id,
                rng.choice([" ", ", ", "-\n"])
                .join(padding[0] + passage + padding[1])
                .title(),
            )
        )
    corpus += [
        *make_edge_case_rows(100),
        (60, items[5][1]),
        (60, items[5][1]),
        (60, "clean"),
        (None, "Without any ID."),
    ]
    corpus += [
        (61, "é é"),
        (62, "É_é"),
        (63, " ".join(words(rng, 1_500) + passages[4])),
    ]
    benchmark = table(spark, items, ITEMS_SCHEMA)
    result = find_contamination(
        documents(spark, corpus), benchmark, window, width, containment, broadcast_bytes
    )
    assert outcome(result) == brute_force_contamination(
        corpus, items, window, width, containment
    )


def test_out_of_order_shingles_do_not_match(spark):
    corpus = documents(spark, [(1, "b c a b"), (2, "x a b c"), (3, "a b")])
    clean_df = drop_contaminated(
        with_conflicting_columns(corpus),
        table(spark, [(1, "a b c")], ITEMS_SCHEMA),
        3,
        shingle_words=2,
    )
    assert rows(clean_df, "doc_id") == [(1,), (3,)]
    assert_conflicting_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert not find_contamination(
        documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).collect()
    result = find_contamination(
        with_conflicting_columns(documents(spark, [(1, "a")]), "n_hit"),
        table(spark, [], ITEMS_SCHEMA),
    )
    assert outcome(result) == [(1, 1, [], 0, [], False)]
    assert_conflicting_columns_preserved(result)


def test_tokenisation_splits_on_separators_and_lowercases_only_ascii(spark):
    # Synthetic texts, including letters whose lowercase form is ASCII or context-dependent.
    characters = [
        *map(chr, range(256)),
        "\u0130",
        "\u212a",
        "\u03a3",
        "\u2028",
        "日",
        "🙂",
    ]
    corpus = [
        (doc_id, f"One{character}TWO") for doc_id, character in enumerate(characters)
    ]
    corpus += [
        *make_edge_case_rows(1_000),
        (None, "one two"),
        (None, None),
        corpus[0],
        (0, "clean"),
    ]
    items = list(
        enumerate(
            [
                "one two",
                "oneKtwo",
                "oneitwo",
                "oneétwo",
                "one\u03c3two",
                "ONE🙂two",
                None,
                "",
            ]
        )
    )
    result = find_contamination(
        documents(spark, corpus), table(spark, items, ITEMS_SCHEMA)
    )
    assert outcome(result) == brute_force_contamination(corpus, items, 10, 5, 1.0)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_hash_collisions_do_not_cause_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(xxhash64(*columns), F.lit(2))
    )
    rng = random.Random(1)
    corpus = [(doc_id, " ".join(words(rng, 9, 3))) for doc_id in range(40)]
    items = [(1, "w0 w1 w2 w0 w1"), (2, "w2 w2")]
    result = find_contamination(
        documents(spark, corpus),
        table(spark, items, ITEMS_SCHEMA),
        4,
        3,
        1.0,
        broadcast_bytes,
    )
    assert outcome(result) == brute_force_contamination(corpus, items, 4, 3, 1.0)


@pytest.mark.parametrize(
    ("broadcast_bytes", "join_key"), [(10**6, "code"), (0, "slot")]
)
def test_corpus_is_tokenised_without_regex_ranges_and_prefiltered_by_hash(
    spark, monkeypatch, broadcast_bytes, join_key
):
    def capture_plan_and_stage(df, *path):
        plans.append(get_physical_plan(df))
        return stage(df, *path)

    plans = []
    corpus = documents(spark, [(1, "a b c")])
    benchmark = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    monkeypatch.setattr(decontamination, "stage", capture_plan_and_stage)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_contamination(corpus, benchmark, broadcast_bytes=broadcast_bytes)
    [scan_plan] = [plan for plan in plans if "posexplode" in plan]
    assert re.findall(r"BroadcastHashJoin \[(\w+)#\d+L\]", scan_plan) == [join_key]
    assert scan_plan.count("concat_ws") == 1
    for plan in (scan_plan, get_physical_plan(result)):
        [separators] = re.findall(r"\[\^(\S+)\]\+", plan)
        assert "-" not in separators
