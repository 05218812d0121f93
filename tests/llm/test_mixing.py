from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelwright.llm import raking
from panelwright.llm.mixing import Margin, Mixture, infer_topic
from panelwright.llm.settings import mixing_margins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table

CORPUS_SCHEMA = "doc_id long, text string, source string, lang string"


def shares(token_counts: Counter) -> dict:
    return {name: count / token_counts.total() for name, count in token_counts.items()}


def test_sample_matches_all_three_target_margins(spark):
    rng = random.Random(0)
    corpus = []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "news", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        text = "word " * rng.randrange(20) + rng.choice(["License", "plain", "plain"])
        corpus.append((doc_id, text, source, lang))
    targets = [
        {"web": 0.4, "books": 0.35, None: 0.25},
        {"en": 0.5, "de": 0.5},
        {"legal": 0.25, "general": 0.75},
    ]
    margins = [
        Margin(column, target_shares)
        for column, target_shares in zip(["source", "lang", infer_topic()], targets)
    ]
    docs_df = table(spark, corpus, CORPUS_SCHEMA)
    marked_rows = rows(
        Mixture.fit(docs_df, margins, 0.35).mark(docs_df),
        "doc_id",
        "probability",
        "selected",
    )

    for axis, target in enumerate(targets):
        expected, sampled = Counter(), Counter()
        for (_, text, source, lang), (_, probability, selected) in zip(
            corpus, marked_rows
        ):
            category = (
                source if source in target else None,
                lang,
                "legal" if "License" in text else "general",
            )[axis]
            expected[category] += probability * len(text.split())
            sampled[category] += selected * len(text.split())
        assert shares(expected) == pytest.approx(target, abs=1e-5)
        assert shares(sampled) == pytest.approx(target, abs=0.025)
        assert expected.total() == pytest.approx(
            0.35 * sum(len(row[1].split()) for row in corpus)
        )


def test_keeps_all_of_undersized_source_and_drops_untargeted_source(spark, caplog):
    corpus = [
        (
            doc_id,
            "a b",
            ["big", "small", "other"][(doc_id >= 90) + (doc_id >= 95)],
            "en",
        )
        for doc_id in range(100)
    ]
    docs_df = table(spark, corpus, CORPUS_SCHEMA)
    mixture = Mixture.fit(
        docs_df, [Margin("source", {"big": 1, "small": 1, "absent": 5})], 0.9
    )
    assert dict(rows(mixture.mark(docs_df), "source", "probability")) == {
        "big": 0.5,
        "small": 1,
        "other": 0,
    }
    assert mixture.fits[0].expected == pytest.approx({"big": 90, "small": 10, None: 0})
    assert "['small']" in caplog.text


def test_exponent_smooths_source_distribution(spark):
    corpus = [
        (doc_id, "a " * n_tokens, name, None)
        for doc_id, (name, n_tokens) in enumerate(zip("abcd", [900, 400, 60, 40]))
    ]
    mixture = Mixture.fit(
        table(spark, corpus, CORPUS_SCHEMA),
        [Margin("source", exponent=0.5), Margin("lang")],
        0.3,
    )
    sqrt_shares = shares(Counter(a=30, b=20, c=60**0.5, d=40**0.5))
    assert mixture.fits[0].target == pytest.approx(
        {name: 420 * share for name, share in sqrt_shares.items()}
    )
    expected = Counter(mixture.fits[0].expected)
    assert expected.total() == pytest.approx(420, rel=1e-3)
    # The smallest source has a target of 41.5 tokens, so it is capped at the 40 available.
    assert expected.pop("d") == 40
    assert shares(expected) == pytest.approx(shares(Counter(a=30, b=20, c=60**0.5)))


def test_high_cardinality_margin_has_one_target_per_source(spark):
    corpus = [
        (0, "a " * 999, "hot", "en"),
        *((doc_id, "a b", f"site{doc_id}", "en") for doc_id in range(1, 999)),
    ]
    corpus.append((999, "a b", None, "en"))
    docs_df = table(spark, corpus, CORPUS_SCHEMA)
    marked_rows = rows(
        Mixture.fit(docs_df, mixing_margins(), 0.6).mark(docs_df),
        "source",
        "text",
        "probability",
    )
    expected = Counter(
        {
            name: probability * len(text.split())
            for name, text, probability in marked_rows
        }
    )
    sqrt_counts = Counter(
        {name: len(text.split()) ** 0.5 for _, text, name, _ in corpus}
    )
    assert len(marked_rows) == len(corpus) and expected.total() == pytest.approx(
        0.6 * 2_997
    )
    assert shares(expected)["hot"] == pytest.approx(0.0219, abs=1e-4)
    assert shares(expected) == pytest.approx(shares(sqrt_counts))


def test_joining_many_cells_on_edge_case_keys_does_not_drop_or_duplicate_rows(spark):
    names = [None, "", "null", *(f"name{i}" for i in range(200))]
    corpus = [
        (doc_id, "a b", *pair)
        for doc_id, name in enumerate(names)
        for pair in ((name, None), (None, name))
    ]
    docs_df = with_conflicting_columns(
        table(spark, corpus, CORPUS_SCHEMA), "probability", "cell"
    )
    mixture = Mixture.fit(docs_df, [Margin("source"), Margin("lang")], 0.5)
    marked_df = mixture.mark(docs_df)
    sample_df = mixture.sample(docs_df)
    assert [
        probability for (probability,) in rows(marked_df, "probability")
    ] == pytest.approx([0.5] * len(corpus))
    assert sample_df.columns == docs_df.columns and rows(sample_df, "doc_id") == rows(
        marked_df.filter("selected"), "doc_id"
    )
    assert_conflicting_columns_preserved(marked_df)
    assert not any(
        operator in get_physical_plan(sample_df)
        for operator in ("Exchange hashpartitioning", "Python")
    )
    assert rows(
        mixture.mark(table(spark, [(0, "a", "new", "en")], CORPUS_SCHEMA)),
        "probability",
        "selected",
    ) == [(0, False)]


def test_fits_thousands_of_target_shares_without_collecting_cells(spark, monkeypatch):
    cardinalities = {"source": 2_000, "lang": 60, "topic": 4}
    exprs = "string(id % 2000)", "string(pmod(hash(id), 60))", "string(id div 6000)"
    docs_df = spark.range(24_000).selectExpr(*exprs).toDF(*cardinalities)
    weights = [
        Counter({str(value): 2 + value // (size // 2) for value in range(size)})
        for size in cardinalities.values()
    ]
    original_collect = type(docs_df).collect

    def collect_with_size_check(df):
        collected = original_collect(df)
        assert len(collected) < 200
        return collected

    with monkeypatch.context() as patch:
        patch.setattr(type(docs_df), "collect", collect_with_size_check)
        mixture = Mixture.fit(
            docs_df,
            [Margin(*pair) for pair in zip(cardinalities, weights)],
            0.25,
            F.lit(1),
        )
        marked_df = mixture.mark(docs_df, identity=list(cardinalities))
    for column, column_weights in zip(cardinalities, weights):
        actual_shares = dict(
            rows(
                marked_df.groupBy(column).agg(
                    (F.sum("probability") / 6_000).alias("share")
                )
            )
        )
        assert actual_shares == pytest.approx(shares(column_weights), rel=1e-5)


def test_distributed_raking_matches_single_task_probabilities(spark, monkeypatch):
    token_counts = {
        "a": (900, 320),
        "b": (400, 130),
        None: (60, 20),
        "scarce": (3, 1),
        "unwanted": (9, 9),
        "blank": (0, 0),
    }
    corpus = [
        (0, "a " * count, name, lang)
        for name, counts in token_counts.items()
        for lang, count in zip(["en", None], counts)
    ]
    docs_df = table(spark, corpus, CORPUS_SCHEMA)
    source_margin = Margin(
        "source", {"a": 40, "b": 30, None: 5, "scarce": 2, "unwanted": 0, "blank": 1}
    )

    def fit_probabilities():
        marked_df = Mixture.fit(
            docs_df, [source_margin, Margin("lang", exponent=0.5)], 0.3
        ).mark(docs_df)
        return {(row.source, row.lang): row.probability for row in marked_df.collect()}

    single_task_probabilities = fit_probabilities()
    assert [
        single_task_probabilities[name, "en"]
        for name in ("scarce", "unwanted", "blank")
    ] == [1, 0, 0]
    monkeypatch.setattr(raking, "ONE_TASK_CELLS", 3)
    assert fit_probabilities() == pytest.approx(single_task_probabilities, abs=1e-12)


def test_sampling_edge_case_rows_is_independent_of_partitioning(spark):
    corpus = [
        (doc_id or None, text, None, "en")
        for doc_id in range(8)
        for text in EDGE_CASE_TEXTS
    ] * 2
    docs_df = with_conflicting_columns(
        table(spark, corpus, CORPUS_SCHEMA), "probability", "tokens", "margin_0"
    )
    mixture = Mixture.fit(docs_df, [Margin("source"), Margin("lang")], 0.5)
    sampled_rows = rows(mixture.sample(docs_df), "doc_id", "text")
    assert 0 < len(sampled_rows) < len(corpus) and set(
        Counter(sampled_rows).values()
    ) == {2}
    assert sampled_rows == rows(
        mixture.mark(docs_df.repartition(5)).filter("selected"), "doc_id", "text"
    )
    assert sampled_rows != rows(mixture.sample(docs_df, seed=1), "doc_id", "text")
    assert_conflicting_columns_preserved(mixture.mark(docs_df))


def test_sampling_plan_has_no_shuffle_python_udf_or_join(spark):
    docs_df = spark.range(9).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    plan = get_physical_plan(
        Mixture.fit(docs_df, [Margin("doc_id")], 0.5).sample(docs_df)
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Join"))


def test_empty_table(spark):
    docs_df = table(spark, [], CORPUS_SCHEMA)
    assert (
        not Mixture.fit(docs_df, [Margin("source"), Margin("lang", {"en": 1})], 0.5)
        .mark(docs_df)
        .collect()
    )
