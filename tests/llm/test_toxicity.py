from __future__ import annotations

import random

import pytest

from panelwright.llm.toxicity import ToxicityClassifier
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["grommick", "snarf", "blørt", "w123x"]


def text(rng: random.Random, n_benign: int, n_toxic: int) -> list[str]:
    tokens = words(rng, n_benign, 2_000) + rng.choices(TOXIC_WORDS, k=n_toxic)
    rng.shuffle(tokens)
    return tokens


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    toxic_counts = [
        rng.randint(2, 5) if doc_id % 6 == 0 else 0 for doc_id in range(count)
    ]
    return [
        (doc_id, " ".join(text(rng, rng.randint(5, 200), n)), int(n > 0))
        for doc_id, n in enumerate(toxic_counts)
    ]


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityClassifier:
    rng = random.Random(5)
    template = text(rng, 60, 3) + ["bystander", "and", "onlooker"]
    corpus = make_labelled_rows(0, 400) + [
        (doc_id, " ".join(apply_random_edits(rng, template, 1)), 1)
        for doc_id in range(500, 540)
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in corpus] + [
        (0, 1),
        (1, None),
        (None, 1),
        (1_000, 0),
        (5_000, 1),
    ]
    docs_df = documents(spark, [row[:2] for row in corpus] + make_edge_case_rows(1_000))
    return ToxicityClassifier.fit(docs_df, table(spark, labels, LABELS_SCHEMA))


def test_held_out_accuracy(spark, classifier):
    corpus = make_labelled_rows(1, 300)
    scored_df = classifier.score(documents(spark, [row[:2] for row in corpus]))
    assert rows(scored_df, "doc_id", "predicted") == [
        (doc_id, toxic) for doc_id, _, toxic in corpus
    ]


def test_detects_toxicity_at_end_of_long_document(spark, classifier):
    benign_text = " ".join(text(random.Random(2), 24_000, 0))
    scored_df = classifier.score(
        documents(
            spark, [(1, benign_text), (2, f"{benign_text} “Grommick”, SNARF! BLØRT.")]
        )
    )
    assert rows(scored_df, "doc_id", "predicted", "flagged_windows") == [
        (1, 0, []),
        (2, 1, [1_000]),
    ]


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(classifier):
    assert classifier.predict([b"bystander and onlooker"])[1] == [[]]


def test_edge_case_rows_are_classified_as_non_toxic(spark, classifier):
    scored_rows = rows(
        classifier.score(documents(spark, make_edge_case_rows(0) * 2 + [(None, "w1")])),
        "score",
        "predicted",
    )
    assert len(scored_rows) == 19 and all(
        0 < score < 0.1 and predicted == 0 for score, predicted in scored_rows
    )


def test_handles_empty_tables_and_preserves_extra_columns(spark, classifier):
    assert not classifier.score(documents(spark, [])).collect()
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "snarf")]), "score", "predicted"
    )
    scored_df = ToxicityClassifier.fit(docs_df, table(spark, [], LABELS_SCHEMA)).score(
        docs_df
    )
    assert rows(scored_df, "predicted") == [(0,)]
    assert_conflicting_columns_preserved(scored_df)
