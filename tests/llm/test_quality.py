from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelwright.llm.linear import Calibration, sigmoid
from panelwright.llm.quality import QualityClassifier
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_counts(text: str | None) -> tuple:
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        n_dup_lines,
        len(repeated_positions),
    )


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text, quality) rows, corrupting every fifth text with symbol noise."""
    rng = random.Random(seed)
    separators = [
        rng.choice(["### ", " | ", "!! "]) if doc_id % 5 == 0 else " "
        for doc_id in range(count)
    ]
    return [
        (doc_id, sep.join(words(rng, 70, 500)), int(sep == " "))
        for doc_id, sep in enumerate(separators)
    ]


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    corpus = make_labelled_rows(0, 300)
    labels = [(doc_id, quality) for doc_id, _, quality in corpus] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1_000, 1),
        (5_000, 0),
    ]
    docs_df = documents(spark, [row[:2] for row in corpus] + make_edge_case_rows(1_000))
    return QualityClassifier.fit(docs_df, table(spark, labels, LABELS_SCHEMA))


def test_counts_match_brute_force(spark, classifier):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é#",
        "日<>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "a_long_word_of_many_bytes",
    ]
    corpus = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for doc_id in range(150)
    ] + make_edge_case_rows(200)
    corpus += [
        (300, " ".join(words(rng, 150_000, 60))),
        (None, "a b c a b c"),
        corpus[7],
    ]
    expected = sorted(
        ((doc_id, *brute_force_quality_counts(text)) for doc_id, text in corpus),
        key=repr,
    )
    assert (
        sorted(
            rows(classifier.judge(documents(spark, corpus)), "doc_id", *COUNT_COLUMNS),
            key=repr,
        )
        == expected
    )


def test_held_out_accuracy(spark, classifier):
    corpus = make_labelled_rows(2, 200)
    classified_df = classifier.judge(documents(spark, [row[:2] for row in corpus]))
    assert rows(classified_df, "doc_id", "kept") == [
        (doc_id, bool(quality)) for doc_id, _, quality in corpus
    ]


def test_base_rules_at_threshold_boundaries(spark, classifier):
    tokens = [f"w{i}" for i in range(100)]
    corpus = [
        (1, tokens[:49]),
        (2, tokens[:50]),
        (3, tokens[:75] + tokens[:25]),
        (4, tokens[:74] + tokens[:25]),
    ]
    classified_df = classifier.judge(
        documents(
            spark,
            [(doc_id, " ".join(doc_tokens)) for doc_id, doc_tokens in corpus]
            + [(5, None)],
        )
    )
    assert [
        row[1:] for row in rows(classified_df, "doc_id", "base_failed", "kept")
    ] == [(failed, not failed) for failed in (True, False, False, True, True)]


def test_calibration_recovers_true_probabilities_with_downsampled_negatives():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=40_000)
    is_positive = rng.random(len(scores)) < sigmoid(2 * scores - 1)
    sample_mask = is_positive | (rng.random(len(scores)) < 0.2)
    calibration = Calibration.fit(
        scores[sample_mask],
        is_positive[sample_mask],
        np.where(is_positive[sample_mask], 1.0, 5.0),
    )
    assert calibration.coefficients == pytest.approx([2, -1], abs=0.1)


def test_handles_empty_tables_and_preserves_extra_columns(spark, classifier):
    assert not classifier.judge(documents(spark, [])).collect()
    docs_df = with_conflicting_columns(documents(spark, [(1, "a")]), "kept", "n_words")
    classified_df = QualityClassifier.fit(
        docs_df, table(spark, [], LABELS_SCHEMA)
    ).judge(docs_df)
    assert rows(classified_df, "quality_score", "n_words", "kept") == [(0.5, 1, False)]
    assert_conflicting_columns_preserved(classified_df)
