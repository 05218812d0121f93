from __future__ import annotations

import math
import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from panelwright.llm.settings import URL_RULES
from panelwright.llm.url_filter import (
    Rule,
    UrlClassifier,
    count_words,
    has_seed_word,
    split_words,
    with_host_words,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
WORD_COUNTS_SCHEMA = "word string, uses long"

# Vocabulary for building synthetic hostnames.
SPAM_WORDS = ["lucky", "bonus", "win", "spin", "cash", "chips"]
PLAIN = ["garden", "river", "school", "news", "library", "town"]


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    word_costs = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.uniform(1, 9)
        for _ in range(12)
    }

    def compute_cost(segments: list[str]) -> float:
        return sum(
            word_costs.get(segment, 5 + len(segment) * math.log(10))
            for segment in segments
        )

    for _ in range(30):
        text = "".join(rng.choices("abc", k=9))
        candidates = (
            [0, *(pos for pos, is_boundary in enumerate(mask, 1) if is_boundary), 9]
            for mask in product([0, 1], repeat=8)
        )
        actual = split_words(text, word_costs, 5)
        assert "".join(actual) == text
        assert compute_cost(actual) == pytest.approx(
            min(
                compute_cost([text[a:b] for a, b in pairwise(bounds)])
                for bounds in candidates
            )
        )


def test_segments_hostnames_using_page_vocabulary(spark):
    pages = [
        (
            1,
            "http://WWW.FreeCasinoNight24.test/a",
            "<p class='hidden'>Free night, the alphabets.</p>",
        ),
        (2, "http://alphabets.test", "<i>freecasinonight.test</i> test"),
        (3, "http://blue-owl.test", None),
        (4, "http://owlblue.test", ""),
    ]
    pages = table(spark, pages, PAGES_SCHEMA)
    assert [
        " ".join(row[1])
        for row in rows(
            with_host_words(pages, count_words(pages)), "page_id", "host_words"
        )
    ] == [
        "www free casino night 24 test",
        "alphabets test",
        "blue owl test",
        "owl blue test",
    ]


def test_held_out_accuracy_on_unseen_hosts(spark):
    hosts = [
        (parts, vocabulary is SPAM_WORDS)
        for vocabulary in (SPAM_WORDS, PLAIN)
        for parts in product(vocabulary, repeat=3)
    ]
    random.Random(1).shuffle(hosts)
    pages = [
        (page_id, f"https://{''.join(parts)}.test/{page_id}", is_spam)
        for page_id, (parts, is_spam) in enumerate(hosts)
    ]
    pages += [
        (1_000, "https://qqq.test/lucky/bonus-spin", True),
        (1_001, "https://qqq.test/town/news", False),
    ]
    word_counts_df = table(
        spark, [(word, 10) for word in SPAM_WORDS + PLAIN], WORD_COUNTS_SCHEMA
    )
    segmented_df = with_host_words(
        table(spark, pages, "page_id long, url string, bad boolean"), word_counts_df
    )
    classifier = UrlClassifier.fit(
        segmented_df, F.when(F.col("page_id") < 100, F.col("bad"))
    )
    assert set(rows(classifier.judge(segmented_df), "bad", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_rule_matching_and_edge_case_urls(spark):
    cases = [
        (
            "http://a.Example.ORG/es/1?x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#y",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://casino.example.org/en/2",
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://b.com/de/?u=http://c.org/", "b.com", "/de/", "com/de/", "block"),
        ("http://b.com/DE/", "b.com", "/DE/", None, "allow"),
        ("http://É.org?a/b", "É.org", "", None, "allow"),
        ("http://b.com:80/de/", "b.com:80", "/de/", None, "allow"),
        (f"x://{'q' * 3_000}/\n", "q" * 3_000, "/\n", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases += [("http://pokerjackpot.net/", "pokerjackpot.net", "/", None, "block")] * 2
    pages_df = with_conflicting_columns(
        table(spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA),
        "host",
        "rule",
    )
    segmented_df = with_host_words(pages_df, count_words(pages_df))
    rules = [*URL_RULES, Rule("allow", "com", "/de/")]
    classified_df = UrlClassifier.fit(segmented_df, has_seed_word()).judge(
        segmented_df, rules
    )
    assert sorted(
        rows(classified_df, "url", "host", "path", "rule", "verdict"), key=repr
    ) == sorted(cases, key=repr)
    assert_conflicting_columns_preserved(classified_df)


def test_empty_table(spark):
    pages_df = table(spark, [], PAGES_SCHEMA)
    segmented_df = with_host_words(pages_df, count_words(pages_df))
    assert (
        not UrlClassifier.fit(segmented_df, has_seed_word())
        .judge(segmented_df)
        .collect()
    )
