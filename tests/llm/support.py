"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

TEXTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for internal columns, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "working",
    "working_key",
    "words",
    "node",
    "label",
    "size",
    "count",
    "start",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    " ",
    "Ünï çödé 日本語 🙂",
    "12 34",
    "a\x00b",
    "y" * 70_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return table(spark, rows, TEXTS_SCHEMA).repartition(n_partitions)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def words(rng: random.Random, count: int, vocab_size: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert {row[name] for row in result.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
