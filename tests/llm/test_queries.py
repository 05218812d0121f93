"""Validate the corpus reports against reference SQL and evaluate their models on held-out labels."""

from __future__ import annotations

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwright.llm import queries, queries_sql
from panelwright.llm.settings import TOKEN_SHARE
from panelwright.llm.tables import SCHEMAS, read_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan, rows, write_parquet

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.balanced_shards: queries_sql.BALANCED_SHARDS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def corpus(spark, medium_data, tmp_path_factory) -> str:
    """Copy the medium corpus, add edge-case documents, benchmark items and pages, and return its directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    tables["documents"] += list(
        enumerate(EDGE_CASE_TEXTS * 2 + ["\ta \r\n b\v"], 10_000)
    )
    tables["benchmark"] += [
        (100, "çödé, 日本語"),
        (99, "ÇÖDÉ"),
        (1_000, "çödé"),
        (101, None),
    ]
    tables["pages"] += [
        (-1, None, tables["pages"][0]["html"]),
        (10_000, "X://A.ORG/?/", tables["pages"][0]["html"]),
    ]
    tables["pages"] += [(10_001, "example.org/es/", None), (10_002, "", "")]
    for name, records in tables.items():
        write_parquet(data_dir / f"{name}.parquet", records, SCHEMAS[name])
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(
        query(spark, corpus).toArrow().select(expected.column_names), expected
    )


def test_held_out_language_accuracy(spark, corpus):
    predictions = (
        queries.language_predictions(spark, corpus)
        .join(read_table(spark, corpus, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions if row.held_out and row.lang
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = rows(scored_df.filter("held_out"), "toxic", "predicted")
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


@pytest.mark.parametrize(
    ("query", "table", "column", "values"),
    [
        (queries.language_predictions, "documents", "lang", "xy"),
        (queries.toxicity_scores, "labels", "toxic", [0, 1]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, corpus, tmp_path, query, table, column, values
):
    rng = random.Random(0)
    for name, ddl in SCHEMAS.items():
        records = pq.read_table(f"{corpus}/{name}.parquet").to_pylist()
        for row in records if name == table else ():
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
                row[column] = rng.choice(values)
        write_parquet(tmp_path / f"{name}.parquet", records, ddl)
    assert rows(query(spark, str(tmp_path))) == rows(query(spark, corpus))


def test_mixture_meets_token_share_without_python_udfs(spark, corpus):
    mixture_df = queries.raked_mixture(spark, corpus)
    (share,) = mixture_df.selectExpr(
        "sum(probability * n_tokens) / sum(n_tokens)"
    ).first()
    assert share == pytest.approx(TOKEN_SHARE, rel=0.01)
    assert "Python" not in get_physical_plan(mixture_df)
