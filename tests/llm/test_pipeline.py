from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelwright.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import rows, table, write_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_removes_its_injected_documents(
    spark, small_data, tmp_path, monkeypatch
):
    base_docs, benchmark_items = (
        pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    # Reversing the word order gives texts that match no other document but keep their language.
    reversed_docs = [
        row["text"].split()[::-1]
        for row in base_docs
        if len(set(row["text"].split())) > 300
    ]
    injected_docs = {
        1_000: "12 34 ?!",
        1_001: " ".join(reversed_docs[0]),
        1_002: " ".join(reversed_docs[0]),
        1_003: " ".join(reversed_docs[0][20:]),
        1_004: " ".join([*reversed_docs[1], benchmark_items[0]["text"]]),
    }
    write_parquet(
        tmp_path / "documents.parquet",
        base_docs + list(injected_docs.items()),
        SCHEMAS["documents"],
    )
    write_parquet(tmp_path / "benchmark.parquet", benchmark_items, SCHEMAS["benchmark"])
    stage_inputs = []

    def spy_on_stage(stage_fn):
        def record_and_apply(spark, docs_df, sf_dir):
            assert docs_df.columns == COLUMNS
            stage_inputs.append({doc_id for (doc_id,) in rows(docs_df, "doc_id")})
            return stage_fn(spark, docs_df, sf_dir)

        return record_and_apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    assignments = rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "shard", "slot"
    )

    removed_by_stage = [
        before - after for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert [
        removed_ids & set(injected_docs) for removed_ids in removed_by_stage[:3]
    ] == [{1_000}, {1_002, 1_003}, {1_004}]
    assert removed_by_stage[0] == {1_000} and len(stage_inputs[3]) > 0.75 * len(
        base_docs
    )
    assert 0.4 < len(stage_inputs[4]) / len(stage_inputs[3]) < 0.8
    assert [doc_id for doc_id, _, _ in assignments] == sorted(stage_inputs[4])
    slots_by_shard = defaultdict(list)
    for _, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_data, name, apply):
    edge_case_rows = [
        (doc_id or None, text, "en" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs_df = with_conflicting_columns(
        table(spark, edge_case_rows * 2, SCHEMAS["documents"]),
        "score",
        "component_id",
        "probability",
    )
    result_df = apply(spark, docs_df, small_data)
    assert result_df.columns == docs_df.columns + ["shard", "slot"] * (
        name == "sharding"
    )
    assert_conflicting_columns_preserved(result_df)
    assert not apply(spark, docs_df.limit(0), small_data).collect()
