from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelwright.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import configured, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_shard_assignment_matches_global_cumulative_sum(spark):
    rng = random.Random(0)
    corpus = [
        (doc_id, "é" * rng.randrange(900)) for doc_id in range(400)
    ] + make_edge_case_rows(1_000)
    sizes = [len((text or "").encode()) + 8 for _, text in corpus]
    expected, slot_counts, offset = [], Counter(), 0
    for (doc_id, _), size in zip(corpus, sizes):
        shard = (2 * offset + size) * 7 // (2 * sum(sizes))
        expected.append((doc_id, shard, slot_counts[shard]))
        slot_counts[shard] += 1
        offset += size
    with configured(spark, NO_COALESCE_CONF):
        assert (
            rows(assign_shards(documents(spark, corpus), 7), "doc_id", "shard", "slot")
            == expected
        )


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    corpus = [(5, "ab")] * 40 + [(None, "cd")] * 15 + [(9, "ef")] * 5
    with configured(spark, NO_COALESCE_CONF):
        assignments = rows(
            assign_shards(documents(spark, corpus), 4), "shard", "slot", "doc_id"
        )
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(4) for slot in range(15)
    ]
    assert [row[2] for row in assignments] == [None] * 15 + [5] * 40 + [9] * 5


def test_null_zero_and_negative_sizes_map_to_valid_shards(spark):
    docs_df = documents(spark, [(1, "a"), (2, None), (3, "")])
    assert rows(assign_shards(docs_df, 2, size=F.length("text")), "shard", "slot") == [
        (1, 0),
        (1, 1),
        (1, 2),
    ]
    assert rows(assign_shards(docs_df, 2, size=F.lit(-1)), "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_write_shards_preserves_row_order(spark, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        write_shards(
            assign_shards(documents(spark, [(doc_id, "x") for doc_id in range(90)]), 3),
            str(tmp_path / "shards"),
        )
    ids_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("shards/*/*.parquet")):
        ids_by_shard[file.parent.name] += (
            pq.ParquetFile(file).read()["doc_id"].to_pylist()
        )
    assert ids_by_shard == {
        f"shard={shard}": list(range(30 * shard, 30 * shard + 30)) for shard in range(3)
    }


def test_empty_table(spark):
    result_df = assign_shards(documents(spark, []), 3)
    assert (
        result_df.columns == ["doc_id", "text", "shard", "slot"]
        and not result_df.collect()
    )


def test_preserves_extra_columns(spark):
    result_df = assign_shards(
        with_conflicting_columns(documents(spark, [(1, "a")]), "shard"), 1
    )
    assert_conflicting_columns_preserved(result_df)
    assert rows(result_df, "shard", "slot") == [(0, 0)]
