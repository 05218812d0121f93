from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelwright.storage.keyed_table import KeyedTable
from panelwright.storage.workspace import (
    CHECKPOINT_DIR_CONF,
    exists,
    materialise,
    scratch_scope,
    get_shared_root,
)
from tests.support import configured, rows, table

TABLE_SCHEMA = "name string, value int"


@pytest.fixture(params=[(), ("name",)], ids=["whole", "bucketed"])
def stored(spark, tmp_path, request):
    return KeyedTable(
        spark,
        str(tmp_path),
        TABLE_SCHEMA,
        ["name"],
        max_updates=2,
        bucket_by=request.param,
    )


def test_new_table_is_empty(stored):
    assert stored.version() == -1
    assert (stored.read().columns, stored.read().count()) == (["name", "value"], 0)


def test_update_replaces_all_rows_for_matching_keys(spark, stored):
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    stored.update(table(spark, initial_rows, TABLE_SCHEMA))
    version = stored.update(
        table(spark, [("a", 5), ("d", 6)], TABLE_SCHEMA),
        clear=table(spark, [("a",), ("b",)], TABLE_SCHEMA),
    )
    assert rows(stored.read()) == [("a", 5), ("c", 4), ("d", 6)]
    assert rows(stored.rows_updated(version)) == [("a", 5), ("d", 6)]
    assert rows(stored.read(version - 1)) == initial_rows


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.update(table(spark, [("a", 1)], TABLE_SCHEMA))
    failing_df = spark.range(8).select(
        F.lit("a").alias("name"), F.expr("if(id < 7, id, raise_error('stop')) AS value")
    )
    with pytest.raises(Exception, match="stop"):
        stored.update(failing_df)
    assert (stored.version(), rows(stored.read())) == (0, [("a", 1)])


def test_uncommitted_files_are_ignored(spark, stored, tmp_path):
    stored.update(table(spark, [("a", 1)], TABLE_SCHEMA))
    stored.update(table(spark, [("a", 2), ("b", 2)], TABLE_SCHEMA))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert rows(stored.read()) == [("a", 1)]
    stored.update(table(spark, [("a", 3)], TABLE_SCHEMA))
    assert rows(stored.read()) == [("a", 3)]


def test_only_latest_version_can_be_overwritten(spark, stored):
    stored.update(table(spark, [("a", 1)], TABLE_SCHEMA))
    stored.update(table(spark, [("a", 2)], TABLE_SCHEMA), version=1)
    stored.update(table(spark, [("b", 3)], TABLE_SCHEMA), version=1)
    assert rows(stored.read()) == [("a", 1), ("b", 3)]
    with pytest.raises(ValueError, match="stale writer"):
        stored.update(table(spark, [("a", 4)], TABLE_SCHEMA), version=0)


def test_snapshots_limit_read_amplification_and_preserve_data(spark, stored):
    expected = {}
    for value, name in enumerate("abcabda"):
        stored.update(
            table(spark, [(name, value)], TABLE_SCHEMA),
            clear=table(spark, [("c",)], TABLE_SCHEMA),
        )
        expected = {
            key: old_value for key, old_value in expected.items() if key != "c"
        } | {name: value}
        assert dict(rows(stored.read())) == expected
        for bucket in stored.buckets_updated(stored.version()):
            assert (
                len(
                    {
                        path.rsplit("/", 1)[0]
                        for path in stored.read(buckets=[bucket]).inputFiles()
                    }
                )
                <= 3
            )


def test_compacts_only_frequently_updated_bucket(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), TABLE_SCHEMA, ["name"], max_updates=1, bucket_by=["name"]
    )
    keyed_table.update(
        table(spark, [(str(name), 0) for name in range(50)], TABLE_SCHEMA)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        reopened_table = KeyedTable(
            spark,
            str(tmp_path),
            TABLE_SCHEMA,
            ["name"],
            max_updates=1,
            bucket_by=["name"],
        )
        for value in (1, 2):
            reopened_table.update(table(spark, [("7", value)], TABLE_SCHEMA))
    assert len(list(tmp_path.glob("*-snapshot-*/_bucket=*"))) == 1
    assert dict(rows(keyed_table.read())) == {str(name): 0 for name in range(50)} | {
        "7": 2
    }


def test_materialise_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR_CONF: str(tmp_path)}):
            materialised_df = materialise(spark.range(3))
    assert materialised_df.count() == 3
    assert all(str(tmp_path) in path for path in materialised_df.inputFiles())


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialise(spark.range(3)).inputFiles()
    assert not any(exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
