"""Tests for table storage, checkpoint scratch space and staging maintenance jobs.

All input files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayside import Loader, OnError, Warehouse
from quayside.functions.times import utc_now
from quayside.loading.upkeep import compact_staging, purge_superseded, roll_back
from quayside.schema import ORDERS, REGIONS, text, whole
from quayside.session import run_concurrently
from quayside.storage.scratch import pin, pin_scope, get_checkpoint_folder
from quayside.storage.warehouse import CORE
from tests.builders import LATER, NOON, make_df, inspecting_writes, rows_of, staged


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert rows_of(table.read()) == rows_of(spark.table(table.name)) == [(0,), (1,)]


def test_readers_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    original_df = table.replace(spark.range(1))
    table.replace(original_df.selectExpr("string(id + 1) AS renamed"))
    assert rows_of(original_df) == [(0,)]
    assert rows_of(spark.table(table.name), "renamed") == [("1",)]


def test_replace_refuses_to_overwrite_managed_table(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="managed table"):
        table.replace(spark.range(1).toDF("other"))
    assert spark.table(table.name).count() == 3


def test_missing_load_timestamp_defaults_to_now(spark, warehouse):
    start_time = utc_now()
    (row,) = (
        warehouse.staging(REGIONS).append(spark.range(1).toDF("region_id")).collect()
    )
    assert start_time <= row.stg_load_ts <= utc_now()


def test_upserts_match_dict_semantics_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr("quayside.storage.tables.FOLD_AFTER", 3)
    table, expected, rng = (
        warehouse.keyed_table(CORE, "entries", ["key"]),
        {},
        Random(0),
    )
    for batch_id in range(9):
        changes = {
            key: rng.choice([None, "gone", str(batch_id)])
            for key in rng.sample(range(8), 4)
        }
        for _ in range(rng.choice([1, 2])):
            table.upsert(
                make_df(spark, [whole("key"), text("value")], changes.items()),
                F.expr("value <=> 'gone'"),
            )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert rows_of(table.read()) == sorted(expected.items())
    assert rows_of(spark.table(table.name)) == sorted(expected.items())


def test_upsert_preserves_column_order(spark, warehouse):
    for columns in (["1 AS key", "2 AS value"], ["4 AS value", "3 AS key"]):
        table = warehouse.keyed_table(CORE, "entries", ["key"])
        table.upsert(spark.range(1).selectExpr(*columns))
    assert rows_of(table.read()) == rows_of(spark.table(table.name)) == [(1, 2), (3, 4)]


def test_replacing_table_clears_only_its_own_load_history(warehouse, sender, landing):
    sender.send("regions.csv", "1")
    sender.send("orders.csv", "1")
    Loader(warehouse, landing).copy_into()

    reopened = Warehouse(warehouse.spark, warehouse.root, warehouse.prefix).set_up(
        replace=[ORDERS]
    )
    assert (reopened.staged(REGIONS).count(), reopened.staged(ORDERS).count()) == (1, 0)
    assert rows_of(Loader(reopened, landing).copy_into(), "file_name") == [
        ("orders.csv",)
    ]


def test_purge_superseded_is_idempotent(spark, warehouse):
    table = warehouse.staging(ORDERS)
    table.append(
        staged(
            spark, ORDERS, [{"order_id": 1}, {"order_id": 2, "stg_file_name": "other"}]
        )
    )
    table.append(staged(spark, ORDERS, [{"order_id": None}, {"order_id": None}], LATER))
    for _ in range(2):
        purge_superseded(table)
        assert (table.version, rows_of(table.read(), "order_id")) == (
            2,
            [(None,), (None,), (2,)],
        )


def test_compaction_preserves_rows_and_load_history(warehouse, sender, landing):
    loader = Loader(warehouse, landing, logged=True)
    for delivery_id in range(2):
        sender.send(f"{delivery_id}/orders.csv", "1", "1")
        loader.copy_into()
    original_df = warehouse.staged(ORDERS)

    compact_staging(warehouse)
    compacted_df = warehouse.staged(ORDERS)
    assert rows_of(compacted_df) == rows_of(original_df)
    assert len(compacted_df.inputFiles()) == 1 < len(original_df.inputFiles())
    assert loader.copy_into().isEmpty()


def test_rolled_back_files_are_pending_again(warehouse, sender, landing):
    for folder, load_ts in {"a": NOON, "b": LATER}.items():
        sender.send(f"{folder}/orders.csv", "1", "bad")
        Loader(
            warehouse, landing, OnError.QUARANTINE, lambda load_ts=load_ts: load_ts
        ).copy_into()

    roll_back(warehouse, NOON)
    for df in (warehouse.staged(ORDERS), warehouse.quarantine.read()):
        assert rows_of(df, "stg_file_name") == [("a/orders.csv",)]
    assert rows_of(Loader(warehouse, landing).copy_into(), "file_name") == [
        ("b/orders.csv",)
    ]


def test_pinned_data_uses_checkpoint_folder_and_is_deleted_on_scope_exit(spark):
    checkpoint_folder = get_checkpoint_folder(spark)
    unscoped_df = pin(spark.range(1))
    names_before = checkpoint_folder.names()
    with pin_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda size: pin(spark.range(size)), [2, 3]
        )
        assert all(
            spark.conf.get("spark.checkpoint.dir") in df.inputFiles()[0]
            for df in scoped_dfs
        )
    assert checkpoint_folder.names() == names_before
    assert unscoped_df.count() == 1


def test_write_inspection_detects_materialized_cross_join(spark, warehouse):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    for materialize in (pin, warehouse.table(CORE, "pairs").replace):
        with inspecting_writes(), pytest.raises(AssertionError, match="NestedLoop"):
            materialize(cross_joined_df)


def test_checkpoint_dir_is_required_on_cluster():
    yarn_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(yarn_spark)
