"""Test that each file version is loaded exactly once, regardless of failures or job interruptions.

All input files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside import (
    LandingArea,
    Loader,
    LoadError,
    OnError,
    OverlappingLoadError,
    Warehouse,
    first_load,
    load_all,
)
from quayside.loading.load_log import log_attempts_since
from quayside.loading.loader import raise_if_failed
from quayside.loading.pending import get_file_states
from quayside.monitoring.control import summarize_last_run
from quayside.plans import loads, monitoring, sql
from quayside.schema import ENTITIES, LOG_FIELDS, ORDER_ITEMS, ORDERS, REGIONS
from quayside.session import overriding
from quayside.storage.scratch import get_checkpoint_folder
from tests.builders import LATER, NOON, make_df, physical_plan, rows_of, stopped_after
from tests.comparison import assert_matches_sql


def ids(warehouse, entity):
    return [key for (key,) in rows_of(warehouse.staged(entity), entity.key)]


@pytest.fixture
def one_bad_record(sender):
    """Send two deliveries, where the first delivery's second orders file ends with an invalid record."""
    sender.send("a/regions.csv", "1")
    sender.send("a/orders.csv.1", "1", "2")
    sender.send("a/orders.csv.2", "3", "", "4,1,2025-02-30")
    sender.send("a/order_items.csv", "1")
    sender.send("b/orders.csv", "5")


def test_rows_include_lineage_columns(warehouse, sender, landing):
    sender.send("day 1/regions.csv.gz", "7,Sul,S", "", "7,Sul,S")
    Loader(warehouse, landing, clock=lambda: LATER).copy_into()
    assert rows_of(warehouse.spark.table(warehouse.staging(REGIONS).name)) == [
        (7, "Sul", "S", "day 1/regions.csv.gz", row_number, LATER)
        for row_number in (1, 2)
    ]


@pytest.mark.parametrize(
    ("on_error", "orders", "items", "failed"),
    [
        (OnError.ABORT_RUN, [5], [], ["a/orders.csv.1", "a/orders.csv.2"]),
        (OnError.ABORT_LOAD, [5], [1], ["a/orders.csv.1", "a/orders.csv.2"]),
        (OnError.SKIP_FILE, [1, 2, 5], [1], ["a/orders.csv.2"]),
        (OnError.QUARANTINE, [1, 2, 3, 5], [1], []),
    ],
)
def test_on_error_mode_sets_failure_scope(
    warehouse, landing, one_bad_record, on_error, orders, items, failed
):
    attempts_df = Loader(warehouse, landing, on_error).copy_into()
    assert [ids(warehouse, entity) for entity in (REGIONS, ORDERS, ORDER_ITEMS)] == [
        [1],
        orders,
        items,
    ]
    assert rows_of(attempts_df.where("status = 'FAILED'"), "file_name") == [
        (name,) for name in failed
    ]
    assert rows_of(
        warehouse.quarantine.read(),
        "stg_file_name",
        "stg_row_number",
        "raw_line",
        "reason",
    ) == (
        [("a/orders.csv.2", 2, "4,1,2025-02-30", "date")]
        if on_error is OnError.QUARANTINE
        else []
    )


def test_error_message_includes_file_record_column_and_reason(
    warehouse, landing, one_bad_record
):
    with pytest.raises(LoadError) as exc_info:
        raise_if_failed(Loader(warehouse, landing).copy_into([ORDERS]))
    assert (
        str(exc_info.value)
        == "stg_orders was not loaded: bad date in a/orders.csv.2, record 2, column order_date"
    )


def test_only_new_overwritten_and_failed_files_are_loaded(warehouse, sender, landing):
    loader = Loader(warehouse, landing)
    for folder, record in {"kept": "1", "changed": "2", "repaired": "x"}.items():
        sender.send(f"{folder}/orders.csv", record)
    sender.send("header_only/orders.csv")
    loader.copy_into()

    sender.send("changed/orders.csv", "2", "3", modified=LATER)
    sender.send("repaired/orders.csv", "4")
    sender.send("new/orders.csv", "5")
    sender.send("stray.csv", "6")
    states_df = get_file_states(landing.files(), warehouse.history.read())
    assert [state for _, state in rows_of(states_df, "file_name", "state")] == (
        "changed loaded loaded new retry unmatched".split()
    )
    assert rows_of(loader.copy_into(), "file_name") == rows_of(
        states_df.where("pending"), "file_name"
    )
    assert loader.copy_into().isEmpty()
    assert ids(warehouse, ORDERS) == [1, 2, 2, 3, 4, 5]


def test_each_invalid_file_reports_its_own_first_error(warehouse, sender, landing):
    sender.send("orders.csv.1", "1")
    sender.send("orders.csv.2", "2", "3,x", "y")
    sender.send("orders.csv.3", '"4', "5,1,never")
    assert rows_of(
        Loader(warehouse, landing).copy_into(), "file_name", "first_error_message"
    ) == [
        ("orders.csv.1", "bad number in orders.csv.2, record 2, column customer_id"),
        ("orders.csv.2", "bad number in orders.csv.2, record 2, column customer_id"),
        ("orders.csv.3", "bad quoting in orders.csv.3, record 1"),
    ]


def test_file_overwritten_within_a_millisecond_is_reloaded(warehouse, sender, landing):
    for order_id, micros in ((1, 100), (2, 900)):
        sender.send(
            "orders.csv", str(order_id), modified=NOON + timedelta(microseconds=micros)
        )
        assert rows_of(
            get_file_states(landing.files(), warehouse.history.read()), "pending"
        ) == [(True,)]
        load_all(warehouse, landing)
    assert rows_of(
        get_file_states(landing.files(), warehouse.history.read()), "pending"
    ) == [(False,)]
    assert ids(warehouse, ORDERS) == [1, 2]


def test_file_overwritten_during_load_is_deferred_to_next_load(
    warehouse, sender, landing, monkeypatch
):
    sender.send("orders.csv", "1")
    read_lines = LandingArea.lines

    def overwrite_and_read(*args):
        sender.send("orders.csv", "2", modified=LATER)
        return read_lines(*args)

    monkeypatch.setattr(LandingArea, "lines", overwrite_and_read)
    assert [Loader(warehouse, landing).copy_into().count() for _ in range(2)] == [0, 1]
    assert ids(warehouse, ORDERS) == [2]


@pytest.mark.parametrize("name", ["orders.csv", "orders.csv.gz"])
def test_empty_file_is_recorded_once(warehouse, sender, landing, name):
    sender.send_bytes(name, b"")
    for _ in range(2):
        load_all(warehouse, landing)
    assert rows_of(warehouse.log.read(), "file_name", "status", "rows_parsed") == [
        (name, "LOADED", 0)
    ]
    assert len(warehouse.history.batches("load")) == 1


def test_lineage_preserves_file_name_that_looks_url_encoded(warehouse, sender, landing):
    sender.send("x%3Ay/orders.csv", "1")
    load_all(warehouse, landing)
    assert rows_of(warehouse.staged(ORDERS), "stg_file_name") == [("x%3Ay/orders.csv",)]


def test_load_read_in_multiple_rounds_is_atomic(
    warehouse, landing, one_bad_record, monkeypatch
):
    monkeypatch.setattr("quayside.sources.landing.FILES_PER_ROUND", 1)
    assert Loader(warehouse, landing).copy_into().count() == 5
    assert [ids(warehouse, entity) for entity in (REGIONS, ORDERS, ORDER_ITEMS)] == [
        [1],
        [5],
        [1],
    ]


def test_single_table_history_uses_partition_pruning(
    warehouse, landing, one_bad_record
):
    for _ in range(2):
        Loader(warehouse, landing).copy_into()
    attempts_df = warehouse.attempts([ORDERS])
    assert rows_of(attempts_df) == rows_of(
        warehouse.history.read().where("table_name = 'stg_orders'")
    )
    assert "PartitionFilters: [isnotnull(partition_value" in physical_plan(attempts_df)


def truncate_file(path):
    """Truncate a file to simulate an interrupted upload, preserving its modification time."""
    original_stat = path.stat()
    os.truncate(path, original_stat.st_size // 2)
    os.utime(path, (original_stat.st_atime, original_stat.st_mtime))


@pytest.mark.parametrize(
    ("on_error", "orders"), [(OnError.ABORT_LOAD, [2]), (OnError.QUARANTINE, [1, 2])]
)
def test_truncated_file_fails_like_other_invalid_files(
    warehouse, sender, landing, on_error, orders
):
    sender.send("a/orders.csv", "1")
    sender.send("b/orders.csv.gz", "2")
    sender.send("a/orders.csv.gz", *map(str, range(50_000)))
    truncate_file(sender.folder / "a/orders.csv.gz")
    with pytest.raises(LoadError, match="bad compression in a/orders.csv.gz$"):
        raise_if_failed(Loader(warehouse, landing, on_error).copy_into())
    assert ids(warehouse, ORDERS) == orders


def test_truncated_file_is_retried_and_loaded_file_is_not_reread(
    warehouse, sender, landing
):
    loader = Loader(warehouse, landing)
    sender.send("orders.csv.gz", "1")
    truncate_file(sender.folder / "orders.csv.gz")
    assert rows_of(loader.copy_into(), "first_error_message") == [
        ("bad compression in orders.csv.gz",)
    ]

    sender.send("orders.csv.gz", "1")
    loader.copy_into()
    truncate_file(sender.folder / "orders.csv.gz")
    sender.send("orders.csv", "2")
    assert rows_of(loader.copy_into(), "file_name", "status") == [
        ("orders.csv", "LOADED")
    ]
    assert ids(warehouse, ORDERS) == [1, 2]


def test_first_load_is_idempotent_and_not_logged(warehouse, landing, one_bad_record):
    expected_counts = dict.fromkeys((entity.table for entity in ENTITIES), 0)
    expected_counts |= {"stg_regions": 1, "stg_orders": 1, "stg_order_items": 1}
    for _ in range(2):
        assert dict(first_load(warehouse, landing).collect()) == expected_counts
    assert warehouse.log.read().isEmpty() and warehouse.control_view().isEmpty()
    assert len(warehouse.spark.catalog.listDatabases(f"{warehouse.prefix}*")) == 3


def test_run_logs_failure_before_raising(warehouse, sender, landing, one_bad_record):
    with pytest.raises(LoadError):
        load_all(warehouse, landing, lambda: NOON)
    sender.send("a/orders.csv.2", "3", "4")
    assert (
        load_all(warehouse, landing, lambda: LATER)
        == "carga concluída em 2025-03-01 13:00:00.000"
    )

    log_df = warehouse.log.read()
    assert rows_of(
        log_df, "load_start_ts", "file_name", "status", "rows_parsed", "rows_loaded"
    ) == [
        (NOON, "a/orders.csv.1", "FAILED", 2, 0),
        (NOON, "a/orders.csv.2", "FAILED", 2, 0),
        (NOON, "a/regions.csv", "LOADED", 1, 1),
        (NOON, "b/orders.csv", "LOADED", 1, 1),
        (LATER, "a/order_items.csv", "LOADED", 1, 1),
        (LATER, "a/orders.csv.1", "LOADED", 2, 2),
        (LATER, "a/orders.csv.2", "LOADED", 2, 2),
    ]
    assert (
        list(dict(rows_of(log_df, "log_id", "load_start_ts")).values())
        == [NOON] * 4 + [LATER] * 3
    )


@pytest.mark.parametrize("renames", range(8))
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    warehouse, sender, landing, renames
):
    sender.send("regions.csv", "1", "1")
    sender.send("orders.csv", "2")
    with stopped_after(renames):
        load_all(warehouse, landing)

    restarted = Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)
    load_all(restarted, landing)
    assert (ids(restarted, REGIONS), ids(restarted, ORDERS)) == ([1, 1], [2])
    for table in (restarted.history, restarted.log):
        assert rows_of(table.read(), "file_name", "status") == [
            ("orders.csv", "LOADED"),
            ("regions.csv", "LOADED"),
        ]


def test_run_aborts_when_concurrent_run_commits_first(
    warehouse, sender, landing, monkeypatch
):
    sender.send("orders.csv", "1")
    read_lines = LandingArea.lines

    def read_after_concurrent_run(*args):
        monkeypatch.undo()
        load_all(Warehouse(warehouse.spark, warehouse.root, warehouse.prefix), landing)
        return read_lines(*args)

    monkeypatch.setattr(LandingArea, "lines", read_after_concurrent_run)
    with pytest.raises(OverlappingLoadError):
        load_all(warehouse, landing)
    load_all(warehouse, landing)
    assert (ids(warehouse, ORDERS), warehouse.log.read().count()) == ([1], 1)


def test_task_retries_preserve_row_numbers(
    spark, warehouse, sender, landing, monkeypatch
):
    sender.send("orders.csv", *map(str, range(1, 3001)))
    read_lines = LandingArea.lines

    @F.udf("string")
    def fail_once(line):
        if line.endswith("500") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return line

    monkeypatch.setattr(
        LandingArea,
        "lines",
        lambda *args: read_lines(*args).withColumn("line_text", fail_once("line_text")),
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        Loader(warehouse, landing).copy_into()
    assert rows_of(warehouse.staged(ORDERS), "order_id", "stg_row_number") == [
        (n, n) for n in range(1, 3001)
    ]


def test_load_cleans_up_scratch_folders(spark, warehouse, sender, landing):
    sender.send("orders.csv", "1")
    folders_before = get_checkpoint_folder(spark).names()
    load_all(warehouse, landing)
    assert get_checkpoint_folder(spark).names() == folders_before


def test_manual_loads_can_be_logged_afterwards(warehouse, sender, landing):
    for name, load_ts in {"regions.csv": NOON, "orders.csv": LATER}.items():
        sender.send(name, "1")
        Loader(warehouse, landing, clock=lambda load_ts=load_ts: load_ts).copy_into()
    assert rows_of(log_attempts_since(warehouse, LATER), "log_id", "table_name") == [
        (1, "stg_orders")
    ]


def test_control_view_reflects_new_entries_and_masks_later_failure(spark, warehouse):
    def append_log_entry(log_id, table, count, status, hour):
        ts = datetime(2025, 3, 1, hour)
        warehouse.log.append(
            make_df(
                spark,
                LOG_FIELDS,
                [(log_id, table, "", count, count, status, None, ts, ts)],
            )
        )

    append_log_entry(1, "stg_regions", 5, "LOADED", 9)
    assert warehouse.set_up().control_view().count() == 1
    append_log_entry(2, "stg_orders", 150, "LOADED", 10)
    append_log_entry(3, "stg_orders", 0, "FAILED", 11)

    assert list(
        map(tuple, spark.table(f"{warehouse.prefix}staging.vw_ultima_carga").collect())
    ) == [
        ("stg_orders", datetime(2025, 3, 1, 11), 150, "LOADED"),
        ("stg_regions", datetime(2025, 3, 1, 9), 5, "LOADED"),
    ]
    assert rows_of(
        summarize_last_run(warehouse.log.read()), "table_name", "ultimo_status"
    )[0] == ("stg_orders", "FAILED")


def assert_new_ids(logged_df, snapshot):
    new_ids = [log_id for (log_id,) in rows_of(logged_df, "log_id")]
    assert len(set(new_ids)) == len(new_ids)
    assert new_ids[0] > snapshot.log().agg(F.max("log_id")).first()[0]


def test_snapshot_run_logs_its_load_attempts(spark, snapshot):
    logged_df = loads.load_all_staging(spark, snapshot.folder)
    normalized_df = logged_df.withColumn(
        "error_message", F.isnotnull("error_message")
    ).drop("log_id")
    assert_matches_sql(
        normalized_df,
        sql.prepend_shared_ctes("SELECT * FROM next_run_entries"),
        snapshot.folder,
    )
    assert_new_ids(logged_df, snapshot)


def test_snapshot_log_append_includes_all_attempts_since_start_time(spark, snapshot):
    logged_df = monitoring.load_log_append(spark, snapshot.folder)
    statement = sql.prepend_shared_ctes("SELECT * FROM last_month_entries")
    assert_matches_sql(logged_df.drop("log_id"), statement, snapshot.folder)
    assert_new_ids(logged_df, snapshot)
