"""Tests for streaming queries under restarts, replayed batches, late data and rewritten sources.

All input files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from time import sleep
from urllib.parse import urlparse

import pytest

from quayside import load_all
from quayside.loading.upkeep import compact, roll_back
from quayside.schema import LOG_FIELDS, ORDER_ITEMS, ORDERS
from quayside.streaming.ingest import start_ingest
from quayside.streaming.live_tables import (
    CURRENT_ORDERS,
    DISTINCT_ITEMS,
    FAILURE_ALERTS,
    ITEMS_AWAITING_ORDER,
)
from tests.builders import LATER, NOON, make_df, rows_of, staged


def drain_and_read(live_table, warehouse):
    live_table.start(warehouse, every=None, state_partitions=2).awaitTermination()
    return live_table.table(warehouse).read()


def wait_until(condition, timeout_seconds=120):
    for _ in range(10 * timeout_seconds):
        if condition():
            return
        sleep(0.1)
    raise TimeoutError


def delete_last_checkpoint_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    (commits_dir,) = Path(urlparse(warehouse.root.uri).path).glob("streams/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ingest_processes_each_file_exactly_once_on_batch_replay(
    warehouse, sender, landing
):
    sender.send("a/orders.csv", "1")
    sender.send("a/orders.csv.1", "2", "bad")
    start_ingest(warehouse, landing, every=None).awaitTermination()
    delete_last_checkpoint_commit(warehouse)
    sender.send("old/orders.csv.gz", "3", modified=datetime(1999, 1, 1))
    sender.send("b/orders.csv")
    for _ in range(2):
        start_ingest(warehouse, landing, every=None).awaitTermination()

    assert rows_of(warehouse.staged(ORDERS), "order_id") == [(1,), (3,)]
    assert rows_of(warehouse.log.read(), "file_name", "status", "rows_loaded") == [
        ("a/orders.csv", "LOADED", 1),
        ("a/orders.csv.1", "FAILED", 0),
        ("b/orders.csv", "LOADED", 0),
        ("old/orders.csv.gz", "LOADED", 1),
    ]


def test_streaming_ingest_resumes_from_batch_loads(warehouse, sender, landing):
    sender.send("a/orders.csv", "1")
    load_all(warehouse, landing)
    query = start_ingest(warehouse, landing, every="100 milliseconds")
    try:
        for n_loads, (record, modified) in enumerate(
            [("bad", NOON), ("2", NOON + timedelta(microseconds=1))], start=2
        ):
            sender.send("_upload", record, modified=modified)
            (sender.folder / "_upload").rename(sender.folder / "orders.csv")
            wait_until(
                lambda n_loads=n_loads: len(warehouse.history.batches("load"))
                == n_loads
            )
    finally:
        query.stop()
    assert rows_of(warehouse.staged(ORDERS), "order_id") == [(1,), (2,)]
    assert rows_of(warehouse.log.read(), "status") == [
        ("FAILED",),
        ("LOADED",),
        ("LOADED",),
    ]


def test_running_live_table_fails_when_source_is_rewritten(spark, warehouse):
    orders = warehouse.staging(ORDERS)
    orders.append(staged(spark, ORDERS, [{"order_id": 1}]))
    query = CURRENT_ORDERS.start(
        warehouse, every="100 milliseconds", state_partitions=3
    )
    try:
        query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
        compact(orders)
        with pytest.raises(Exception, match="stg_orders was replaced"):
            query.processAllAvailable()
    finally:
        query.stop()
    orders.append(staged(spark, ORDERS, [{"order_id": 2}]))
    assert rows_of(
        drain_and_read(CURRENT_ORDERS, warehouse), "order_id", "versions"
    ) == [(1, 1), (2, 1)]


def test_current_orders_handle_out_of_order_rows_and_batch_replay(spark, warehouse):
    for status, load_ts in (("newer", LATER), ("older", NOON)):
        warehouse.staging(ORDERS).append(
            staged(spark, ORDERS, [{"order_id": 1, "status": status}], load_ts)
        )
        drain_and_read(CURRENT_ORDERS, warehouse)
    delete_last_checkpoint_commit(warehouse)
    assert rows_of(drain_and_read(CURRENT_ORDERS, warehouse), "status", "versions") == [
        ("newer", 2)
    ]

    roll_back(warehouse, NOON)
    assert rows_of(drain_and_read(CURRENT_ORDERS, warehouse), "status", "versions") == [
        ("older", 1)
    ]


@pytest.mark.usefixtures("any_data_size")
def test_items_are_deduplicated_across_batch_replay_and_compaction(spark, warehouse):
    items = warehouse.staging(ORDER_ITEMS)
    for records in (
        [(1, 1), (1, 1), (None, None), (9, 1)],
        [(None, None)],
        [(1, 1), (1, 2), (None, 3)],
    ):
        items.append(
            staged(
                spark,
                ORDER_ITEMS,
                [{"item_id": key, "quantity": units} for key, units in records],
            )
        )
        drain_and_read(DISTINCT_ITEMS, warehouse)
    delete_last_checkpoint_commit(warehouse)
    drain_and_read(DISTINCT_ITEMS, warehouse)
    compact(items)
    expected = [(None, None), (None, 3), (1, 1), (1, 2), (9, 1)]
    assert (
        rows_of(drain_and_read(DISTINCT_ITEMS, warehouse), "item_id", "quantity")
        == expected
    )


def test_order_header_loaded_by_deadline_clears_awaiting_items(spark, warehouse):
    warehouse.staging(ORDER_ITEMS).append(
        staged(spark, ORDER_ITEMS, [{"order_id": key} for key in (1, 2, 3)])
    )
    assert rows_of(drain_and_read(ITEMS_AWAITING_ORDER, warehouse), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]

    cutoff = NOON + timedelta(minutes=30)
    headers = [
        {"order_id": 1, "stg_load_ts": cutoff},
        {"order_id": 2, "stg_load_ts": cutoff + timedelta(seconds=1)},
    ]
    warehouse.staging(ORDERS).append(staged(spark, ORDERS, headers))
    assert rows_of(drain_and_read(ITEMS_AWAITING_ORDER, warehouse), "order_id") == [
        (2,),
        (3,),
    ]


def test_late_arriving_failure_triggers_alert(spark, warehouse):
    def log_failures_and_get_alerts(*timestamps):
        warehouse.log.append(
            make_df(
                spark,
                LOG_FIELDS,
                [{"table_name": "t", "load_end_ts": ts} for ts in timestamps],
            )
        )
        return rows_of(
            drain_and_read(FAILURE_ALERTS, warehouse), "window_start", "failed_attempts"
        )

    assert log_failures_and_get_alerts(NOON, NOON + timedelta(days=400)) == []
    assert log_failures_and_get_alerts(NOON + timedelta(minutes=119)) == [(NOON, 2)]
