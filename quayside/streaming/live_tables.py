"""Tables maintained incrementally by streaming from the staging tables and the load log.

None of them uses a watermark: late data is never dropped, so results don't depend on how the input
was ordered or batched. Each micro-batch writes only the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.monitoring.health import FAILED_CONDITION
from quayside.operators.versions import get_latest_records
from quayside.schema import LAST_LOAD_COLUMNS, LOG_TABLE, ORDER_ITEMS, ORDERS
from quayside.storage.warehouse import CORE, STAGING
from quayside.streaming.runner import LOAD_INTERVAL
from quayside.streaming.sinks import DeduplicatedStream, StreamingAggregate

ALERT_WINDOW = "2 hours"
ALERT_MIN_FAILURES = 2

# Regardless of log size, its aggregates hold at most one row per table and load interval.
_LOG_STATE_PARTITIONS = 4


def last_load(log: DataFrame) -> DataFrame:
    """Return the control view's columns plus the status of each table's latest log row."""
    latest_status_expr = "max_by(status, struct(load_end_ts, log_id)) AS newest_status"
    return log.groupBy("table_name").agg(
        *map(F.expr, (*LAST_LOAD_COLUMNS, latest_status_expr))
    )


def failure_alerts(log: DataFrame) -> DataFrame:
    """Return sliding windows with repeated failures per table. Counts only grow, so alerts are never retracted."""
    return (
        log.groupBy("table_name", F.window("load_end_ts", ALERT_WINDOW, LOAD_INTERVAL))
        .agg(
            F.count("*").alias("attempts"),
            F.expr(f"count_if({FAILED_CONDITION}) AS failed_attempts"),
            F.expr(f"max(if({FAILED_CONDITION}, load_end_ts, NULL)) AS last_failure"),
        )
        .where(F.col("failed_attempts") >= ALERT_MIN_FAILURES)
        .selectExpr(
            "table_name",
            "window.start AS window_start",
            "window.end AS window_end",
            "attempts",
            "failed_attempts",
            "last_failure",
        )
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest record for each order by load order, which may differ from stream arrival order."""
    return get_latest_records(orders, ORDERS.key, versions=F.count("*"))


def order_arrivals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the first load time of each order's items and header.

    Aggregating a union keeps one small state row per order, whereas a stream-stream join would buffer every row.
    """
    return (
        items.selectExpr("order_id", "stg_load_ts AS item_load")
        .unionByName(
            orders.selectExpr("order_id", "stg_load_ts AS order_load"),
            allowMissingColumns=True,
        )
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("item_load").alias("item_rows"),
            F.min("item_load").alias("first_item_load"),
            F.min("order_load").alias("first_order_load"),
        )
    )


LAST_LOAD = StreamingAggregate(
    STAGING,
    "live_last_load",
    last_load,
    (LOG_TABLE,),
    keys=("table_name",),
    max_partitions=_LOG_STATE_PARTITIONS,
)
FAILURE_ALERTS = StreamingAggregate(
    STAGING,
    "failure_alerts",
    failure_alerts,
    (LOG_TABLE,),
    keys=("table_name", "window_start"),
    max_partitions=_LOG_STATE_PARTITIONS,
)
CURRENT_ORDERS = StreamingAggregate(
    CORE, "live_orders", current_orders, (ORDERS.table,), keys=("order_id",)
)
ITEMS_AWAITING_ORDER = StreamingAggregate(
    STAGING,
    "items_awaiting_order",
    order_arrivals,
    (ORDERS.table, ORDER_ITEMS.table),
    keys=("order_id",),
    shown=f"""item_rows > 0
        AND (first_order_load IS NULL OR first_order_load > first_item_load + INTERVAL {LOAD_INTERVAL})""",
)
DISTINCT_ITEMS = DeduplicatedStream(CORE, "distinct_items", ORDER_ITEMS)

LIVE_TABLES = (
    LAST_LOAD,
    FAILURE_ALERTS,
    CURRENT_ORDERS,
    ITEMS_AWAITING_ORDER,
    DISTINCT_ITEMS,
)
