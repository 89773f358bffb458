"""Daily sales mart, refreshed incrementally from rows staged since the last refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_money
from quayside.functions.times import timestamp_literal
from quayside.operators.joins import lookup_join, prefilter_by_batch_keys
from quayside.operators.versions import get_latest_records
from quayside.schema import LOAD_ORDER, moment, whole
from quayside.storage.scratch import pin, pin_scope
from quayside.storage.warehouse import MARTS, Warehouse

_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "total_amount",
    "shipping_cost",
    *LOAD_ORDER,
)

# Processed orders are partitioned by month, so a refresh reads only the partitions of the dates it recomputes.
_ORDER_MONTH_SQL = "string(trunc(order_date, 'month'))"


class DailySales:
    """Order counts, buyer counts and amounts per order date. Every refresh gives the same result as a full rebuild.

    Alongside the mart, it stores the processed version of each order and a high-water mark for staging.
    """

    def __init__(self, warehouse: Warehouse):
        self._days = warehouse.keyed_table(MARTS, "daily_sales", ["order_date"])
        self._counted = warehouse.keyed_table(
            MARTS, "daily_sales_orders", ["order_id"], _ORDER_MONTH_SQL
        )
        self._progress = warehouse.table(
            MARTS, "daily_sales_progress", [moment("read_until"), whole("version")]
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def refresh(self, orders: DataFrame, version: int = 1) -> None:
        """Recompute the dates affected by new rows in staged ``orders``, including historical dates.

        The mart is written first and the checkpoint last, so an interrupted refresh is safe to rerun.
        A new ``version`` of the staging table may have lost rows, so it triggers a full rebuild.
        """
        checkpoint = self._progress.read().first() if self._progress.exists() else None
        with pin_scope(orders.sparkSession):
            if checkpoint and checkpoint.version == version:
                # The high-water mark is inclusive because a later load may have the same timestamp.
                changes = self._apply(
                    orders.where(
                        F.col("stg_load_ts") >= timestamp_literal(checkpoint.read_until)
                    )
                )
            else:
                changes = self._build(orders)
            if not changes.isEmpty():
                self._progress.replace(
                    changes.selectExpr(
                        "max(stg_load_ts) AS read_until", f"{version} AS version"
                    )
                )

    def _build(self, orders: DataFrame) -> DataFrame:
        self._counted.replace(
            _repartition_by_month(
                get_latest_records(orders, "order_id", _ORDER_COLUMNS)
            )
        )
        processed = self._counted.read()
        self._days.replace(daily_totals(processed))
        return processed

    def _apply(self, batch: DataFrame) -> DataFrame:
        processed = self._counted.read()
        # An interrupted refresh may have counted an order under any date it has had since the checkpoint.
        incoming = get_latest_records(
            batch, "order_id", _ORDER_COLUMNS, dates=F.collect_set("order_date")
        )
        changes = pin(
            _get_newer_versions(
                incoming, prefilter_by_batch_keys(processed, batch, "order_id")
            )
        )
        if changes.isEmpty():
            return changes
        affected_dates = pin(
            changes.selectExpr("explode(dates) AS order_date").dropna().distinct()
        )
        changes = changes.drop("dates")
        month_orders = self._counted.read(
            [
                month
                for (month,) in affected_dates.selectExpr(_ORDER_MONTH_SQL)
                .distinct()
                .collect()
            ]
        )
        unchanged = lookup_join(
            month_orders, affected_dates, "order_date", "left_semi"
        ).join(changes, "order_id", "left_anti")
        updated_totals = affected_dates.join(
            daily_totals(unchanged.unionByName(changes)), "order_date", "left"
        )
        self._days.upsert(updated_totals, delete=F.isnull("orders"))
        self._counted.upsert(_repartition_by_month(changes))
        return changes


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate the mart's metrics by order date. ``orders`` must have one row per order."""
    return (
        orders.where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_money("total_amount").alias("total_amount"),
            sum_money("shipping_cost").alias("shipping_cost"),
        )
    )


def _repartition_by_month(orders: DataFrame) -> DataFrame:
    """Rebalance so that each month is written as a few well-sized files instead of one small file per task."""
    return (
        orders.withColumn("_month", F.expr(_ORDER_MONTH_SQL))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _get_newer_versions(incoming: DataFrame, processed: DataFrame) -> DataFrame:
    """Return incoming orders that are new or supersede the processed version, appending its date to ``dates``."""
    load_order_sql = f"struct({', '.join(LOAD_ORDER)})"
    previous = processed.selectExpr(
        "order_id", f"{load_order_sql} AS counted_place", "order_date AS counted_date"
    )
    return (
        incoming.join(previous, "order_id", "left")
        .where(f"counted_place IS NULL OR {load_order_sql} > counted_place")
        .selectExpr(*_ORDER_COLUMNS, "array_append(dates, counted_date) AS dates")
    )
