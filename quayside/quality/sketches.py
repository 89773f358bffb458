"""Statistics for large staging tables, computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import truncate_to_month
from quayside.operators.unions import union_all
from quayside.schema import ORDER_ITEMS, ORDERS, Entity, Staging

JOIN_COLUMNS = (
    (ORDERS, "customer_id"),
    (ORDER_ITEMS, "order_id"),
    (ORDER_ITEMS, "product_id"),
)

# Each theta sketch keeps the 2^15 smallest hashes: at most 256 KB, with a standard error of 0.55%.
_SKETCH_BITS = 15

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
_RANK_ERROR = 0.0005


def find_hot_keys(staging: Staging, min_share: float = 0.01) -> DataFrame:
    """Find join key values that account for at least ``min_share`` of a column's non-null rows.

    The first pass finds a bounded list of candidates and the second counts only those, which gives
    exact counts without aggregating every distinct value.
    """

    def count_candidates(entity: Entity, column: str) -> DataFrame:
        non_null_df = staging.staged(entity).where(f"{column} IS NOT NULL")
        candidates = non_null_df.freqItems([column], min_share / 2).first()[0]
        candidate_key = F.when(F.col(column).isin(candidates), F.col(column))
        return (
            non_null_df.groupBy(candidate_key.alias("key_value"))
            .agg(F.count("*").alias("estimated_rows"))
            .selectExpr(
                f"'{entity.table}' AS table_name", f"'{column}' AS column_name", "*"
            )
        )

    column_window = Window.partitionBy("table_name", "column_name")
    return (
        union_all(count_candidates(entity, column) for entity, column in JOIN_COLUMNS)
        .withColumn("total_rows", F.sum("estimated_rows").over(column_window))
        .where(f"key_value IS NOT NULL AND estimated_rows >= {min_share} * total_rows")
    )


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable theta ``sketch`` per order month that depends only on the set of buyer ids."""
    return (
        orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("staged_rows"),
            F.theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers from the monthly sketches.

    The unpartitioned window has only one row per month, regardless of order volume.
    """
    cumulative_sketch = F.theta_union_agg("sketch", _SKETCH_BITS).over(
        Window.orderBy("order_month")
    )
    return sketches.select(
        "order_month",
        "staged_rows",
        F.theta_sketch_estimate("sketch").alias("buyers"),
        F.theta_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute approximate quantiles of order totals per load month and channel.

    A sudden change can indicate misaligned columns or a change of units.
    """
    quantiles = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), round(1 / _RANK_ERROR)
    )
    return (
        orders.where("total_amount IS NOT NULL")
        .groupBy(truncate_to_month("stg_load_ts").alias("load_month"), "channel")
        .agg(F.count("*").alias("staged_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )
