"""Customer value (RFM) and cohort retention marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from quayside.functions.times import truncate_to_month
from quayside.operators.sequences import SkewSafeWindow
from quayside.operators.versions import get_latest_records
from quayside.storage.scratch import pin

MAX_SCORE = 5

# Maps each score column to the SQL expression it is based on. Higher values are better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "spend_score": "spend",
}


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``spend`` per customer from orders dated before ``as_of``."""
    return (
        get_latest_records(
            orders, "order_id", ["customer_id", "order_date", "total_amount"]
        )
        .where(F.isnotnull("customer_id") & (F.col("order_date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            sum_money("total_amount").alias("spend"),
        )
    )


def customer_value(orders: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return RFM metrics for each known customer with orders, scored by the share of customers ranked lower."""
    segments = get_latest_records(customers, "customer_id", ["customer_segment"])
    rfm_metrics = pin(segments.join(compute_rfm_metrics(orders, as_of), "customer_id"))
    return rfm_metrics.withColumns(_compute_quantile_scores(rfm_metrics, _RFM_MEASURES))


def _compute_quantile_scores(
    df: DataFrame, measures: Mapping[str, str]
) -> dict[str, Column]:
    """Build exact quantile scores without ranking the rows. Only each score's lower bound is collected."""
    stack_args = ", ".join(
        f"'{name}', CAST({measure} AS {MONEY_TOTAL_TYPE})"
        for name, measure in measures.items()
    )
    histogram = (
        df.selectExpr(f"stack({len(measures)}, {stack_args}) AS (name, value)")
        .groupBy("name", "value")
        .count()
    )
    cumulative = SkewSafeWindow.of(histogram, ["name"], ["value"]).with_running_total(
        "no_better", F.col("count")
    )
    score = F.expr(
        f"int(1 + {MAX_SCORE} * (no_better - count) DIV {max(df.count(), 1)})"
    )
    lower_bounds = cumulative.rows.groupBy("name", score).agg(F.min("value")).collect()

    scores = {name: F.lit(1) for name in measures}
    for name, score, lower_bound in sorted(lower_bounds):
        scores[name] = F.when(
            F.expr(f"{measures[name]} >= {lower_bound}"), score
        ).otherwise(scores[name])
    return scores


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of first-time customers that orders in each later month.

    Each customer's orders are reduced to a set of months before the shuffle, so the date range bounds its size.
    """
    active_months = (
        get_latest_records(orders, "order_id", ["customer_id", "order_date"])
        .dropna()
        .groupBy("customer_id")
        .agg(F.collect_set(truncate_to_month("order_date")).alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
    )
    return (
        active_months.groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )
