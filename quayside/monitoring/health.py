"""Load health trends: failures, days without loads and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_units
from quayside.functions.times import truncate_to_month
from quayside.operators.sequences import SkewSafeWindow
from quayside.schema import LOAD_ORDER, LOADED

# An attempt with a null status was interrupted, which counts as a failure.
FAILED_CONDITION = f"status IS DISTINCT FROM '{LOADED}'"


def find_failure_streaks(history: DataFrame) -> DataFrame:
    """Find each streak of consecutive failed load attempts per file, with its recovery time if any."""
    file_keys = ["table_name", "file_name"]
    attempts = history.groupBy(*file_keys, "load_time").agg(
        F.expr(f"bool_and({FAILED_CONDITION}) AS failed")
    )
    succeeded = F.expr("int(NOT failed)")
    cumulative = SkewSafeWindow.of(
        attempts, file_keys, ["load_time"]
    ).with_running_total("successes", succeeded)
    # Gaps and islands: a streak and the success that ends it have the same number of prior successes.
    return (
        cumulative.rows.groupBy(
            *file_keys, (F.col("successes") - succeeded).alias("spell")
        )
        .agg(
            F.expr("min(load_time) FILTER (WHERE failed) AS first_failed"),
            F.expr("max(load_time) FILTER (WHERE failed) AS last_failed"),
            F.expr("count_if(failed) AS attempts"),
            F.expr("max(load_time) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .where("attempts > 0")
        .drop("spell")
    )


def fill_missing_days(
    daily_counts: DataFrame, end_date: Column | None = None
) -> DataFrame:
    """Add zero-filled rows for the days missing from a DataFrame of ``table_name``, ``load_day`` and counts.

    Each table is filled from its first day through ``end_date``, which defaults to its own last day.
    """
    day_before_next = F.date_sub(
        F.lead("load_day").over(Window.partitionBy("table_name").orderBy("load_day")), 1
    )
    last_day = F.coalesce(
        day_before_next, F.col("load_day") if end_date is None else end_date
    )
    count_columns = [
        name for name in daily_counts.columns if name not in ("table_name", "load_day")
    ]
    return (
        daily_counts.withColumn("last_day", last_day)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "load_day")))
        )
        .selectExpr(
            "table_name",
            "load_day + day AS load_day",
            *(f"if(day = 0, {name}, 0) AS {name}" for name in count_columns),
        )
    )


def daily_health(log: DataFrame) -> DataFrame:
    """Compute each table's daily runs, failures, volume and staleness through the last date in the log."""
    daily_counts = log.groupBy(
        "table_name", F.to_date("load_end_ts").alias("load_day")
    ).agg(
        F.count_distinct("load_start_ts").alias("runs"),
        F.count("*").alias("attempts"),
        F.expr(f"count_if({FAILED_CONDITION}) AS failed_attempts"),
        sum_units("rows_loaded").alias("rows_loaded"),
    )
    last_log_date = log.select(F.to_date(F.max("load_end_ts"))).scalar()
    running_window = Window.partitionBy("table_name").orderBy("load_day")
    last_success = F.max(F.expr("if(attempts > failed_attempts, load_day, NULL)")).over(
        running_window
    )
    return fill_missing_days(daily_counts, last_log_date).withColumn(
        "days_since_success", F.datediff("load_day", last_success)
    )


def arrival_lags(orders: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the lag in days from order date to first staging load, per order month.

    The percentiles are exact. They are computed from a histogram of lags, whose size is bounded by the date range.
    """
    first_arrivals = (
        orders.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min_by(
                F.struct("order_date", "stg_load_ts"), F.struct(*LOAD_ORDER)
            ).alias("first")
        )
        .select("first.*")
        .where("order_date IS NOT NULL")
    )
    lag = F.datediff(F.to_date("stg_load_ts"), "order_date").alias("lag")
    month_window = Window.partitionBy("order_month")
    histogram = (
        first_arrivals.groupBy(
            truncate_to_month("order_date").alias("order_month"), lag
        )
        .count()
        .withColumn("up_to_lag", F.sum("count").over(month_window.orderBy("lag")))
        .withColumn("in_month", F.sum("count").over(month_window))
    )
    return histogram.groupBy("order_month").agg(
        F.sum("count").alias("orders"),
        F.expr(f"sum(if(lag > {late_after_days}, count, 0)) AS late_orders"),
        F.expr(
            "min(lag) FILTER (WHERE 100 * up_to_lag >= 50 * in_month) AS median_lag"
        ),
        F.expr("min(lag) FILTER (WHERE 100 * up_to_lag >= 95 * in_month) AS p95_lag"),
        F.max("lag").alias("max_lag"),
    )
