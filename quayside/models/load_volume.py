"""Expected daily load volume and anomaly detection for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_units
from quayside.monitoring.health import fill_missing_days

ANOMALY_THRESHOLD_STDDEVS = 3

# Prevents floating-point noise from being flagged as an anomaly when a table's volumes fit exactly.
_ROW_COUNT_TOLERANCE = 0.001


def estimate_expected_volumes(log: DataFrame) -> DataFrame:
    """Fit each table's daily row count by least squares, with an intercept per weekday and a shared linear trend.

    After centering both day and volume on their weekday means, the trend is the slope of the centered
    values. This lets window functions fit all tables at once, over one row per table and day.
    """
    daily_volumes = log.groupBy(
        "table_name", F.to_date("load_end_ts").alias("load_day")
    )
    daily_volumes = fill_missing_days(
        daily_volumes.agg(sum_units("rows_loaded").alias("rows_loaded"))
    )
    table_window = Window.partitionBy("table_name")
    weekday_window = Window.partitionBy("table_name", F.dayofweek("load_day"))

    day_number = F.unix_date("load_day")
    offset = F.col("offset")
    cross_product_sum = F.sum(offset * F.expr("rows_loaded - level")).over(table_window)
    slope = F.coalesce(
        F.try_divide(cross_product_sum, F.sum(offset * offset).over(table_window)),
        F.lit(0.0),
    )
    residual = F.expr("rows_loaded - expected_rows")
    rmse = F.sqrt(F.avg(residual * residual).over(table_window))
    return (
        daily_volumes.withColumn("level", F.avg("rows_loaded").over(weekday_window))
        .withColumn("offset", day_number - F.avg(day_number).over(weekday_window))
        .withColumn("expected_rows", F.col("level") + slope * offset)
        .withColumn(
            "unusual",
            F.abs(residual) > _ROW_COUNT_TOLERANCE + ANOMALY_THRESHOLD_STDDEVS * rmse,
        )
        .drop("level", "offset")
    )
