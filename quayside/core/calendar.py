"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest staged order date, with calendar attributes."""
    min_day, max_day = orders.agg(
        F.unix_date(F.min("order_date")), F.unix_date(F.max("order_date"))
    ).first()
    days_df = (
        orders.sparkSession.range(0)
        if min_day is None
        else orders.sparkSession.range(min_day, max_day + 1)
    )
    return days_df.selectExpr(
        "date_from_unix_date(int(id)) AS calendar_day"
    ).selectExpr(
        "calendar_day",
        "trunc(calendar_day, 'month') AS month_start",
        "trunc(calendar_day, 'quarter') AS quarter_start",
        "year(calendar_day) AS calendar_year",
        "extract(YEAROFWEEK FROM calendar_day) AS iso_year",
        "weekofyear(calendar_day) AS iso_week",
        "weekday(calendar_day) + 1 AS iso_weekday",
        "weekday(calendar_day) >= 5 AS is_weekend",
    )
