"""Per-column profiles of how landed fields would be parsed and cast, without loading any data.

All functions take ``records`` with the columns ``table_name`` and ``line_text``, and scan it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quayside.functions.conversion import try_cast_by_type_sql
from quayside.loading.records import NUMBER_TYPES, cells_sql
from quayside.sources.csv_format import CsvFormat

_COLUMN_KEYS = ("table_name", "column_name")


def null_spellings(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Count fields that load as null, by column and null token. ``spelling`` is null for a missing field."""
    return (
        _explode_cells(records, replace(csv_format, null_tokens=()))
        .where(f"{csv_format.null_if_token_sql('raw_value')} IS NULL")
        .groupBy(*_COLUMN_KEYS, F.col("raw_value").alias("spelling"))
        .agg(F.count("*").alias("fields"))
    )


def number_conversions(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return converted, rounded and rejected field counts and the value range for each numeric column."""
    dropped_digits = (
        "substr(substring_index(raw_value, '.', -1), if(sql_type = 'bigint', 1, 3))"
    )
    is_rounded = f"value IS NOT NULL AND contains(raw_value, '.') AND replace({dropped_digits}, '0') != ''"
    return _cast_and_group_cells(
        records, csv_format, NUMBER_TYPES, "decimal(21,2)"
    ).agg(
        F.count("value").alias("converted"),
        F.expr(f"count_if({is_rounded}) AS rounded"),
        F.expr("count(raw_value) - count(value) AS rejected"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def date_conversions(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return converted and rejected field counts and the date range for each date column."""
    return _cast_and_group_cells(records, csv_format, ["date"], "date").agg(
        F.count("value").alias("converted"),
        F.expr("count(raw_value) - count(value) AS rejected"),
        F.min("value").alias("earliest"),
        F.max("value").alias("latest"),
    )


def text_lengths(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return each text column's length limit, maximum length, and field counts at and over the limit."""
    return (
        _explode_cells(records, csv_format)
        .where("sql_type = 'string'")
        .groupBy(*_COLUMN_KEYS, "char_limit")
        .agg(
            F.expr("max(length(raw_value)) AS longest"),
            F.expr("count_if(length(raw_value) = char_limit) AS at_limit"),
            F.expr("count_if(length(raw_value) > char_limit) AS over_limit"),
        )
    )


def _cast_and_group_cells(
    records: DataFrame,
    csv_format: CsvFormat,
    sql_types: Sequence[str],
    result_type: str,
) -> GroupedData:
    """Cast cells whose column type is in ``sql_types``, add the result as ``value``, and group by column."""
    value = F.expr(
        try_cast_by_type_sql("raw_value", "sql_type", sql_types, result_type)
    )
    cells = _explode_cells(records, csv_format).where(
        F.col("sql_type").isin(*sql_types)
    )
    return cells.withColumn("value", value).groupBy(*_COLUMN_KEYS)


def _explode_cells(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    return records.selectExpr("table_name", f"inline({cells_sql(csv_format)})").select(
        "*", "spec.*"
    )
