"""Read the copy history and write load log entries from it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import Clock, timestamp_literal, utc_now
from quayside.operators.sequences import assign_ids, next_id
from quayside.schema import ENTITIES, Entity
from quayside.storage.scratch import pin_scope
from quayside.storage.warehouse import Warehouse


def get_attempts_since(
    history_df: DataFrame, start_time: datetime, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Return the load attempts for ``entities`` at or after ``start_time``, using a single filtered scan."""
    table_names = [entity.table for entity in entities]
    return history_df.where(
        F.col("table_name").isin(table_names)
        & (F.col("load_time") >= timestamp_literal(start_time))
    ).select(
        "table_name",
        "file_name",
        "stage_location",
        "load_time",
        "row_count",
        "row_parsed",
        "status",
        "first_error_message",
    )


def to_log_entries(attempts_df: DataFrame, start_time: datetime) -> DataFrame:
    """Map copy history rows to load log columns for the run that began at ``start_time``."""
    return attempts_df.selectExpr(
        "table_name",
        "stage_location AS stage_path",
        "row_count AS rows_loaded",
        "row_parsed AS rows_parsed",
        "status",
        "first_error_message AS error_message",
        "file_name",
    ).withColumn("load_start_ts", timestamp_literal(start_time))


def finalize_log_entries(
    entries_df: DataFrame, log_df: DataFrame, end_time: datetime
) -> DataFrame:
    """Add the run's end time and sequential ids that continue from those in ``log_df``."""
    # ``_attempt`` only distinguishes attempts for the same file, so they can be distributed across tasks.
    keyed_df = entries_df.withColumn("_attempt", F.monotonically_increasing_id())
    numbered_df = assign_ids(
        keyed_df, "log_id", ["file_name", "_attempt"], next_id(log_df, "log_id")
    )
    return numbered_df.drop("_attempt").withColumn(
        "load_end_ts", timestamp_literal(end_time)
    )


def log_attempts_since(
    warehouse: Warehouse, start_time: datetime, clock: Clock = utc_now
) -> DataFrame:
    """Append all attempts since ``start_time`` to the load log in one write and return the new rows.

    Attempts that are already logged are logged again. Intended for manual loads, since regular runs
    log their own attempts.
    """
    warehouse.finish_interrupted_loads()
    entries_df = to_log_entries(
        get_attempts_since(warehouse.history.read(), start_time), start_time
    )
    with pin_scope(warehouse.spark):
        return warehouse.log.append(
            finalize_log_entries(entries_df, warehouse.log.read(), clock())
        )
