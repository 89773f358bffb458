"""Maintenance jobs that rewrite staging tables instead of appending to them.

Each table is replaced atomically, so an interrupted job loses no data and is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.operators.joins import lookup_join
from quayside.schema import ENTITIES, LOAD_ORDER
from quayside.session import run_concurrently
from quayside.storage.scratch import pin, pin_scope
from quayside.storage.tables import Table
from quayside.storage.warehouse import Warehouse


def purge_superseded(table: Table) -> None:
    """Keep only the latest load of each file. A table without superseded rows is not rewritten."""
    df = table.read()
    with pin_scope(table.spark):
        reloaded_files_df = pin(
            df.groupBy("stg_file_name")
            .agg(
                F.min("stg_load_ts").alias("first_load"),
                F.max("stg_load_ts").alias("last_load"),
            )
            .where("first_load < last_load")
            .drop("first_load")
        )
        if not reloaded_files_df.isEmpty():
            joined_df = lookup_join(df, reloaded_files_df, "stg_file_name")
            table.replace(
                joined_df.where("last_load IS NULL OR stg_load_ts = last_load").select(
                    df.columns
                )
            )


def compact(table: Table, sort_columns: Sequence[str] = LOAD_ORDER) -> None:
    """Compact the many small files written by half-hourly loads into a few large ones.

    Rows are range-partitioned and sorted by ``sort_columns``, so a filter on the first one can skip whole files.
    """
    table.replace(
        table.read()
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def compact_staging(warehouse: Warehouse) -> None:
    """Compact the seven staging tables, the quarantine table, the load log and the copy history."""
    warehouse.finish_interrupted_loads()
    sort_columns_by_table = dict.fromkeys(
        [*map(warehouse.staging, ENTITIES), warehouse.quarantine], LOAD_ORDER
    )
    sort_columns_by_table |= {
        warehouse.log: ("log_id",),
        warehouse.history: ("load_time", "file_name"),
    }
    run_concurrently(
        warehouse.spark,
        lambda table: compact(table, sort_columns_by_table[table]),
        sort_columns_by_table,
    )


def roll_back(warehouse: Warehouse, cutoff: datetime) -> None:
    """Roll back all loads after ``cutoff``. Their files become pending again; the load log is left unchanged."""
    warehouse.finish_interrupted_loads()
    tables = [*map(warehouse.staging, ENTITIES), warehouse.quarantine]
    run_concurrently(
        warehouse.spark,
        lambda table: _delete_where(
            table, F.col("stg_load_ts") > timestamp_literal(cutoff)
        ),
        tables,
    )
    # Delete from the history last, so a file cannot be reloaded while its rows are still staged.
    _delete_where(warehouse.history, F.col("load_time") > timestamp_literal(cutoff))


def _delete_where(table: Table, condition: Column) -> None:
    df = table.read()
    if not df.where(condition).isEmpty():
        table.replace(df.where(~condition))
