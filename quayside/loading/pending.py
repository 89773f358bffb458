"""Identify landed files that have not been loaded yet.

A file version is identified by its table, name and modification time. It is pending until the copy
history records it as loaded, so failed files are retried and overwritten files are reloaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.file_names import resolve_table_name
from quayside.schema import ENTITIES, LOADED, Entity


def filter_entity_files(
    files_df: DataFrame, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Keep the rows whose ``file_name`` belongs to one of ``entities``, and add ``table_name``."""
    table_names = [entity.table for entity in entities]
    # The explode blocks predicate pushdown, which would evaluate this filter per line instead of per file.
    resolved_df = files_df.withColumn(
        "table_name", F.explode(F.array(resolve_table_name("file_name")))
    )
    return resolved_df.where(F.col("table_name").isin(table_names))


def get_pending_files(
    files_df: DataFrame, history_df: DataFrame, retry: bool = True
) -> DataFrame:
    """Return the file versions not loaded yet. If ``retry`` is false, return only those never attempted."""
    processed_df = history_df.where(F.col("status") == LOADED) if retry else history_df
    versions_df = processed_df.selectExpr(
        "table_name", "file_name", "file_modified AS modified_at"
    )
    return files_df.join(versions_df, versions_df.columns, "left_anti")


def get_file_states(files_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each file's load state and whether the next run will pick it up.

    ``state`` is ``unmatched`` (belongs to no table), ``loaded``, ``changed`` (a different version was
    loaded), ``retry`` (attempted but never loaded) or ``new``.
    """
    landed_df = files_df.select(
        "file_name", "modified_at", resolve_table_name("file_name").alias("table_name")
    )
    attempts_df = history_df.select(
        "file_name", "table_name", "file_modified", "load_time", "status"
    )
    versions_df = (
        landed_df.unionByName(attempts_df, allowMissingColumns=True)
        .groupBy("file_name", "table_name", F.coalesce("modified_at", "file_modified"))
        .agg(
            F.max("modified_at").alias("landed_version"),
            F.bool_or(F.col("status") == LOADED).alias("loaded"),
            F.max("load_time").alias("load_time"),
        )
    )
    state_sql = """CASE
        WHEN table_name IS NULL THEN 'unmatched'
        WHEN bool_or(loaded AND landed_version IS NOT NULL) THEN 'loaded'
        WHEN bool_or(loaded) THEN 'changed'
        WHEN count(load_time) > 0 THEN 'retry'
        ELSE 'new'
    END"""
    return (
        versions_df.groupBy("file_name", "table_name")
        .agg(
            F.max("landed_version").alias("modified_at"),
            F.expr(state_sql).alias("state"),
            F.expr(state_sql).isin("changed", "retry", "new").alias("pending"),
            F.max("load_time").alias("last_attempt"),
        )
        .where("modified_at IS NOT NULL")
    )
