"""Reconciliation checks across source files, staging tables, the copy history and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.loading.pending import filter_entity_files
from quayside.loading.records import faults, with_typed_columns
from quayside.operators.joins import lookup_join
from quayside.operators.sequences import SkewSafeWindow
from quayside.operators.unions import union_all
from quayside.schema import ENTITIES, LOADED, Entity, Staging
from quayside.sources.archive import archived_files, archived_records
from quayside.sources.csv_format import STANDARD_CSV, CsvFormat
from quayside.storage.scratch import pin

_LOAD_KEYS = ["table_name", "file_name", "load_time"]


def reconcile_history_with_staging(history: DataFrame, staging: Staging) -> DataFrame:
    """Compare the recorded row count of each file load with the actual row count in staging.

    ``verdict`` is ``ok``, ``mismatch``, or ``unrecorded`` if the load is missing from the history.
    """
    table_names = [entity.table for entity in ENTITIES]
    recorded_loads = (
        history.where(
            (F.col("status") == LOADED) & F.col("table_name").isin(table_names)
        )
        .groupBy(_LOAD_KEYS)
        .agg(F.max("row_count").alias("recorded_rows"), F.lit(True).alias("recorded"))
    )
    verdict_sql = """CASE
        WHEN recorded IS NULL THEN 'unrecorded' WHEN recorded_rows = staged_rows THEN 'ok' ELSE 'mismatch'
    END"""
    return (
        recorded_loads.join(summarize_staged_loads(staging), _LOAD_KEYS, "full")
        .fillna(0, ["staged_rows"])
        .select(
            *_LOAD_KEYS,
            "recorded_rows",
            "staged_rows",
            "last_row_number",
            F.expr(verdict_sql).alias("verdict"),
        )
    )


def summarize_staged_loads(staging: Staging) -> DataFrame:
    """Compute ``staged_rows`` and ``last_row_number`` for each file load from the lineage columns."""
    lineage = union_all(
        staging.staged(entity).selectExpr(
            f"'{entity.table}' AS table_name",
            "stg_file_name AS file_name",
            "stg_load_ts AS load_time",
            "stg_row_number",
        )
        for entity in ENTITIES
    )
    return lineage.groupBy(_LOAD_KEYS).agg(
        F.count("*").alias("staged_rows"),
        F.max("stg_row_number").alias("last_row_number"),
    )


def find_unlogged_attempts(history: DataFrame, log: DataFrame) -> DataFrame:
    """Find load attempts that fall outside every logged run for their table and stage location.

    Avoids a range join by merging run starts, attempts and run ends into one timeline, where a
    running total tracks the number of open runs.
    """
    columns = [
        "table_name",
        "file_name",
        "stage_location",
        "load_time",
        "status",
        "row_count",
    ]
    attempts = history.select(columns).distinct().withColumn("runs_closed", F.lit(0))
    run_boundaries = log.where("load_start_ts <= load_end_ts").selectExpr(
        "table_name",
        "stage_path AS stage_location",
        "stack(2, load_start_ts, -1, load_end_ts, 1) AS (load_time, runs_closed)",
    )
    events = attempts.unionByName(run_boundaries, allowMissingColumns=True)
    # On timestamp ties, starts sort before attempts and ends after them, so both bounds are inclusive.
    timeline = SkewSafeWindow.of(
        events, ["table_name", "stage_location"], ["load_time", "runs_closed"]
    )
    cumulative = timeline.with_running_total("open_runs", -F.col("runs_closed"))
    return cumulative.rows.where("runs_closed = 0 AND open_runs = 0").select(columns)


def reconcile_files_with_staging(
    lines: DataFrame, staging: Staging, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Compare archived files, record by record, with the staged rows from their latest load.

    ``verdict`` is ``same``, ``different``, ``not_staged`` or ``not_in_file``. Files without staged rows
    are not parsed and produce no output.
    """
    latest_loads = pin(
        summarize_staged_loads(staging)
        .join(
            filter_entity_files(archived_files(lines)),
            ["table_name", "file_name"],
            "left_semi",
        )
        .groupBy("table_name", "file_name")
        .agg(F.max("load_time").alias("stg_load_ts"))
    )
    loaded_lines = lookup_join(
        lines, latest_loads.drop("stg_load_ts"), "file_name", "inner"
    )
    is_valid = F.size(faults(csv_format)) == 0
    records = pin(
        archived_records(loaded_lines.drop("modified_at")).withColumn(
            "is_good", is_valid
        )
    )

    def reconcile_entity(entity: Entity) -> DataFrame:
        table_filter = F.col("table_name") == entity.table
        values = F.struct(*entity.columns)
        file_records = with_typed_columns(
            records.where(table_filter), entity, csv_format
        ).select(
            "file_name",
            "record_number",
            "line_no",
            F.when(F.col("is_good"), values).alias("in_file"),
        )
        staged_rows = staging.staged(entity).withColumnsRenamed(
            {"stg_file_name": "file_name", "stg_row_number": "record_number"}
        )
        latest_staged = lookup_join(
            staged_rows,
            latest_loads.where(table_filter),
            ["file_name", "stg_load_ts"],
            "left_semi",
        )
        verdict_sql = """CASE
            WHEN staged IS NULL THEN 'not_staged'
            WHEN line_no IS NULL THEN 'not_in_file'
            WHEN in_file <=> staged THEN 'same'
            ELSE 'different'
        END"""
        join_keys = ["file_name", "record_number"]
        return file_records.join(
            latest_staged.select(*join_keys, values.alias("staged")), join_keys, "full"
        ).selectExpr(
            *join_keys,
            f"'{entity.table}' AS table_name",
            "line_no",
            f"{verdict_sql} AS verdict",
        )

    return union_all(map(reconcile_entity, ENTITIES))
