"""Routine checks: row counts and the latest load status for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.unions import union_all
from quayside.schema import ENTITIES, LAST_LOAD_SQL, LOADED, Staging


def get_row_counts(staging: Staging) -> DataFrame:
    """Return the row count (``linhas``) of each staging table (``tabela``) without reading any columns."""
    return union_all(
        staging.staged(entity).selectExpr(
            f"'{entity.table}' AS tabela", "count(*) AS linhas"
        )
        for entity in ENTITIES
    )


def last_load(log: DataFrame) -> DataFrame:
    """Return each table's last load time, total rows across all loads and maximum status, most recent first.

    The maximum status is not necessarily the latest: ``LOADED`` masks a later ``FAILED``. See ``summarize_last_run``.
    """
    return log.sparkSession.sql(LAST_LOAD_SQL, log=log)


def summarize_last_run(log: DataFrame) -> DataFrame:
    """Return the final status and rows loaded for each table's latest run, and the time of its last successful load."""
    runs = log.groupBy("table_name", "load_start_ts").agg(
        F.max(F.struct("load_end_ts", "log_id", "status", "error_message")).alias(
            "newest"
        ),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.max(F.when(F.col("status") == LOADED, F.col("load_end_ts"))).alias(
            "last_success"
        ),
    )
    return (
        runs.groupBy("table_name")
        .agg(
            F.max(F.struct("newest.*", "load_start_ts", "rows_loaded")).alias("run"),
            F.max("last_success").alias("last_success"),
        )
        .selectExpr(
            "table_name",
            "run.load_end_ts AS ultima_carga",
            "run.load_start_ts AS run_start",
            "run.rows_loaded AS total_linhas_carregadas_execucao",
            "run.status AS ultimo_status",
            "run.error_message",
            "last_success",
        )
    )
