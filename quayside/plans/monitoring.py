"""Monitoring reports for a snapshot's loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.loading.load_log import (
    get_attempts_since,
    log_attempts_since,
    to_log_entries,
)
from quayside.monitoring import control, health, reconciliation
from quayside.plans.sandbox import Sandbox, held_clock
from quayside.schema import ORDERS, Entity
from quayside.sources.snapshot import Snapshot

LAST_YEAR_START = datetime(2025, 1, 1)
LAST_MONTH_START = datetime(2025, 12, 1)


def staging_row_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the row count of each staging table."""
    return control.get_row_counts(Snapshot(spark, snapshot_dir))


def last_load_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each table's last load time, rows loaded and maximum status, computed directly from the log."""
    return control.last_load(Snapshot(spark, snapshot_dir).log())


def last_load_view(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Create the control view over the restored log table and query it."""
    return (
        Sandbox(spark, snapshot_dir)
        .restore(log=True)
        .warehouse.create_control_view()
        .control_view()
    )


def last_run_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the actual outcome of each table's latest run."""
    return control.summarize_last_run(Snapshot(spark, snapshot_dir).log())


def copy_history_since(
    spark: SparkSession,
    snapshot_dir: str,
    entity: Entity = ORDERS,
    start: datetime = LAST_YEAR_START,
) -> DataFrame:
    """Return one table's load attempts since ``start``."""
    return get_attempts_since(Snapshot(spark, snapshot_dir).history(), start, [entity])


def history_union_all(
    spark: SparkSession, snapshot_dir: str, start: datetime = LAST_YEAR_START
) -> DataFrame:
    """Return all seven tables' load attempts since ``start`` as log entries for a run started at that time."""
    return to_log_entries(
        get_attempts_since(Snapshot(spark, snapshot_dir).history(), start), start
    )


def load_log_append(
    spark: SparkSession, snapshot_dir: str, start: datetime = LAST_MONTH_START
) -> DataFrame:
    """Append the attempts since ``start`` to the log, and return the new rows with their ids."""
    warehouse = Sandbox(spark, snapshot_dir).restore(history=True, log=True).warehouse
    return log_attempts_since(warehouse, start, held_clock).drop("file_name")


def history_staging_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile each load's recorded row count with the actual row count in staging."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reconciliation.reconcile_history_with_staging(snapshot.history(), snapshot)


def source_replica_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check, record by record, that staging exactly matches the files still in the landing area."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reconciliation.reconcile_files_with_staging(snapshot.lines(), snapshot)


def unlogged_loads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the load attempts that are missing from the log."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reconciliation.find_unlogged_attempts(snapshot.history(), snapshot.log())


def load_failure_streaks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each file's streaks of consecutive load failures."""
    return health.find_failure_streaks(Snapshot(spark, snapshot_dir).history())


def daily_load_health(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report daily volume, failures and staleness for each table."""
    return health.daily_health(Snapshot(spark, snapshot_dir).log())


def late_arriving_orders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the ingestion lag of each month's orders."""
    return health.arrival_lags(Snapshot(spark, snapshot_dir).staged(ORDERS))
