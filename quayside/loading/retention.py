"""Data retention and PII erasure for the warehouse and the landing area.

This library never deletes pre-existing files. It identifies what is safe to remove and leaves the
deletion to the storage owner.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.file_names import resolve_table_name
from quayside.functions.times import Clock, timestamp_literal, utc_now
from quayside.operators.joins import lookup_join
from quayside.operators.unions import union_all
from quayside.schema import CUSTOMERS, ENTITIES, LOADED, Staging
from quayside.storage.scratch import pin, pin_scope
from quayside.storage.warehouse import Warehouse

PII_COLUMNS = ("first_name", "last_name", "email", "phone", "birth_date")

# How long a replaced table version is retained for in-flight queries and for recovering from mistakes.
RETENTION = timedelta(days=7)


def find_inactive_customers(
    customers_df: DataFrame, orders_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each ``customer_id`` first staged before ``cutoff`` that has no order row dated that day or later."""
    recent_orders_df = orders_df.where(F.col("order_date") >= cutoff.date()).selectExpr(
        "customer_id", "true AS active"
    )
    existing_customers_df = customers_df.where(
        F.col("stg_load_ts") < timestamp_literal(cutoff)
    ).selectExpr("customer_id", "false AS active")
    activity_df = (
        existing_customers_df.union(recent_orders_df)
        .dropna()
        .groupBy("customer_id")
        .agg(F.bool_or("active").alias("active"))
    )
    return activity_df.where("NOT active").select("customer_id")


def erase_customer_pii(warehouse: Warehouse, customer_ids_df: DataFrame) -> list[str]:
    """Atomically set the ``PII_COLUMNS`` to null in every staged version of the given customers.

    ``customer_ids_df`` must hold distinct ``customer_id`` values. Ids and lineage are preserved, so
    orders still join. The table is not rewritten if there is nothing left to erase, so an interrupted
    job is safe to rerun.

    Returns the table's folders from earlier runs, which may still contain the PII. Erasure is complete
    once those are deleted and the downstream layers are rebuilt.
    """
    warehouse.finish_interrupted_loads()
    table = warehouse.staging(CUSTOMERS)
    with pin_scope(warehouse.spark):
        flagged_df = with_erased_flag(table.read(), pin(customer_ids_df))
        if (
            not flagged_df.where("erased")
            .dropna(how="all", subset=PII_COLUMNS)
            .isEmpty()
        ):
            table.replace(
                flagged_df.withColumns(
                    {name: F.expr(f"if(erased, NULL, {name})") for name in PII_COLUMNS}
                )
            )
    table.discard_own_replaced_versions()
    return [*table.replaced_versions(), *table.unpublished_folders()]


def with_erased_flag(customers_df: DataFrame, customer_ids_df: DataFrame) -> DataFrame:
    """Add an ``erased`` flag, true where ``customer_id`` is in ``customer_ids_df``. The ids must be distinct."""
    flagged_df = lookup_join(
        customers_df, customer_ids_df.withColumn("erased", F.lit(True)), "customer_id"
    )
    return flagged_df.withColumn("erased", F.isnotnull("erased"))


def find_expired_versions(
    warehouse: Warehouse, retention: timedelta = RETENTION, clock: Clock = utc_now
) -> list[str]:
    """Return the folders of table versions replaced more than ``retention`` ago, which are no longer read."""
    versions = (
        version
        for table in warehouse.stored_tables()
        for version in table.replaced_versions().items()
    )
    return [
        folder for folder, replaced_at in versions if replaced_at < clock() - retention
    ]


def check_file_removal_eligibility(
    files_df: DataFrame, history_df: DataFrame, staging: Staging
) -> DataFrame:
    """Reconcile row counts to check whether each landed file is fully staged and therefore safe to remove.

    ``loaded_at`` is the latest load of this exact file version. ``recorded_rows`` and ``staged_rows`` are
    that load's row counts in the history and the staging table. ``verdict`` is ``unmatched`` (belongs to
    no table), ``pending``, ``complete`` (the counts match) or ``incomplete``.
    """
    version_keys = ["table_name", "file_name", "modified_at"]
    load_keys = ["table_name", "file_name", "loaded_at"]
    latest_loads_df = (
        history_df.where(F.col("status") == LOADED)
        .groupBy("table_name", "file_name", F.col("file_modified").alias("modified_at"))
        .agg(
            F.expr(
                "max(struct(load_time AS loaded_at, row_count AS recorded_rows)) AS last"
            )
        )
        .select(*version_keys, "last.*")
    )
    lineage_exprs = ("stg_file_name AS file_name", "stg_load_ts AS loaded_at")
    staged_df = union_all(
        staging.staged(entity).selectExpr(
            f"'{entity.table}' AS table_name", *lineage_exprs
        )
        for entity in ENTITIES
    )
    verdict_sql = """CASE
        WHEN table_name IS NULL THEN 'unmatched'
        WHEN loaded_at IS NULL THEN 'pending'
        WHEN recorded_rows = staged_rows THEN 'complete'
        ELSE 'incomplete'
    END"""
    return (
        files_df.select(
            "file_name",
            "modified_at",
            resolve_table_name("file_name").alias("table_name"),
        )
        .join(latest_loads_df, version_keys, "left")
        .join(staged_df.groupBy(load_keys).count(), load_keys, "left")
        .withColumn(
            "staged_rows", F.expr("if(loaded_at IS NULL, NULL, coalesce(count, 0))")
        )
        .select(
            "file_name",
            "modified_at",
            "table_name",
            "loaded_at",
            "recorded_rows",
            "staged_rows",
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )
