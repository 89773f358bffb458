"""Load plans for a snapshot's landing area. Every result is read back from the data the load persisted."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.amounts import MONEY_TOTAL_TYPE
from quayside.functions.file_names import extract_folder
from quayside.functions.times import timestamp_literal
from quayside.loading import retention
from quayside.loading.load_log import get_attempts_since
from quayside.loading.loader import Loader, LoadError
from quayside.loading.runs import first_load, load_all
from quayside.loading.upkeep import compact, purge_superseded, roll_back
from quayside.loading.validation import OnError
from quayside.monitoring.control import get_row_counts
from quayside.monitoring.reconciliation import reconcile_history_with_staging
from quayside.operators.sequences import assign_ids, next_id
from quayside.plans.sandbox import (
    DEFAULT_CUTOFF,
    NOW,
    Sandbox,
    split_by_load_time,
    held_clock,
    landed,
    aggregate_per_file,
)
from quayside.schema import (
    AUDIT_FIELDS,
    CATEGORIES,
    CUSTOMERS,
    ENTITIES,
    FAILED,
    LOAD_ORDER,
    LOADED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REGIONS,
    SUPPLIERS,
    Entity,
    whole,
)
from quayside.sources.archive import replay_uploads
from quayside.storage.scratch import pin, pin_scope
from quayside.storage.warehouse import CORE


def initial_staging_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Set up a warehouse, load every landed file once, and return the row count of each table."""
    with landed(spark, snapshot_dir) as sandbox:
        return first_load(sandbox.warehouse, sandbox.landing, held_clock)


def setup_to_control_view(
    spark: SparkSession, snapshot_dir: str, cut: datetime = datetime(2025, 12, 15)
) -> DataFrame:
    """Set up a warehouse, load the uploads before ``cut``, then land the rest and run two incremental loads.

    Returns the row and log counts of each table, joined with the control view.
    """
    sandbox = Sandbox(spark, snapshot_dir)
    warehouse = sandbox.warehouse.set_up()
    landing = sandbox.landing
    uploads = sandbox.snapshot.uploads()
    replay_uploads(
        uploads.where(F.col("modified_at") < timestamp_literal(cut)), landing
    )
    first_load(warehouse, landing, lambda: cut)
    replay_uploads(
        uploads.where(F.col("modified_at") >= timestamp_literal(cut)), landing
    )
    for start in (NOW, NOW + timedelta(minutes=30)):
        with suppress(LoadError):
            load_all(warehouse, landing, lambda start=start: start)

    log_by_table = warehouse.log.read().groupBy("table_name")
    attempt_counts = log_by_table.agg(
        F.count("*").alias("log_rows"),
        F.expr(f"count_if(status = '{FAILED}') AS failed_attempts"),
    )
    table_counts = (
        get_row_counts(warehouse)
        .withColumnRenamed("tabela", "table_name")
        .join(attempt_counts, "table_name", "left")
    )
    return table_counts.fillna(0).join(warehouse.control_view(), "table_name", "left")


def load_entity(spark: SparkSession, snapshot_dir: str, entity: Entity) -> DataFrame:
    """Load the landed files of ``entity`` and return its staging table."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.loader().copy_into([entity])
    return sandbox.warehouse.staged(entity)


def load_regions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the region files."""
    return load_entity(spark, snapshot_dir, REGIONS)


def load_categories(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the category files, whose descriptions contain commas and quotes."""
    return load_entity(spark, snapshot_dir, CATEGORIES)


def load_suppliers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the supplier files. Phone numbers are kept as strings to preserve leading zeros."""
    return load_entity(spark, snapshot_dir, SUPPLIERS)


def load_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the product files, preserving price precision."""
    return load_entity(spark, snapshot_dir, PRODUCTS)


def load_customers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the customer files, validating dates and short codes against the schema."""
    return load_entity(spark, snapshot_dir, CUSTOMERS)


def load_orders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the order files, both compressed and uncompressed."""
    return load_entity(spark, snapshot_dir, ORDERS)


def load_order_items(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the order item files, assigning row numbers in file order regardless of file size."""
    return load_entity(spark, snapshot_dir, ORDER_ITEMS)


def load_all_staging(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the log rows that the next scheduled run would write, including failures."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.restore(history=True, log=True)
        first_new_id = next_id(sandbox.warehouse.log.read(), "log_id")
        with suppress(LoadError):
            load_all(sandbox.warehouse, sandbox.landing, held_clock)
    new_log_rows = sandbox.warehouse.log.read().where(F.col("log_id") >= first_new_id)
    return new_log_rows.selectExpr("file_name", "* EXCEPT (file_name)")


def copy_into(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a load that skips invalid files and return the result it reports for each file."""
    with landed(spark, snapshot_dir) as sandbox:
        attempts = sandbox.loader(OnError.SKIP_FILE).copy_into()
    return attempts.select(
        "file_name",
        "table_name",
        "status",
        "row_parsed",
        "row_count",
        "error_row",
        "error_column",
        "error_reason",
    )


def copy_history(
    spark: SparkSession, snapshot_dir: str, entity: Entity = ORDERS
) -> DataFrame:
    """Restore the snapshot's load history, load one table's pending files, and return the new history entries."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.restore(history=True)
        sandbox.loader().copy_into([entity])
    return get_attempts_since(sandbox.warehouse.attempts([entity]), NOW, [entity])


def copy_new_files_only(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the staged orders after two loads: the first appends the pending files, the second is a no-op."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.restore(ORDERS, history=True)
        for _ in range(2):
            sandbox.loader().copy_into([ORDERS])
    return sandbox.warehouse.staged(ORDERS)


def copy_abort_on_error(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize each atomic load (one per table and folder), with the error that aborted it, if any."""
    with landed(spark, snapshot_dir) as sandbox:
        attempts = (
            sandbox.loader().copy_into().withColumnRenamed("stage_location", "folder")
        )
    loads = attempts.groupBy("folder", "table_name", "status").agg(
        F.count("*").alias("files"),
        F.sum("row_parsed").alias("rows_parsed"),
        F.min(
            F.struct("error_file", "error_row", "error_column", "error_reason")
        ).alias("error"),
    )
    staged_counts = (
        sandbox.lineage()
        .groupBy("stg_file_name", "table_name")
        .count()
        .groupBy(extract_folder("stg_file_name").alias("folder"), "table_name")
        .agg(F.sum("count").alias("rows_loaded"))
    )
    return (
        loads.join(staged_counts, ["folder", "table_name"], "left")
        .fillna(0, ["rows_loaded"])
        .select(
            "folder",
            "table_name",
            "status",
            "files",
            "rows_parsed",
            "rows_loaded",
            "error.*",
        )
    )


def load_restart_after_stop(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt an order item load between publishing rows and history, then rerun it."""
    with landed(spark, snapshot_dir) as sandbox:
        if interrupted_load := sandbox.loader().prepare([ORDER_ITEMS]):
            sandbox.warehouse.publish_rows(interrupted_load)
        sandbox.restart().loader().copy_into([ORDER_ITEMS])

    history_by_file = sandbox.warehouse.history.read().groupBy("file_name")
    staged_items = sandbox.warehouse.staged(ORDER_ITEMS)
    return (
        history_by_file.agg(
            F.expr("max_by(status, struct(load_time, status)) AS status"),
            F.expr(f"count_if(status = '{LOADED}') AS loaded_entries"),
        )
        .join(
            aggregate_per_file(
                staged_items,
                "count(*) AS staged_rows",
                "sum(total_price) AS total_price",
            ),
            "file_name",
            "left",
        )
        .fillna(0, ["staged_rows", "total_price"])
        .withColumn("total_price", F.col("total_price").cast(MONEY_TOTAL_TYPE))
    )


def staging_table_replace(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Recreate and reload the customers table. Returns per-file row counts for it and the untouched products table."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.restore(CUSTOMERS, PRODUCTS, history=True)
        sandbox.warehouse.set_up(replace=[CUSTOMERS])
        sandbox.loader().copy_into([CUSTOMERS])
    return (
        sandbox.lineage([CUSTOMERS, PRODUCTS])
        .groupBy("table_name", "stg_file_name")
        .agg(F.count("*").alias("staged_rows"), F.max("stg_load_ts").alias("last_load"))
    )


def load_with_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load valid records and quarantine invalid ones. Returns the loaded and quarantined counts per file."""
    with landed(spark, snapshot_dir) as sandbox:
        attempts = sandbox.loader(OnError.QUARANTINE).copy_into()
    staged_stats = aggregate_per_file(
        sandbox.lineage(),
        "count(*) AS rows_loaded",
        "max(stg_row_number) AS last_row_number",
    )
    quarantine_stats = aggregate_per_file(
        sandbox.warehouse.quarantine.read(),
        "count(*) AS rows_quarantined",
        "min(stg_row_number) AS first_bad_row",
    )
    return (
        attempts.join(staged_stats, "file_name", "left")
        .join(quarantine_stats, "file_name", "left")
        .fillna(0, ["rows_loaded", "rows_quarantined"])
        .select(
            "file_name",
            "table_name",
            "rows_loaded",
            "rows_quarantined",
            "first_bad_row",
            "last_row_number",
        )
    )


def lineage_file_name(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a load and return the row count and id range for each source file."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.loader().copy_into()
    return (
        sandbox.lineage()
        .groupBy("table_name", "stg_file_name")
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("entity_id").alias("least_id"),
            F.max("entity_id").alias("greatest_id"),
        )
    )


def default_load_timestamp(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the parent tables, then the rest 30 minutes later. Returns row counts per table and load timestamp."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.loader().copy_into(
            entity for entity in ENTITIES if entity not in (ORDERS, ORDER_ITEMS)
        )
        Loader(
            sandbox.warehouse,
            sandbox.landing,
            clock=lambda: NOW + timedelta(minutes=30),
        ).copy_into()
    return (
        sandbox.lineage()
        .groupBy("table_name", "stg_load_ts")
        .agg(F.count("*").alias("staged_rows"))
    )


def purge_superseded_loads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the staged order items after purging rows superseded by a later load of the same file."""
    table = (
        Sandbox(spark, snapshot_dir).restore(ORDER_ITEMS).warehouse.staging(ORDER_ITEMS)
    )
    purge_superseded(table)
    return table.read()


def compact_staging_table(
    spark: SparkSession, snapshot_dir: str, entity: Entity = ORDERS
) -> DataFrame:
    """Compact a staging table into a few files in load order and return it. The data is unchanged."""
    table = Sandbox(spark, snapshot_dir).restore(entity).warehouse.staging(entity)
    compact(table)
    return table.read()


def roll_back_loads(
    spark: SparkSession, snapshot_dir: str, moment: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Roll back all loads after ``moment``, then reconcile the remaining load history with staging."""
    warehouse = Sandbox(spark, snapshot_dir).restore(*ENTITIES, history=True).warehouse
    roll_back(warehouse, moment)
    return reconcile_history_with_staging(warehouse.history.read(), warehouse)


def erase_inactive_customers(
    spark: SparkSession, snapshot_dir: str, cut_off: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Erase the PII of customers with no orders since ``cut_off`` and return all staged customers."""
    sandbox = Sandbox(spark, snapshot_dir).restore(CUSTOMERS)
    warehouse = sandbox.warehouse
    inactive_customers = pin(
        retention.find_inactive_customers(
            warehouse.staged(CUSTOMERS), sandbox.snapshot.staged(ORDERS), cut_off
        )
    )
    retention.erase_customer_pii(warehouse, inactive_customers)
    return retention.with_erased_flag(warehouse.staged(CUSTOMERS), inactive_customers)


def surrogate_ids(
    spark: SparkSession, snapshot_dir: str, cut: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Append the order items in two batches split at ``cut``, assigning sequential, gapless surrogate keys."""
    sandbox = Sandbox(spark, snapshot_dir)
    table = sandbox.warehouse.table(
        CORE, "item_rows", [whole("row_id"), whole("item_id"), *AUDIT_FIELDS]
    ).create()
    for batch in split_by_load_time(
        sandbox.snapshot.staged(ORDER_ITEMS).select("item_id", *LOAD_ORDER), cut
    ):
        with pin_scope(spark):
            table.append(
                assign_ids(batch, "row_id", LOAD_ORDER, next_id(table.read(), "row_id"))
            )
    return table.read()
