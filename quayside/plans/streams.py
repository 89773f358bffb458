"""Streaming plans that replay a full snapshot in batches, stopping the query after each batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.sequences import SkewSafeWindow
from quayside.plans.sandbox import NOW, Sandbox, held_clock, aggregate_per_file
from quayside.schema import ORDER_ITEMS, ORDERS, Entity
from quayside.session import run_concurrently
from quayside.sources.archive import replay_uploads, restore_files
from quayside.storage.scratch import pin
from quayside.storage.tables import Table
from quayside.storage.warehouse import Warehouse
from quayside.streaming import live_tables
from quayside.streaming.ingest import start_ingest
from quayside.streaming.sinks import DeduplicatedStream, StreamingAggregate

NUM_REPLAY_BATCHES = 3

# A replay's total row count is known up front, so it determines the number of state store partitions.
ROWS_PER_STATE_PARTITION = 2_000_000
MIN_STATE_PARTITIONS = 4


def continuous_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest files that land before and after a stream restart. Returns the status and row counts per file."""
    sandbox = Sandbox(spark, snapshot_dir)
    warehouse = sandbox.warehouse

    def ingest_available_files() -> None:
        start_ingest(
            warehouse, sandbox.landing, every=None, clock=held_clock
        ).awaitTermination()

    for batch_df in _split_into_batches(sandbox.snapshot.lines(), ["file_name"], 2):
        restore_files(batch_df, sandbox.landing)
        ingest_available_files()
    ingest_available_files()

    staged_stats = aggregate_per_file(
        sandbox.lineage(),
        "count(*) AS staged_rows",
        "count(DISTINCT entity_id) AS distinct_ids",
        "max(stg_row_number) AS last_row_number",
    )
    log_counts = (
        warehouse.log.read().groupBy("file_name").agg(F.count("*").alias("log_rows"))
    )
    return (
        warehouse.history.read()
        .selectExpr("file_name", "table_name", "status", "row_parsed AS rows_parsed")
        .join(staged_stats, "file_name", "left")
        .join(log_counts, "file_name", "left")
        .fillna(0, ["staged_rows", "distinct_ids", "log_rows"])
    )


def continuous_reload_same_name(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest successive versions of each file, restarting in between. Returns the status and row counts per version."""
    sandbox = Sandbox(spark, snapshot_dir)
    warehouse = sandbox.warehouse
    uploads = sandbox.snapshot.uploads()
    version_keys = ["file_name", "modified_at"]
    version_window = SkewSafeWindow.of(
        uploads.select(version_keys), ["file_name"], ["modified_at"]
    )
    ranked_versions = pin(version_window.with_running_total("turn", F.lit(1)).rows)
    for version_index in range(ranked_versions.agg(F.max("turn")).first()[0] or 0):
        replay_uploads(
            uploads.join(
                ranked_versions.where(F.col("turn") == version_index + 1),
                version_keys,
                "left_semi",
            ),
            sandbox.landing,
        )
        now = NOW + version_index * timedelta(minutes=30)
        start_ingest(
            warehouse, sandbox.landing, every=None, clock=lambda now=now: now
        ).awaitTermination()

    join_keys = ["file_name", "load_time"]
    staged_stats = (
        sandbox.lineage()
        .groupBy("stg_file_name", "stg_load_ts")
        .agg(F.count("*"), F.count_distinct("entity_id"))
    )
    log_counts = warehouse.log.read().groupBy("file_name", "load_start_ts").count()
    count_columns = ["staged_rows", "distinct_ids", "log_rows"]
    return (
        warehouse.history.read()
        .join(
            staged_stats.toDF(*join_keys, "staged_rows", "distinct_ids"),
            join_keys,
            "left",
        )
        .join(log_counts.toDF(*join_keys, "log_rows"), join_keys, "left")
        .fillna(0, count_columns)
        .selectExpr(
            "file_name",
            "file_modified",
            "table_name",
            "status",
            "row_parsed AS rows_parsed",
            *count_columns,
        )
    )


def stream_last_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Update the last-load summary incrementally as log rows arrive."""
    return _replay_log(Sandbox(spark, snapshot_dir), live_tables.LAST_LOAD)


def stream_failure_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the two-hour windows in which a table's loads failed repeatedly."""
    return _replay_log(Sandbox(spark, snapshot_dir), live_tables.FAILURE_ALERTS)


def stream_current_orders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the latest version of each order from rows that may arrive out of order."""
    return _replay_staging(
        Sandbox(spark, snapshot_dir), live_tables.CURRENT_ORDERS, ORDERS
    )


def stream_distinct_items(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate the stream of order item records."""
    return _replay_staging(
        Sandbox(spark, snapshot_dir), live_tables.DISTINCT_ITEMS, ORDER_ITEMS
    )


def stream_items_awaiting_order(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the orders whose header is missing or arrived long after their items."""
    return _replay_staging(
        Sandbox(spark, snapshot_dir),
        live_tables.ITEMS_AWAITING_ORDER,
        ORDERS,
        ORDER_ITEMS,
    )


def _replay_log(sandbox: Sandbox, stream: StreamingAggregate) -> DataFrame:
    return _replay(
        sandbox.warehouse,
        stream,
        {sandbox.warehouse.log: sandbox.snapshot.log()},
        ["log_id"],
    )


def _replay_staging(
    sandbox: Sandbox, stream: StreamingAggregate | DeduplicatedStream, *entities: Entity
) -> DataFrame:
    inputs = {
        sandbox.warehouse.staging(entity): sandbox.snapshot.staged(entity)
        for entity in entities
    }
    return _replay(sandbox.warehouse, stream, inputs, ["stg_file_name", "stg_load_ts"])


def _replay(
    warehouse: Warehouse,
    stream: StreamingAggregate | DeduplicatedStream,
    inputs: Mapping[Table, DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Prepare all batches up front, then publish them one at a time, running the stream after each."""
    batch_names = [f"instalment-{index}" for index in range(NUM_REPLAY_BATCHES)]
    writes = [
        (table, batch_df, batch_name)
        for table, df in inputs.items()
        for batch_df, batch_name in zip(
            _split_into_batches(df, keys, NUM_REPLAY_BATCHES), batch_names
        )
    ]
    run_concurrently(
        warehouse.spark, lambda write_args: Table.prepare(*write_args), writes
    )
    num_partitions = max(
        MIN_STATE_PARTITIONS,
        sum(df.count() for df in inputs.values()) // ROWS_PER_STATE_PARTITION,
    )
    for batch_name in batch_names:
        for table in inputs:
            table.publish(batch_name)
        stream.start(
            warehouse, every=None, state_partitions=num_partitions
        ).awaitTermination()
    return stream.table(warehouse).read()


def _split_into_batches(
    rows: DataFrame, keys: Sequence[str], count: int
) -> list[DataFrame]:
    """Hash-partition ``rows`` by ``keys`` into ``count`` batches, which are not in chronological order."""
    bucket = F.width_bucket(F.hash(*keys), F.lit(-(2**31)), F.lit(2**31), count)
    return [rows.where(bucket == bucket_id) for bucket_id in range(1, count + 1)]
