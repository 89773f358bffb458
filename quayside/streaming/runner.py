"""Helpers for configuring and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.session import SHUFFLE_PARTITIONS, overriding
from quayside.storage.warehouse import Warehouse

LOAD_INTERVAL = "30 minutes"

# These streams have no watermark, so their state is unbounded and must be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Default number of state store partitions. Allow one per few million expected keys.
STATE_PARTITIONS = 200

_start_lock = Lock()


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint in the warehouse.

    ``every`` is the trigger interval. If None, the query processes all available input and stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        queryName=warehouse.prefix + name,
        checkpointLocation=warehouse.stream_progress(name).uri,
    )


def stable_batch_label(spark: SparkSession, batch_id: int) -> str:
    """Return a label for the current micro-batch that stays the same when Spark replays it after a restart."""
    return (
        f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:08d}"
    )


@contextmanager
def state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily apply state store settings, which a query started within the block inherits.

    Every state partition is opened and committed in every micro-batch, and the partition count is fixed
    when the query first starts. It is therefore set explicitly, independent of the session and cluster size.
    """
    with _start_lock:
        defaults = {
            key: value
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with overriding(spark, {**defaults, SHUFFLE_PARTITIONS: partitions}):
            yield
