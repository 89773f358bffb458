"""Spark execution helpers for the corpus operators: Arrow batch processing and intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.arrays import run_start_mask
from quayside.session import overriding
from quayside.storage.scratch import create_app_temp_folder, pin_scope

Batches = Iterator[pa.RecordBatch]

# A task's intermediate arrays use tens of times as much memory as its input batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Row-wise operations process each batch in chunks of about this size.
CHUNK_BYTES = 1 << 20

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_prepared_contexts: WeakSet = WeakSet()
_prepare_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each non-empty Arrow batch of ``df``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like ``map_batches`` but with lower memory use, for functions that do not benefit from large batches."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_batches``, for functions that keep state across the batches of a partition."""

    def run(batches: Batches) -> Batches:
        yield from map(pa.record_batch, func(filter(len, batches)))
        # The worker outlives this task, and the Arrow and system (NumPy) allocators would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_executors(df.sparkSession)
    return df.mapInArrow(run, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split each batch into chunks of about ``CHUNK_BYTES``, preserving row order."""
    for batch in batches:
        chunk_rows = 1 + len(batch) // (1 + batch.nbytes // CHUNK_BYTES)
        yield from (
            batch[start : start + chunk_rows]
            for start in range(0, max(len(batch), 1), chunk_rows)
        )


def rebatch_by_key(
    batches: Batches, key: str, min_bytes: int = BATCH_BYTES // 2
) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_key_start and sum(b.nbytes for b in [*buffered, batch]) >= min_bytes:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered, batch = [], batch[last_key_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``pin_scope`` with low disk usage: each step's shuffle files are deleted once its table is written."""
    with overriding(spark, _LOW_FOOTPRINT_CONF), pin_scope(spark) as keep:
        yield keep


def prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already sets a limit, and ship this library to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            archive = create_app_temp_folder(spark) / "quayside_sources.zip"
            stream = archive.file_system.create(archive.hadoop_path)
            stream.write(_zip_library())
            stream.close()
            spark.sparkContext.addPyFile(archive.hadoop_path.toUri().toString())
            _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
