"""Materialize intermediate results on shared storage, so they survive executor loss.

Scratch folders get new, unique names, so deleting them never affects other data.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from quayside.storage.locations import Location, read_parquet_folders

# Small row groups let a single task's output, such as the lines of a large gzip file, be read in parallel.
_MATERIALIZE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_materialize_folder: ContextVar[Location | None] = ContextVar(
    "pin_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_folder = Location(spark, tempfile.mkdtemp(prefix="quayside-"))
        atexit.register(_delete_quietly, temp_folder)
        context.setCheckpointDir(temp_folder.uri)
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint folder and read the result back.

    This truncates the lineage, freezes partition-dependent values, and gives the planner accurate size
    statistics. The files last until the enclosing ``pin_scope`` ends or, without one, until the application exits.
    """
    return _materialize_in(_materialize_folder.get(), [rows])


def materialize_union(dfs: Iterable[DataFrame], **options: str) -> DataFrame:
    """Sequentially materialize one or more DataFrames with the same schema and return their union."""
    return _materialize_in(_materialize_folder.get(), dfs, **options)


@contextmanager
def pin_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized within the block on exit.

    To keep a result, write it out or pass it to the yielded function, which materializes it in the outer scope.
    """
    outer_scope = _materialize_folder.get()
    with scratch_folder(get_checkpoint_folder(spark)) as folder:
        token = _materialize_folder.set(folder)
        try:
            yield lambda rows: _materialize_in(outer_scope, [rows])
        finally:
            _materialize_folder.reset(token)


@contextmanager
def scratch_folder(parent: Location) -> Iterator[Location]:
    """Yield a temporary folder that is hidden from readers of ``parent`` and deleted on exit."""
    folder = _new_scratch_folder(parent)
    try:
        yield folder
    finally:
        _delete_quietly(folder)


def create_app_temp_folder(spark: SparkSession) -> Location:
    """Return a new folder for lazily evaluated results, deleted when the application exits."""
    folder = _new_scratch_folder(get_checkpoint_folder(spark))
    atexit.register(_delete_quietly, folder)
    return folder


def _materialize_in(
    scope: Location | None, dfs: Iterable[DataFrame], **options: str
) -> DataFrame:
    folders = []
    for df in dfs:
        folders.append(
            (scope or create_app_temp_folder(df.sparkSession)) / uuid4().hex[:12]
        )
        df.write.options(**_MATERIALIZE_OPTIONS, **options).parquet(folders[-1].uri)
    return read_parquet_folders(folders, df.sparkSession, df.schema)


def _new_scratch_folder(parent: Location) -> Location:
    return parent / f"_scratch-{uuid4().hex}"


def _delete_quietly(folder: Location) -> None:
    # The JVM may already have shut down when exit handlers run.
    with suppress(Py4JError, ConnectionError):
        folder.file_system.delete(folder.hadoop_path, True)
