"""Test data builders and shared test helpers."""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.operators import cooccurrence, sequences, skew
from quayside.schema import Entity, Field, to_struct_type
from quayside.session import overriding
from quayside.sources import landing
from quayside.storage.locations import Location

EARLIER, NOON, LATER = (datetime(2025, 3, 1, hour) for hour in (11, 12, 13))

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = ("Cartesian", "NestedLoop", "BatchEvalPython")


class FileUploader:
    """Writes test files to a landing folder."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def send(self, name: str, *records: str, modified: datetime = NOON) -> None:
        """Write a file containing a header line followed by ``records``."""
        self.send_bytes(
            name,
            "".join(f"{line}\n" for line in ("header", *records)).encode(),
            modified,
        )

    def send_bytes(self, name: str, content: bytes, modified: datetime = NOON) -> None:
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        os.utime(
            path,
            ns=(
                1000 * ((modified - datetime(1970, 1, 1)) // timedelta(microseconds=1)),
            )
            * 2,
        )


def make_arrow_table(fields: Sequence[Field], rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(to_struct_type(fields)))


def make_df(
    spark: SparkSession, fields: Sequence[Field], rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from mappings or positional rows. Omitted columns are null."""
    names = [field.name for field in fields]
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    )
    return spark.createDataFrame(
        make_arrow_table(fields, row_dicts), to_struct_type(fields)
    )


def staged(
    spark: SparkSession,
    entity: Entity,
    rows: Iterable[Mapping],
    load_ts: datetime = NOON,
) -> DataFrame:
    """Build a staging DataFrame. Lineage defaults to one file in input order, and rows can override it."""
    lineage = {"stg_file_name": entity.file_prefix, "stg_load_ts": load_ts}
    staged_rows = (
        {**lineage, "stg_row_number": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    )
    return make_df(spark, entity.staged_fields, staged_rows)


def rows_of(rows: DataFrame | Iterable[Sequence], *columns: str) -> list[tuple]:
    """Return the rows as tuples sorted in ascending order, nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(
    rows: DataFrame, banned: Sequence[str] = UNSCALABLE_OPERATORS
) -> None:
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in banned if operator in plan], plan


@contextmanager
def inspecting_writes(banned: Sequence[str] = UNSCALABLE_OPERATORS) -> Iterator[None]:
    """Run ``assert_scalable_plan`` on every DataFrame materialized or written to Parquet within the block."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df, banned)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@contextmanager
def stopped_after(renames: int) -> Iterator[None]:
    """Simulate a crash within the block after the given number of successful renames."""
    original_move_to = Location.move_to
    call_counter = count()

    def move_or_fail(source: Location, target: Location) -> None:
        if next(call_counter) >= renames:
            raise InterruptedError
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


@contextmanager
def as_on_large_data(spark: SparkSession) -> Iterator[None]:
    """Lower every size threshold so that small inputs exercise the large-data code paths."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 2048,
    }
    with overriding(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "PROBED_SHARE", 1.0)
        patch.setattr(sequences, "SMALL_GROUP_ROWS", 0)
        patch.setattr(landing, "SMALL_FILE_BYTES", 0)
        patch.setattr(landing, "BLOCK_LINES", 7)
        patch.setattr(landing, "FILES_PER_ROUND", 40)
        patch.setattr(cooccurrence, "TILE_ITEMS", 4)
        yield
