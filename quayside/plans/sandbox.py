"""A temporary warehouse and landing area for running a plan."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.loading.loader import Loader
from quayside.loading.validation import OnError
from quayside.operators.unions import union_all
from quayside.schema import AUDIT_COLUMNS, ENTITIES, Entity
from quayside.session import run_concurrently
from quayside.sources.archive import restore_files
from quayside.sources.landing import LandingArea
from quayside.sources.snapshot import Snapshot
from quayside.storage.scratch import (
    create_app_temp_folder,
    scratch_folder,
    get_checkpoint_folder,
)
from quayside.storage.warehouse import Warehouse

# Plans freeze the clock at the snapshot time so that their results are reproducible.
NOW = datetime(2026, 1, 1)
TODAY = NOW.date()

# Incremental jobs are first run on the rows staged before this time, and then on the rest.
DEFAULT_CUTOFF = datetime(2025, 7, 1)


def held_clock() -> datetime:
    return NOW


class Sandbox:
    """An empty warehouse and landing area on shared storage, kept until the application exits."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        root = create_app_temp_folder(spark)
        self.snapshot = Snapshot(spark, snapshot_dir)
        self.warehouse = Warehouse(
            spark, root / "warehouse", prefix=f"sandbox_{uuid4().hex[:12]}_"
        )
        self.landing = LandingArea(spark, root / "landing", encoded_names=True)

    def restore(
        self, *entities: Entity, history: bool = False, log: bool = False
    ) -> Sandbox:
        """Copy the selected snapshot tables into the warehouse."""
        source_by_table = {
            self.warehouse.staging(entity): self.snapshot.staged(entity)
            for entity in entities
        }
        if history:
            source_by_table[self.warehouse.history] = self.snapshot.history()
        if log:
            source_by_table[self.warehouse.log] = self.snapshot.log()
        run_concurrently(
            self.warehouse.spark,
            lambda table: table.append(source_by_table[table]),
            source_by_table,
        )
        return self

    def restart(self) -> Sandbox:
        """Simulate an application restart by discarding the warehouse's in-memory state."""
        self.warehouse = Warehouse(
            self.warehouse.spark, self.warehouse.root, self.warehouse.prefix
        )
        return self

    def loader(self, on_error: OnError = OnError.ABORT_LOAD) -> Loader:
        return Loader(self.warehouse, self.landing, on_error, held_clock)

    def lineage(self, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
        """Return ``table_name``, ``entity_id`` and the audit columns for every staged row of ``entities``."""
        return union_all(
            self.warehouse.staged(entity).selectExpr(
                f"'{entity.table}' AS table_name",
                f"{entity.key} AS entity_id",
                *AUDIT_COLUMNS,
            )
            for entity in entities
        )


@contextmanager
def landed(spark: SparkSession, snapshot_dir: str) -> Iterator[Sandbox]:
    """Yield a sandbox whose landing area contains all the snapshot's files until the context exits."""
    sandbox = Sandbox(spark, snapshot_dir)
    with scratch_folder(get_checkpoint_folder(spark)) as folder:
        sandbox.landing = LandingArea(spark, folder / "landing", encoded_names=True)
        restore_files(sandbox.snapshot.lines(), sandbox.landing)
        yield sandbox


def aggregate_per_file(staged_df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Group staged rows by source file (as ``file_name``) and apply the SQL expressions in ``agg_exprs``."""
    return staged_df.groupBy(F.col("stg_file_name").alias("file_name")).agg(
        *map(F.expr, agg_exprs)
    )


def split_by_load_time(
    staged_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those staged before ``cutoff`` and those staged at or after it."""
    is_before_cutoff = F.col("stg_load_ts") < timestamp_literal(cutoff)
    return staged_df.where(is_before_cutoff), staged_df.where(~is_before_cutoff)
