"""Snapshots of the staging tables and the archived landing area, stored as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import schema
from quayside.schema import ENTITIES, Entity, Field, to_struct_type
from quayside.session import run_concurrently
from quayside.sources.archive import archive_files
from quayside.sources.landing import LandingArea
from quayside.storage.scratch import pin_scope
from quayside.storage.warehouse import Warehouse


class Snapshot:
    """Read-only access to the tables at ``<folder>/<name>.parquet``. Missing columns are read as null."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def take(cls, warehouse: Warehouse, landing: LandingArea, folder: str) -> Snapshot:
        """Copy the staging layer and landing area to ``folder``, which must not already contain a snapshot."""
        snapshot = cls(warehouse.spark, folder)
        warehouse.finish_interrupted_loads()
        table_names = [
            *(entity.table for entity in ENTITIES),
            schema.HISTORY_TABLE,
            schema.LOG_TABLE,
        ]
        tables = {name: warehouse.staging_table(name).read() for name in table_names}
        with pin_scope(warehouse.spark):
            tables[schema.ARCHIVE_TABLE] = archive_files(landing)
            run_concurrently(
                warehouse.spark,
                lambda name: tables[name].write.parquet(snapshot._path(name)),
                tables,
            )
        return snapshot

    def table(self, name: str, fields: Sequence[Field]) -> DataFrame:
        return self.spark.read.schema(to_struct_type(fields)).parquet(self._path(name))

    def staged(self, entity: Entity) -> DataFrame:
        return self.table(entity.table, entity.staged_fields)

    def lines(self) -> DataFrame:
        return self.table(schema.ARCHIVE_TABLE, schema.ARCHIVE_FIELDS)

    def uploads(self) -> DataFrame:
        """Return the raw file contents, one row per upload. This table is optional and is not written by ``take``."""
        return self.table(schema.UPLOAD_TABLE, schema.UPLOAD_FIELDS)

    def history(self) -> DataFrame:
        return self.table(schema.HISTORY_TABLE, schema.HISTORY_FIELDS)

    def log(self) -> DataFrame:
        return self.table(schema.LOG_TABLE, schema.LOG_FIELDS)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
