"""Versioned Parquet tables with atomic writes.

Data is written to a temporary folder and committed with a single rename. Nothing is overwritten:

    <table>/v000002/<batch>/   the current version, which the catalog entry points to
    <table>/v000001/           the previous version, from before the last replace
    <table>/prepared/<batch>/  fully written batches that are not yet published
    <table>/writing/           output of running or failed jobs
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.sql_text import quoted
from quayside.schema import Field, conform_to_schema, to_struct_type
from quayside.storage.locations import (
    UNLIMITED_FILE_AGE,
    FILES_PER_BATCH,
    Location,
    read_parquet_folders,
    without_wildcards,
)

# Compact a keyed table after this many upserts (one day at 30-minute intervals).
FOLD_AFTER = 48

_PARTITION_COLUMN = "partition_value"

# Empty marker folder created inside a version when the next version supersedes it.
_REPLACED = "_replaced"


class Table:
    """An external table in the session catalog. Supports one writer at a time.

    If ``fields`` is given, writes are conformed to that schema. Otherwise the schema comes from the
    DataFrame that last replaced the table. If ``partition`` is given, each batch is partitioned by
    that SQL expression.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: Location,
        fields: Sequence[Field] = (),
        partition: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self._folder = folder
        self._fields = tuple(fields)
        self._schema = to_struct_type(fields) if fields else None
        self._partition = partition
        self._registered = False
        self._own_versions: set[int] = set()

    @property
    def version(self) -> int:
        """The current version number, incremented on each replace. 0 if the table does not exist."""
        return max((int(name[1:]) for name in self._folder.names("v[0-9]*")), default=0)

    @property
    def location(self) -> Location:
        """The folder of the current version."""
        return self._version_folder(self.version or 1)

    @property
    def schema(self) -> StructType:
        self._schema = self._schema or self.read().schema
        return self._schema

    def exists(self) -> bool:
        return self.version > 0

    def change_mark(self) -> tuple[int, int]:
        """Return a token that changes whenever a batch is prepared or the table is replaced."""
        return (
            self.version,
            (self._folder / "prepared").entries() + self.location.entries(),
        )

    def create(self) -> Table:
        """Create an empty table with the declared schema if none exists, and register it in the catalog."""
        if not self.exists():
            self.location.make_folder()
            self._own_versions.add(1)
        self.register()
        return self

    def read(self, *batches: str) -> DataFrame:
        """Read a snapshot of the table, or of the given batches. Later writes don't affect the result."""
        folder = self.location
        return read_parquet_folders(
            [folder / batch for batch in batches] or [folder], self.spark, self._schema
        )

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the partitions whose value, cast to string, is in ``values``. All others are pruned."""
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_PARTITION_COLUMN, "string")
        )
        # Without this option, Spark rejects partitions spread across multiple batch folders.
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(
            without_wildcards(self.location.uri)
        )
        return df.where(F.col(_PARTITION_COLUMN).isin(*values)).drop(_PARTITION_COLUMN)

    def stream(self) -> DataFrame:
        """Stream existing rows and later appends. The query fails if it detects that the table was replaced."""
        *_, table, version = self.location.uri.split("/")
        newer_version_globs = (
            f"{version[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(version)
            if digit < "9"
        )
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=FILES_PER_BATCH,
            recursiveFileLookup=True,
        )
        df = reader.parquet(
            f"{without_wildcards(self._folder.uri)}/{{{','.join([version, *newer_version_globs])}}}"
        )
        is_current = F.col("_metadata.file_path").contains(f"/{table}/{version}/")
        return df.where(
            F.isnull(
                F.assert_true(
                    is_current, f"{self.name} was replaced; start the stream again"
                )
            )
        )

    def append(self, df: DataFrame, label: str = "append") -> DataFrame:
        """Append ``df`` as a batch whose name is prefixed with ``label``, and return the stored rows."""
        batch = f"{label}-{uuid4().hex}"
        self.prepare(df, batch)
        self.publish(batch)
        return self.read(batch)

    def prepare(self, df: DataFrame, batch: str) -> None:
        """Write ``df`` without making it visible to readers (phase one of an append)."""
        self._write(df).move_to(self._folder / "prepared" / batch)

    def prepared_batches(self) -> list[str]:
        return (self._folder / "prepared").names()

    def publish(self, batch: str) -> None:
        """Commit a prepared batch (phase two of an append). Idempotent: a no-op if the batch is not pending."""
        prepared_folder = self._folder / "prepared" / batch
        if prepared_folder.exists():
            prepared_folder.move_to(self.location / batch)
            if self._registered:
                self.spark.catalog.refreshTable(self.name)
            else:
                self.register()

    def batches(self, label: str) -> list[str]:
        """List the published batches with the given label."""
        return self.location.names(f"{label}-*")

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from it, and return the new contents."""
        version = self.version + 1
        self._write(df).move_to(self._version_folder(version))
        self._own_versions.add(version)
        if version > 1:
            (self._version_folder(version - 1) / _REPLACED).make_folder()
        self.register()
        return self.read()

    def replaced_versions(self) -> dict[str, datetime]:
        """Map each superseded version's URI to an upper bound on when it was replaced."""
        folders = [self._folder / name for name in self._folder.names("v[0-9]*")[:-1]]
        markers = (
            marker if (marker := folder / _REPLACED).exists() else self._folder
            for folder in folders
        )
        return {
            folder.uri: marker.modified() for folder, marker in zip(folders, markers)
        }

    def unpublished_folders(self) -> list[str]:
        """List the uncommitted output folders of running or failed jobs."""
        parents = (self._folder / name for name in ("writing", "prepared"))
        return [(parent / name).uri for parent in parents for name in parent.names()]

    def discard_own_replaced_versions(self) -> None:
        """Delete superseded versions created by this instance. Pre-existing versions are never deleted."""
        for version in self._own_versions - {self.version}:
            folder = self._version_folder(version)
            folder.file_system.delete(folder.hadoop_path, True)
            self._own_versions.remove(version)

    def register(self) -> None:
        """Point the catalog entry at the current version without modifying any files."""
        fields = self._fields or [
            Field(column.name, column.dataType) for column in self.schema
        ]
        location, self._registered = quoted(self.location.uri), True
        if self.spark.catalog.tableExists(self.name):
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.name} is already the name of a managed table or a view"
                )
            if _schemas_match(
                self.spark.table(self.name).schema, to_struct_type(fields)
            ):
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({', '.join(field.ddl for field in fields)}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )

    def _version_folder(self, version: int) -> Location:
        return self._folder / f"v{version:06d}"

    def _write(self, df: DataFrame) -> Location:
        if self._fields:
            df = conform_to_schema(df, self._fields)
        else:
            self._schema = df.schema
        folder = self._folder / "writing" / uuid4().hex
        if self._partition:
            # Partition by a derived column so files keep every column and readers can ignore the partitioning.
            df = df.withColumn(
                _PARTITION_COLUMN, F.expr(self._partition).cast("string")
            )
        df.write.parquet(
            folder.uri, partitionBy=_PARTITION_COLUMN if self._partition else None
        )
        return folder


def _schemas_match(left: StructType, right: StructType) -> bool:
    return left.simpleString() == right.simpleString()


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upsert cost scales with the rows changed.

    Upserts are appended to the ``<name>_changes`` table, and the ``<name>`` view merges the latest change
    for each key with the base rows. Changes are periodically compacted into a new base.
    """

    SUFFIX = "_changes"

    def __init__(self, changes: Table, keys: Sequence[str]):
        self.name = changes.name.removesuffix(self.SUFFIX)
        self._changes = changes
        self._keys = list(keys)

    @classmethod
    def stored_in(cls, changes: Table) -> KeyedTable | None:
        """Return the keyed table backed by ``changes``, or None if it is a regular table."""
        schema = changes.schema
        return (
            cls(changes, schema["_upsert"].metadata["keys"])
            if "_upsert" in schema.names
            else None
        )

    def exists(self) -> bool:
        return self._changes.exists()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the current rows. If ``partitions`` is given, rows from others may also be returned."""
        stored_df = (
            self._changes.read()
            if partitions is None
            else self._changes.read_partitions(partitions)
        )
        if not (upsert_batches := self._changes.batches("upsert")):
            return stored_df.drop("_upsert", "_deleted")
        # Read the upserts separately so the planner sees they are small and avoids shuffling the base rows.
        merge_sql = self._overlay_sql("{stored}", "{changes}")
        return stored_df.sparkSession.sql(
            merge_sql, stored=stored_df, changes=self._changes.read(*upsert_batches)
        )

    def upsert(self, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete`` remove their key.

        Repeating the latest upsert is idempotent, so it is safe to retry.
        """
        df = df.withColumn("_deleted", F.lit(False) if delete is None else delete)
        if not self.exists():
            self.replace(df.where("NOT _deleted").drop("_deleted"))
            return
        if self._upserts() >= FOLD_AFTER:
            self.replace(self.read())
        sequenced_df = df.select("*", self._number(self._upserts() + 1))
        self._changes.append(sequenced_df.select(self._changes.schema.names), "upsert")
        self.register_view()

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which must have one row per key."""
        self._changes.replace(
            df.select("*", F.lit(False).alias("_deleted"), self._number(0))
        )
        self.register_view()

    def register_view(self) -> None:
        merge_sql = self._overlay_sql(self._changes.name, self._changes.name)
        self._changes.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {merge_sql}")

    def _upserts(self) -> int:
        return len(self._changes.batches("upsert"))

    def _number(self, sequence_number: int) -> Column:
        """Build the ``_upsert`` column. Its metadata stores the keys so later sessions can re-register the view."""
        return F.lit(sequence_number).alias("_upsert", metadata={"keys": self._keys})

    def _overlay_sql(self, base_table: str, changes: str) -> str:
        keys = ", ".join(self._keys)
        columns = ", ".join(
            name
            for name in self._changes.schema.names
            if name not in ("_upsert", "_deleted")
        )
        return f"""
            SELECT {columns} FROM {base_table}
            LEFT ANTI JOIN (SELECT {keys} FROM {changes} WHERE _upsert > 0) USING ({keys})
            WHERE _upsert = 0
            UNION ALL
            SELECT newest.* FROM (
                SELECT max_by(if(_deleted, NULL, struct({columns})), _upsert) AS newest
                FROM {changes} WHERE _upsert > 0 GROUP BY {keys}
            ) WHERE newest IS NOT NULL
        """
