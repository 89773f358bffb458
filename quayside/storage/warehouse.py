"""The warehouse: staging, core and mart layers under one root folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schema
from quayside.functions.sql_text import quoted
from quayside.schema import ENTITIES, Entity, Field
from quayside.storage.locations import Location
from quayside.storage.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

STAGING = "staging"
CORE = "dw_core"
MARTS = "dw_marts"

_LAYER_COMMENTS = {
    STAGING: "Source records as they arrived, with their lineage",
    CORE: "Dimensions and facts",
    MARTS: "Summaries for each part of the business",
}

_STAGING_FIELDS = {
    **{entity.table: entity.staged_fields for entity in ENTITIES},
    schema.QUARANTINE_TABLE: schema.QUARANTINE_FIELDS,
    schema.LOG_TABLE: schema.LOG_FIELDS,
    schema.HISTORY_TABLE: schema.HISTORY_FIELDS,
}

_STAGING_PARTITIONS = {schema.HISTORY_TABLE: "table_name"}


class Warehouse:
    """Manages the tables under ``root``. All state is persisted there, so any later session can resume from it.

    Layers and staging tables are created on first use. ``prefix`` is prepended to the layer names
    in the catalog, so that multiple warehouses can share a session.
    """

    def __init__(self, spark: SparkSession, root: str | Location, prefix: str = ""):
        self.spark = spark
        self.root = Location(spark, root)
        self.prefix = prefix
        self._layers: set[str] = set()
        self._created: set[str] = set()
        self._staging_tables = {
            name: self.table(STAGING, name, fields, _STAGING_PARTITIONS.get(name))
            for name, fields in _STAGING_FIELDS.items()
        }

    def set_up(self, replace: Iterable[Entity] = ()) -> Warehouse:
        """Create the layers, staging tables and control view if missing, leaving existing ones unchanged.

        For entities in ``replace``, truncate the staging table and clear its copy history,
        so that the next load reprocesses all of their files.
        """
        for layer in _LAYER_COMMENTS:
            self.layer(layer)
        for name in _STAGING_FIELDS:
            self.staging_table(name)
        self.create_control_view()
        if names := [entity.table for entity in replace]:
            self.finish_interrupted_loads()
            for table in map(self.staging_table, names):
                table.replace(table.read().limit(0))
            self.history.replace(
                self.history.read().where(~F.col("table_name").isin(names))
            )
        return self

    def create_control_view(self) -> Warehouse:
        """Create a view over the load log showing each table's last load. Also called by ``set_up``."""
        if schema.LAST_LOAD_VIEW not in self._created:
            query = schema.LAST_LOAD_SQL.format(log=self.log.name)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.layer(STAGING)}.{schema.LAST_LOAD_VIEW} AS {query}"
            )
            self._created.add(schema.LAST_LOAD_VIEW)
        return self

    def control_view(self) -> DataFrame:
        return self.spark.table(f"{self.layer(STAGING)}.{schema.LAST_LOAD_VIEW}")

    def attach(self) -> Warehouse:
        """Register all stored tables in the catalog, for SQL access in sessions without a persistent metastore."""
        self.set_up()
        registered_names = {table.name for table in self._staging_tables.values()}
        for table in self.stored_tables():
            if table.name not in registered_names:
                table.register()
                if keyed_table := KeyedTable.stored_in(table):
                    keyed_table.register_view()
        return self

    def layer(self, layer: str) -> str:
        """Return the layer's catalog schema name, creating the schema if needed."""
        name = self.prefix + layer
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {quoted(_LAYER_COMMENTS[layer])} "
                f"LOCATION {quoted((self.root / layer).uri)}"
            )
            self._layers.add(layer)
        return name

    def table(
        self,
        layer: str,
        name: str,
        fields: Sequence[Field] = (),
        partition: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.layer(layer)}.{name}",
            self.root / layer / name,
            fields,
            partition,
        )

    def keyed_table(
        self, layer: str, name: str, keys: Sequence[str], partition: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.table(layer, name + KeyedTable.SUFFIX, partition=partition), keys
        )

    def stored_tables(self) -> list[Table]:
        """List the tables that exist in storage across all layers."""
        tables = (
            self.table(layer, name)
            for layer in _LAYER_COMMENTS
            for name in (self.root / layer).names()
        )
        return [table for table in tables if table.exists()]

    def staging_table(self, name: str) -> Table:
        """Return a built-in staging table, creating it if needed."""
        if name not in self._created:
            self._staging_tables[name].create()
            self._created.add(name)
        return self._staging_tables[name]

    def staging(self, entity: Entity) -> Table:
        return self.staging_table(entity.table)

    def staged(self, entity: Entity) -> DataFrame:
        return self.staging(entity).read()

    @property
    def history(self) -> Table:
        """The copy history table, with one row per file load attempt."""
        return self.staging_table(schema.HISTORY_TABLE)

    def attempts(self, entities: Iterable[Entity]) -> DataFrame:
        """Read the copy history for ``entities``, pruning all other partitions."""
        return self.history.read_partitions([entity.table for entity in entities])

    @property
    def log(self) -> Table:
        """The load log table, with one row per attempt made by a recurring run."""
        return self.staging_table(schema.LOG_TABLE)

    @property
    def quarantine(self) -> Table:
        """The table of records rejected by lenient loads."""
        return self.staging_table(schema.QUARANTINE_TABLE)

    def stream_progress(self, name: str) -> Location:
        """Return the checkpoint location of the named stream."""
        return self.root / "streams" / name

    def publish_rows(self, load_id: str) -> None:
        """Publish the staged and quarantined rows of a prepared load."""
        self._publish(
            load_id, [*(entity.table for entity in ENTITIES), schema.QUARANTINE_TABLE]
        )

    def finish_load(self, load_id: str) -> None:
        """Publish all pending batches of a prepared load, committing the history last."""
        self.publish_rows(load_id)
        self._publish(load_id, [schema.LOG_TABLE, schema.HISTORY_TABLE])
        logger.info("published %s", load_id)

    def finish_interrupted_loads(self) -> None:
        """Recover loads that were interrupted before their history was committed.

        A load prepares its history batch last and also publishes it last. A pending history batch
        therefore means that only renames remain, while an unfinished load without one has not
        published anything.
        """
        for load_id in self.history.prepared_batches():
            logger.warning("completing %s, which was interrupted", load_id)
            self.finish_load(load_id)

    def _publish(self, load_id: str, names: Sequence[str]) -> None:
        for name in names:
            self._staging_tables[name].publish(load_id)
