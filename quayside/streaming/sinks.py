"""Idempotent streaming sinks for upserting aggregates and appending deduplicated records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.schema import Entity
from quayside.storage.tables import KeyedTable, Table
from quayside.storage.warehouse import Warehouse
from quayside.streaming.runner import (
    LOAD_INTERVAL,
    STATE_PARTITIONS,
    stable_batch_label,
    start,
    state_settings,
)


@dataclass(frozen=True)
class StreamingAggregate:
    """A stateful ``aggregate`` of the staging tables in ``sources``, whose updates are upserted by ``keys``.

    Only rows matching the SQL predicate ``shown`` are kept, and rows that stop matching are deleted.
    ``max_partitions`` caps the number of state partitions when the state is known to stay small.
    """

    layer: str
    name: str
    aggregate: Callable[..., DataFrame]
    sources: tuple[str, ...]
    keys: tuple[str, ...]
    shown: str = "true"
    max_partitions: int | None = None

    def table(self, warehouse: Warehouse) -> KeyedTable:
        return warehouse.keyed_table(self.layer, self.name, self.keys)

    def start(
        self,
        warehouse: Warehouse,
        every: str | None = LOAD_INTERVAL,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start or resume the stream. It fails if a source is replaced, and the next start rebuilds the table."""
        table = self.table(warehouse)
        sources = [warehouse.staging_table(name) for name in self.sources]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                table.replace(batch_df.where(self.shown))
            else:
                table.upsert(batch_df, delete=F.expr(f"({self.shown}) IS NOT TRUE"))

        updates_df = self.aggregate(*(source.stream() for source in sources))
        writer = updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
        with state_settings(
            warehouse.spark,
            min(state_partitions, self.max_partitions or state_partitions),
        ):
            return start(writer, warehouse, _stream_name(self.name, *sources), every)


@dataclass(frozen=True)
class DeduplicatedStream:
    """Deduplicates the staged records of ``entity`` and appends each first occurrence to a table.

    Seen records are tracked in the state store, so a batch costs one lookup per record and never reads the table.
    """

    layer: str
    name: str
    entity: Entity

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name, self.entity.fields)

    def start(
        self,
        warehouse: Warehouse,
        every: str | None = LOAD_INTERVAL,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start or resume the stream. It fails if its source is replaced, and the next start rebuilds the table."""
        table = self.table(warehouse).create()
        source = warehouse.staging(self.entity)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = stable_batch_label(warehouse.spark, batch_id)
            if batch_id == 0:
                table.replace(batch_df)
            elif not table.batches(label):
                table.append(batch_df, label)
            else:
                # A replayed batch is already written, but must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            source.stream()
            .select(self.entity.columns)
            .dropDuplicates()
            .writeStream.foreachBatch(write_batch)
        )
        with state_settings(warehouse.spark, state_partitions):
            return start(writer, warehouse, _stream_name(self.name, source), every)


def _stream_name(name: str, *sources: Table) -> str:
    """Build a stream name from the source versions, so replacing a source starts a new checkpoint."""
    return "-".join([name, *(str(source.version) for source in sources)])
