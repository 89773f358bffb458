"""An approximate set of 128-bit keys, stored as a table of cuckoo filters whose shard count scales with its size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import run_start_mask, run_offsets
from quayside.llm.dedup.cuckoo import CuckooFilter, FilterFullError
from quayside.llm.execution import (
    Batches,
    map_batches,
    map_partitions,
    prepare_executors,
)
from quayside.operators.skew import salt_for_join
from quayside.storage.scratch import pin

# The two 64-bit halves of a key. The first selects the shard, and the second is inserted into that shard's filter.
KEY_COLUMNS = ["high", "low"]

# Each shard is built or updated by one task. Shards start half full and are resharded when their mean size would exceed this.
MAX_KEYS_PER_SHARD = 1 << 18

# Filters up to this total size (roughly ten million keys) are broadcast.
# Above it, the probe rows are shuffled to the filters instead.
BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class ShardedCuckooFilter:
    """Sharded cuckoo filter. ``table`` stores the serialized ``slots`` of each ``shard`` that has ever held a key."""

    table: DataFrame
    shards: int

    @classmethod
    def of(cls, keys: DataFrame) -> ShardedCuckooFilter:
        empty_table = keys.limit(0).selectExpr("0L AS shard", "X'' AS slots")
        shards = 1 + 2 * keys.count() // MAX_KEYS_PER_SHARD
        return cls(empty_table, shards)._updated(
            keys.selectExpr(*KEY_COLUMNS, "false AS was", "true AS is")
        )

    def following(self, keys: DataFrame) -> ShardedCuckooFilter:
        """Return the updated filter. ``keys`` must list every key in the old set (``was``) or the new set (``is``)."""
        if keys.count() > self.shards * MAX_KEYS_PER_SHARD:
            return self.of(keys.where("is"))
        return self._updated(keys)

    def passed(
        self, rows: DataFrame, key_func: Callable[[pa.RecordBatch], dict], schema: str
    ) -> DataFrame:
        """Apply ``key_func`` to each batch and return the rows whose key is in the set, plus rare false positives."""
        shards = self.shards
        if (
            self.table.agg(F.sum(F.length("slots"))).first()[0] or 0
        ) <= BROADCAST_BYTES:
            filters = {
                shard: CuckooFilter(slots) for shard, slots in self.table.collect()
            }
            broadcast_filters = rows.sparkSession.sparkContext.broadcast(filters)
            return map_batches(
                rows,
                lambda batch: _probe_filters(
                    pa.record_batch(key_func(batch)), broadcast_filters.value, shards
                ),
                schema,
            )

        # Salt shards with hot keys so that they are probed in multiple partitions, in proportion to their row counts.
        keys = pin(map_batches(rows, key_func, schema))
        salted_keys, salted_filters, partition_cols = salt_for_join(
            keys.selectExpr("*", self._shard), self.table, ["shard"]
        )
        colocated = salted_keys.unionByName(
            salted_filters, allowMissingColumns=True
        ).repartition(*partition_cols)
        sorted_rows = colocated.sortWithinPartitions("shard", F.isnull("slots"))
        return map_partitions(
            sorted_rows,
            partial(_probe_sorted_batches, columns=keys.columns, shards=shards),
            schema,
        )

    def _updated(self, keys: DataFrame) -> ShardedCuckooFilter:
        prepare_executors(keys.sparkSession)
        cogrouped = self.table.groupBy("shard").cogroup(
            keys.selectExpr(self._shard, "low", "was", "is").groupBy("shard")
        )
        return ShardedCuckooFilter(
            pin(cogrouped.applyInArrow(_update_shard, "shard bigint, slots binary")),
            self.shards,
        )

    @property
    def _shard(self) -> str:
        return f"pmod(high, {self.shards}) AS shard"


def _probe_filters(
    rows: pa.RecordBatch, filters: dict[int, CuckooFilter], shards: int
) -> dict:
    shard = rows["high"].to_numpy() % shards
    low = rows["low"].to_numpy()
    order = np.argsort(shard)
    is_match = np.zeros(len(rows), bool)
    for row_indices in np.split(order, run_offsets(run_start_mask(shard[order])))[1:-1]:
        if shard[row_indices[0]] in filters:
            is_match[row_indices] = filters[shard[row_indices[0]]].contains(
                low[row_indices]
            )
    return {name: rows[name].filter(is_match) for name in rows.column_names}


def _probe_sorted_batches(
    batches: Batches, columns: list[str], shards: int
) -> Iterator[dict]:
    """Apply ``_probe_filters`` to batches sorted by shard, where each shard's filter precedes its probe rows."""
    filters: dict[int, CuckooFilter] = {}
    for batch in batches:
        filter_rows = (
            batch.filter(batch["slots"].is_valid())
            .select(["shard", "slots"])
            .to_pylist()
        )
        filters = dict(list(filters.items())[-1:]) | {
            row["shard"]: CuckooFilter(row["slots"]) for row in filter_rows
        }
        yield _probe_filters(
            batch.filter(batch["slots"].is_null()).select(columns), filters, shards
        )


def _update_shard(
    key: tuple[pa.Scalar, ...], stored: pa.Table, keys: pa.Table
) -> pa.Table:
    """Apply key deletions and insertions to one shard's filter, rebuilding it with more capacity on overflow."""
    low, was_member, is_member = (
        keys[name].to_numpy() for name in ("low", "was", "is")
    )
    shard_filter = CuckooFilter(stored["slots"][0].as_py()) if len(stored) else None
    try:
        if shard_filter:
            shard_filter.delete(low[was_member & ~is_member])
            shard_filter.insert(low[is_member & ~was_member])
    except FilterFullError:
        shard_filter = None
    shard_filter = shard_filter or CuckooFilter.of(low[is_member])
    return pa.table({"shard": [key[0].as_py()], "slots": [shard_filter.to_bytes()]})
