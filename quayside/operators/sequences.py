"""Sequential IDs, lag/lead and running totals over sequences that are too large for a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.session import shuffle_partitions
from quayside.storage.scratch import pin

# Groups up to this size are never worth splitting into slices.
SMALL_GROUP_ROWS = 100_000


def assign_ids(
    rows: DataFrame, name: str, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Add a column ``name`` of consecutive IDs beginning at ``start``, ordered by ``order``."""
    return assign_ids_presorted(
        rows.repartitionByRange(*order).sortWithinPartitions(*order), name, start
    )


def assign_ids_presorted(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Like ``assign_ids``, for rows that are already sorted within and across partitions.

    Each partition numbers its own rows. Only one count per partition is collected, to offset each
    partition's IDs past those of the preceding partitions.
    """
    indexed = pin(
        rows.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_counter"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_counter, row_count in partition_stats:
        offsets[partition_id] = start - first_counter
        start += row_count
    offset_sql = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[_part]"
    return indexed.select(F.expr(f"_counter + {offset_sql}").alias(name), *rows.columns)


def next_id(stored: DataFrame, name: str) -> int:
    """Return the maximum ID in ``stored`` plus one, or 1 if there are no IDs."""
    return (stored.agg(F.max(name)).first()[0] or 0) + 1


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window functions over groups of any size.

    A regular window processes each group in a single task. If any group is too large for that, the
    rows are range-partitioned into consecutive slices. Windows then run within each slice, and per-slice
    aggregates carry values across slice boundaries. Null keys are grouped like any other key.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewSafeWindow:
        group_sizes = rows.groupBy(*keys).count()
        max_group_rows, total_rows = group_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
        avg_partition_rows = (total_rows or 0) / shuffle_partitions(rows.sparkSession)
        is_skewed = (max_group_rows or 0) > max(
            SMALL_GROUP_ROWS, 2 * avg_partition_rows
        )
        if is_skewed:
            rows = pin(
                rows.repartitionByRange(*keys, *order).withColumn(
                    "_slice", F.spark_partition_id()
                )
            )
        return cls(rows, tuple(keys), tuple(order), is_skewed)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> SkewSafeWindow:
        filtered = self._rows.where(condition)
        return replace(self, _rows=pin(filtered) if self._sliced else filtered)

    def with_previous(self, name: str, value: Column) -> SkewSafeWindow:
        """Add ``value`` from the previous row in the group (lag), or null for the first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> SkewSafeWindow:
        """Add ``value`` from the next row in the group (lead), or null for the last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_total(self, name: str, value: Column) -> SkewSafeWindow:
        """Add the cumulative sum of the non-null ``value`` within the group, including the current row."""
        running_total = F.sum(value).over(
            self._within_slice.rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self._rows.withColumn(name, running_total)
        if self._sliced:
            preceding_slices = self._across_slices.rowsBetween(
                Window.unboundedPreceding, -1
            )
            rows = self._with_carry(
                rows, F.sum(value), F.sum("_summary").over(preceding_slices)
            )
            rows = rows.withColumn(name, F.expr(f"{name} + coalesce(_carry, 0)")).drop(
                "_carry"
            )
        return replace(self, _rows=rows)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn, boundary_agg
    ) -> SkewSafeWindow:
        # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
        wrapped = F.struct(value.alias("value"))
        rows = self._rows.withColumn(
            "_near", offset_fn(wrapped).over(self._within_slice)
        )
        if self._sliced:
            boundary_value = boundary_agg(wrapped, F.struct(*self._order))
            rows = self._with_carry(
                rows, boundary_value, offset_fn("_summary").over(self._across_slices)
            )
            rows = rows.withColumn("_near", F.coalesce("_near", "_carry"))
        return replace(
            self,
            _rows=rows.withColumn(name, F.col("_near.value")).drop("_near", "_carry"),
        )

    def _with_carry(self, rows: DataFrame, summary: Column, carry: Column) -> DataFrame:
        """Add ``_carry``, computed from the ``_summary`` of the group's other slices.

        Only one group can span the boundary between two slices, so at most one row per shuffle
        partition is broadcast.
        """
        slice_key = F.struct(*self._keys, "_slice").alias("_place")
        carries = (
            self._rows.groupBy(*self._keys, "_slice")
            .agg(summary.alias("_summary"))
            .select(slice_key, carry.alias("_carry"))
            .where("_carry IS NOT NULL")
        )
        return (
            rows.select("*", slice_key)
            .join(F.broadcast(carries), "_place", "left")
            .drop("_place")
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self._keys, *(["_slice"] if self._sliced else [])
        ).orderBy(*self._order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")
