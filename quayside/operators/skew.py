"""Detect large tables and skewed keys, and distribute their rows by repartitioning and salting."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import shuffle_partitions

# Target size of each slice of a hot key, as a fraction of an average shuffle partition.
SLICE_FRACTION = 0.25

# Fraction of rows sampled to estimate key frequencies. This affects only partitioning, never the results.
PROBED_SHARE = 0.01

# Target number of rows for one task to sort, join or aggregate, regardless of table size.
TASK_ROWS = 750_000

# Approximate Parquet size of a row with a few numeric columns. A wider row counts as several rows.
_ESTIMATED_ROW_BYTES = 10


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def estimate_input_rows(rows: DataFrame) -> int:
    """Estimate how many rows are scanned to compute ``rows``. Streams and sources of unknown size count as zero."""
    if rows.isStreaming:
        return 0
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size) // _ESTIMATED_ROW_BYTES


def required_partitions(spark: SparkSession, count: int) -> int | None:
    """Return the number of partitions needed for ``count`` rows, or None if Spark already uses that many.

    Spark sizes post-shuffle partitions by compressed bytes, which puts millions of narrow rows in
    each one, and it never exceeds the session's shuffle partition count.
    """
    num_partitions = ceil(count / TASK_ROWS)
    return (
        num_partitions
        if num_partitions
        > min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
        else None
    )


def repartition_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    keys_like: DataFrame | None = None,
    count: int = 0,
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and a new ``_salt`` column into as many partitions as required.

    An aggregation or window on those columns then needs no further shuffle. The salt is 0 except for hot
    keys, which are split by a hash of ``salt_cols``. Without hot keys, ``keys`` alone also avoids the shuffle.

    Pass the row count as ``count`` if it is known to exceed ``estimate_input_rows``. See ``salt_for_join`` for ``keys_like``.
    """
    num_partitions = required_partitions(
        rows.sparkSession, count or estimate_input_rows(rows)
    )
    if not num_partitions:
        return rows.withColumn("_salt", F.lit(0))
    num_salts = _salt_counts(
        rows if keys_like is None else keys_like, keys, num_partitions
    )
    if num_salts is None:
        return rows.repartition(num_partitions, *keys).withColumn("_salt", F.lit(0))
    return rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts)).repartition(
        num_partitions, *keys, "_salt"
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into as many partitions as required, assuming there are no hot keys.

    An aggregation or join on those columns reuses the partitioning. Rows already partitioned this way are not shuffled.
    """
    num_partitions = required_partitions(rows.sparkSession, estimate_input_rows(rows))
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], keys_like: DataFrame
) -> DataFrame:
    """In a large table, sum the rows of hot ``keys`` that differ only in ``sum_cols``. Other rows are unchanged.

    Map-side partial aggregation shrinks a hot key so that it needs no salting. See ``salt_for_join`` for ``keys_like``.
    """
    num_partitions = required_partitions(rows.sparkSession, estimate_input_rows(rows))
    num_salts = (
        _salt_counts(keys_like, keys, num_partitions) if num_partitions else None
    )
    if num_salts is None:
        return rows
    sums = (F.sum(name).alias(name) for name in sum_cols)
    return rows.where(num_salts == 1).unionByName(
        rows.where(num_salts > 1).groupBy(rows.drop(*sum_cols).columns).agg(*sums)
    )


def salt_for_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    keys_like: DataFrame | None = None,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``rows`` for a join to a ``lookup`` with few rows per key. Return both DataFrames and the join keys.

    Each hot key, including null, gets salts in proportion to its row count, and its lookup rows are
    replicated for each salt. The caller must drop ``_salt`` afterwards. Without hot keys the inputs are
    returned unchanged, so that any existing partitioning can be reused.

    ``keys_like`` is an optional table that is cheaper to scan than ``rows`` and has the same hot keys.
    ``num_partitions`` is the partition count of the join, if the caller sets one.
    """
    key_source = rows if keys_like is None else keys_like
    num_salts = (
        None
        if is_broadcastable(key_source)
        else _salt_counts(key_source, keys, num_partitions)
    )
    if num_salts is None:
        return rows, lookup, list(keys)

    salt = F.pmod(F.hash(*rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.withColumn("_salt", salt),
        lookup.withColumn("_salt", all_salts),
        [*keys, "_salt"],
    )


def count_slices_per_value(
    values_df: DataFrame, num_partitions: int | None = None
) -> dict[int, int]:
    """Return the estimated slice count of each ``value`` that needs more than one slice, most frequent first.

    There are a few slices per partition, using the larger of ``num_partitions`` and the shuffle partition
    count. The size of the result is bounded by that total number of slices.
    """
    sampled = values_df.sample(PROBED_SHARE, seed=0)
    effective_partitions = max(
        num_partitions or 0, shuffle_partitions(values_df.sparkSession)
    )
    rows_per_slice = sampled.agg(F.count("*")).scalar() * (
        SLICE_FRACTION / effective_partitions
    )
    num_slices = F.ceil(F.col("count") / F.greatest(rows_per_slice, F.lit(1))).alias(
        "slices"
    )
    hot_values = (
        sampled.groupBy("value").count().select("value", num_slices).where("slices > 1")
    )
    return dict(sorted(hot_values.collect(), key=lambda row: -row.slices))


def _salt_counts(
    key_source: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> Column | None:
    """Return an expression for the number of salts for each row's key, or None if there are no hot keys."""
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = count_slices_per_value(
        key_source.selectExpr(f"{key_hash} AS value"), num_partitions
    )
    if not hot_keys:
        return None
    map_entries = ", ".join(
        f"{value}L, {num_slices}" for value, num_slices in hot_keys.items()
    )
    return F.when(
        F.expr(key_hash).isin(*hot_keys),
        F.expr(f"element_at(map({map_entries}), {key_hash})"),
    ).otherwise(1)
