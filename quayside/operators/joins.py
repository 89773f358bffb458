"""Skew-safe joins between large tables and their lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.skew import (
    is_broadcastable,
    estimate_input_rows,
    salt_for_join,
    required_partitions,
)
from quayside.schema import LOAD_ORDER
from quayside.storage.scratch import pin


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    narrow: bool = False,
    matches: int = 0,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has one or a few rows per key. Unmatched lookup rows are dropped.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, hot keys are salted with
    ``salt_for_join``. Adaptive query execution would not split them, because it skips joins that reuse
    the partitioning of an aggregation, as joins to the latest records do.

    Set ``narrow`` for tables with narrow rows, to derive the partition count from row count rather than bytes.
    This also bounds the input of an aggregation in the same stage. For a join that fans out, pass the expected
    output row count as ``matches``. Partitions are then sized for that count, even if the lookup is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup) and not required_partitions(df.sparkSession, matches):
        return df.join(F.broadcast(lookup), keys, how)
    num_partitions = required_partitions(
        df.sparkSession,
        max(
            matches,
            estimate_input_rows(df) + estimate_input_rows(lookup) if narrow else 0,
        ),
    )
    df, lookup, keys = salt_for_join(df, lookup, keys, keys_like, num_partitions)
    if num_partitions:
        df = df.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys)
    return df.join(lookup, keys, how).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match the distinct ``keys_df`` on all of that table's columns."""
    return lookup_join(df, _materialize_keys(keys_df), keys_df.columns, "left_semi")


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose non-null ``keys`` occur more than once."""
    return semi_join(df, df.groupBy(*keys).count().where("count > 1").select(*keys))


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``stored`` to a superset of the rows whose ``key``, including null, occurs in ``batch``.

    This avoids shuffling a large table to join it to a small batch. The scan is limited to the
    batch's key range, then filtered to the exact keys if they are few enough to broadcast.
    """
    if is_broadcastable(stored):
        return stored
    batch_keys = _materialize_keys(
        batch.select(F.col(key).alias("_key")).dropna().distinct()
    )
    min_key, max_key = batch_keys.agg(F.min("_key"), F.max("_key")).first()
    in_range = stored.where(F.col(key).between(min_key, max_key) | F.isnull(key))
    if not is_broadcastable(batch_keys):
        return in_range
    joined = in_range.join(F.broadcast(batch_keys), F.col(key) == F.col("_key"), "left")
    return joined.where(f"{key} <=> _key").drop("_key")


def as_of_join(
    df: DataFrame,
    staged: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    or_first: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the latest ``staged`` version of each row's ``key`` loaded on or before its ``date_col``.

    If there is no such version, or the date is null, the columns are null; with ``or_first`` they come
    from the key's first version instead. To avoid comparing each row with every version, both sides are
    unioned and the versions are forward-filled over a window. Versions are reduced to one per key and
    day, so those of a hot key are cheap to replicate for each salt.
    """
    version = F.struct(*columns)
    load_order = F.struct(*LOAD_ORDER)
    daily_versions = (
        staged.where(f"{key} IS NOT NULL")
        .groupBy(key, F.to_date("stg_load_ts").alias(date_col))
        .agg(
            F.max_by(version, load_order).alias("_closing"),
            F.min_by(version, load_order).alias("_opening"),
        )
    )
    salted_df, daily_versions, keys = salt_for_join(
        df, daily_versions, [key], keys_like
    )

    # Null dates sort before all versions, and each day's version sorts before that day's input rows.
    window = Window.partitionBy(*keys).orderBy(date_col, F.isnull("_closing"))
    effective_version = F.last("_closing", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if or_first:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        effective_version = F.coalesce(
            effective_version,
            F.first("_opening", ignorenulls=True).over(unbounded_window),
        )
    return (
        salted_df.unionByName(daily_versions, allowMissingColumns=True)
        .withColumn("_version", effective_version)
        .where("_closing IS NULL")
        .select(*df.columns, "_version.*")
    )


def _materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize the keys unless already broadcastable, since the planner usually overestimates their size."""
    return keys_df if is_broadcastable(keys_df) else pin(keys_df)
