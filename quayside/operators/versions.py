"""Deduplicate append-only data to one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.skew import repartition_with_salt
from quayside.schema import LOAD_ORDER


def get_latest_records(
    df: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = LOAD_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record by ``order`` for each non-null ``key``, taking all ``columns`` from that one row.

    ``aggregates`` add columns computed over all of the key's rows. This uses an aggregation rather than a
    window, so each task emits one row per key regardless of the number of versions. The aggregation is
    sort-based, so a large table goes through ``repartition_with_salt`` first to avoid sorting a whole
    file split in one task.
    """
    value_cols = [
        name for name in (df.columns if columns is None else columns) if name != key
    ]
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _last"
    )
    return (
        repartition_with_salt(df.where(f"{key} IS NOT NULL"), [key], order)
        .groupBy(key)
        .agg(latest, *(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(key, "_last.*", *aggregates)
    )


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).where(f"{key} IS NOT NULL").distinct()
