"""Union multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union all DataFrames by column name. If ``pad`` is set, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)
