"""Compare Spark results with reference SQL run in DuckDB on the same snapshot."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to their Spark equivalents where they differ.
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(query: str, snapshot_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``query`` in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, query: str, snapshot_dir: str) -> None:
    """Assert equal column names, types and rows, including duplicates. Floats match to 12 significant digits."""
    columns, rows = run_sql(query, snapshot_dir)
    assert result_df.dtypes == columns, f"columns are {result_df.dtypes}, not {columns}"
    actual = _counted(result_df.collect())
    expected = _counted(rows)
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, extra {list(actual - expected)[:3]}"


def _counted(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
