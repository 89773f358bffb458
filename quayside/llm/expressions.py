"""Spark SQL expressions that stay fast on very long strings and arrays, where the naive versions are quadratic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def let(body: str, **bindings: str) -> str:
    """Bind named expressions in ``body`` so that each is evaluated once, even when used inside a lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, merge_template: str) -> str:
    """Build SQL for a prefix scan of an integer array: 0, then the running result of a template such as ``{} + {}``.

    ``array_append`` copies the array, so the scan runs block by block.
    """
    append_item = f"array_append(so_far, {merge_template.format('element_at(so_far, -1)', 'item')})"
    block_slice = f"slice(scanned, block * {_SCAN_BLOCK} + 1, {_SCAN_BLOCK})"
    block_scan = f"aggregate({block_slice}, array(element_at(element_at(done, -1), -1)), (so_far, item) -> {append_item})"
    block_indices = f"sequence(0, int(size(scanned) div {_SCAN_BLOCK}))"
    append_block = f"array_append(done, slice({block_scan}, 2, {_SCAN_BLOCK}))"
    return let(
        f"flatten(aggregate({block_indices}, array(array(0)), (done, block) -> {append_block}))",
        scanned=values,
    )


def to_fixed_width_sql(text: str) -> str:
    """Build SQL that encodes text with four bytes per code point, giving ``fixed_width_substring_sql`` random access."""
    return f"encode({text}, 'UTF-32')"


def fixed_width_substring_sql(encoded: str, start: str, end: str) -> str:
    """Build SQL for the code points in ``[start, end)``. A BOM is prepended so that one in the text is not dropped."""
    return f"decode(concat(X'0000FEFF', substring({encoded}, 4 * ({start}) + 1, 4 * ({end} - ({start})))), 'UTF-32')"


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so that reading it needs no Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
