"""Helpers for selecting operator input from a documents table and joining results back to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID = "bigint(doc_id)"
_TEXT = "coalesce(string(text), '')"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.selectExpr(f"{_ID} AS doc_id", f"{_TEXT} AS text")


def text_key() -> Column:
    """Return a hash that, with ``doc_id``, joins results back to their text even when ids are duplicated or null."""
    return F.expr(f"xxhash64({_ID}, {_TEXT}) AS text_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select("*", text_key())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, as compressed size is a poor estimate of memory use."""
    return df.hint("merge")
