"""Line-level deduplication for a corpus where documents are added and removed incrementally.

An exact count table stores the document frequency of each line. Frequent lines are also stored in
cuckoo filters, one per key shard, which reject almost all other lines before the exact lookup.
Counts can be decremented and fingerprints can be deleted, so removing documents reverses adding them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quayside.llm.dedup.sharded_filter import KEY_COLUMNS, ShardedCuckooFilter
from quayside.llm.documents import (
    select_keyed_texts,
    disable_broadcast,
    text_key,
    select_texts,
)
from quayside.llm.execution import map_batches, working_tables
from quayside.llm.expressions import let
from quayside.llm.key_filter import BlockedBloomFilter
from quayside.llm.texts import TextArray
from quayside.operators.joins import lookup_join
from quayside.storage.scratch import pin

_LINE_KEYS_SCHEMA = (
    "doc_id bigint, text_key bigint, high bigint, low bigint, lines array<int>"
)


@dataclass(frozen=True)
class FrequentLineIndex:
    """Immutable index of the lines that occur in at least ``min_docs`` documents. Updates return a new index.

    Texts are split on line feeds, and lines are normalized by trimming ASCII whitespace and lowercasing
    A to Z. Blank lines are never counted or dropped. Each row counts as one document regardless of its id,
    and a null or empty text is treated as one blank line.

    A line's count is the sum of its rows in ``counts``. Updates only append delta rows for the affected
    lines. ``frequent`` lists the lines whose count meets the threshold, and ``filters`` contains their keys.
    """

    counts: DataFrame
    frequent: DataFrame
    filters: ShardedCuckooFilter
    min_docs: int

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = 10) -> FrequentLineIndex:
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        with working_tables(docs.sparkSession) as materialize:
            counts = materialize(_count_line_documents(docs, 1))
            frequent = materialize(
                counts.where(F.col("documents") >= min_docs).select(*KEY_COLUMNS)
            )
        return cls(counts, frequent, ShardedCuckooFilter.of(frequent), min_docs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FrequentLineIndex:
        counts, frequent, filters, settings = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("counts", "frequent", "filters", "settings")
        )
        min_docs, num_shards = settings.first()
        return cls(counts, frequent, ShardedCuckooFilter(filters, num_shards), min_docs)

    def save(self, folder: str) -> None:
        """Write the index to a new folder so that it persists after the Spark application ends."""
        self.counts.write.parquet(f"{folder}/counts")
        self.frequent.write.parquet(f"{folder}/frequent")
        self.filters.table.write.parquet(f"{folder}/filters")
        settings = self.counts.sparkSession.range(1).select(
            F.lit(self.min_docs), F.lit(self.filters.shards)
        )
        settings.toDF("min_docs", "shards").write.parquet(f"{folder}/settings")

    def add(self, docs: DataFrame) -> FrequentLineIndex:
        return self._changed_by(_count_line_documents(docs, 1))

    def remove(self, docs: DataFrame) -> FrequentLineIndex:
        """Return the index without the previously added ``docs``. Raises ``ValueError`` if a count would go negative."""
        return self._changed_by(_count_line_documents(docs, -1))

    def compacted(self) -> FrequentLineIndex:
        """Return an equivalent index with one ``counts`` row per line, dropping lines whose count is zero."""
        totals = self.counts.groupBy(*KEY_COLUMNS).agg(
            F.sum("documents").alias("documents")
        )
        with working_tables(totals.sparkSession) as materialize:
            return replace(self, counts=materialize(totals.where("documents > 0")))

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from each text in ``docs``, preserving all columns. Null texts stay null."""
        return (
            self._stripped(docs)
            .select(F.col("row").withField("text", F.col("text")).alias("row"))
            .select("row.*")
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row."""
        return self._stripped(select_texts(docs)).selectExpr(
            "row.doc_id",
            "1L + octet_length(row.text) - octet_length(replace(row.text, '\\n')) AS n_lines",
            "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
            "text",
        )

    def _changed_by(self, delta: DataFrame) -> FrequentLineIndex:
        with working_tables(delta.sparkSession) as materialize:
            delta = materialize(delta)
            affected = (
                BlockedBloomFilter.of(delta, "low")
                .passed(self.counts, "low")
                .selectExpr("*", "0L AS change")
            )
            combined = affected.unionByName(
                delta.selectExpr("*", "documents AS change")
            )
            totals = combined.groupBy(*KEY_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in ("documents", "change"))
            )
            crosses_threshold = f"(documents >= {self.min_docs}) != (documents - change >= {self.min_docs})"
            transitions = pin(totals.where(f"{crosses_threshold} OR documents < 0"))
            if not transitions.where("documents < 0").isEmpty():
                raise ValueError("some of the documents to remove are not in the index")
            joined = self.frequent.selectExpr("*", "true AS was").join(
                transitions, KEY_COLUMNS, "full"
            )
            keys = materialize(
                joined.selectExpr(
                    *KEY_COLUMNS,
                    "was IS NOT NULL AS was",
                    "coalesce(change > 0, was) AS is",
                )
            )
        counts = self.counts.unionByName(delta)
        frequent = keys.where("is").select(*KEY_COLUMNS)
        return FrequentLineIndex(
            counts, frequent, self.filters.following(keys), self.min_docs
        )

    def _stripped(self, docs: DataFrame) -> DataFrame:
        """Return each input ``row`` as a struct, with its ``dropped`` line numbers and remaining ``text``."""
        with working_tables(docs.sparkSession) as materialize:
            candidates = pin(
                self.filters.passed(
                    select_keyed_texts(docs), _compute_line_keys, _LINE_KEYS_SCHEMA
                )
            )
            confirmed = lookup_join(candidates, self.frequent, KEY_COLUMNS, "left_semi")
            lines_per_text = confirmed.groupBy("doc_id", "text_key").agg(
                F.flatten(F.collect_set("lines"))
            )
            dropped = materialize(
                lines_per_text.toDF("found_id", "found_key", "dropped")
            )
        rows = docs.select(F.struct("*").alias("row"), text_key())
        kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
        text_expr = let(
            f"array_join({kept_lines_expr}, '\\n')", lines="split(row.text, '\\n')"
        )
        join_condition = F.expr(
            "bigint(row.doc_id) <=> found_id AND text_key = found_key"
        )
        joined = rows.join(disable_broadcast(dropped), join_condition, "left")
        return joined.selectExpr(
            "row", "dropped", f"if(dropped IS NULL, row.text, {text_expr}) AS text"
        )


def _count_line_documents(docs: DataFrame, weight: int) -> DataFrame:
    """Return one row per distinct line, with ``documents`` set to its document frequency times ``weight``."""
    line_keys = map_batches(
        select_keyed_texts(docs), _compute_line_keys, _LINE_KEYS_SCHEMA
    )
    return line_keys.groupBy(*KEY_COLUMNS).agg(
        (F.count("*") * weight).alias("documents")
    )


def _compute_line_keys(batch: pa.RecordBatch) -> dict:
    """Return one row per distinct non-blank line of each text, with its hash and the line numbers where it occurs."""
    rows, digests, line_numbers = [], [], []
    for row, text in enumerate(
        TextArray.of(batch["text"]).lower().to_arrow().to_pylist()
    ):
        positions: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.split(b"\n")):
            positions.setdefault(line.strip(), []).append(line_number)
        positions.pop(b"", None)
        rows += [row] * len(positions)
        digests += map(xxh3_128_digest, positions)
        line_numbers += positions.values()
    row_indices, (high, low) = (
        np.array(rows, np.int64),
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T,
    )
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "text_key": batch["text_key"].take(row_indices),
        "high": high,
        "low": low,
        "lines": pa.array(line_numbers, pa.list_(pa.int32())),
    }
