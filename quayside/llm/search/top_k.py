"""Exact maximum inner product search over a bit-sliced index.

The index is built without a shuffle, one block per batch. Each index block is joined with each query block
once and returns at most ``k`` rows per query, so the full cross product of vectors is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    flatten_list_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from quayside.llm.execution import Batches, map_partitions
from quayside.llm.search.bit_slices import BitSlicedBlock
from quayside.session import shuffle_partitions
from quayside.storage.scratch import pin

QUERIES_PER_BLOCK = 1024

_BLOCK_COLUMNS = ("ids", "lows", "slices")


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index over a table with ``vec_id`` and ``embedding``, with components quantized to ``floor(scale * x)``.

    A row is skipped, both as a candidate and as a query, if its id or vector is null or any component is
    null or non-finite. Shorter vectors are zero-padded. Other columns are ignored.
    """

    blocks: DataFrame
    scale: int

    @classmethod
    def of(cls, vectors: DataFrame, scale: int = 1024) -> BitSlicedIndex:
        def build_blocks(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                valid_idx, quantized = _quantize(batch["embedding"], scale)
                if len(valid_idx):
                    block = BitSlicedBlock.of(
                        batch["vec_id"].to_numpy()[valid_idx], quantized
                    )
                    yield {
                        name: [getattr(block, name).tobytes()]
                        for name in _BLOCK_COLUMNS
                    }

        return cls(
            pin(
                map_partitions(
                    _select_vectors(vectors),
                    build_blocks,
                    "ids binary, lows binary, slices binary",
                )
            ),
            scale,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BitSlicedIndex:
        return cls(
            spark.read.parquet(f"{folder}/blocks"),
            spark.read.parquet(f"{folder}/settings").first().scale,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new directory so it can be reused across Spark applications."""
        self.blocks.write.parquet(f"{folder}/blocks")
        self.blocks.sparkSession.range(1).select(
            F.lit(self.scale).alias("scale")
        ).write.parquet(f"{folder}/settings")

    def add(self, vectors: DataFrame) -> BitSlicedIndex:
        """Return a new index with ``vectors`` appended. Only the new vectors are sliced; this index is unchanged."""
        return replace(
            self, blocks=self.blocks.unionByName(self.of(vectors, self.scale).blocks)
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top matches per query.

        The score is the integer inner product, with ties broken by the smaller id. Rows with the query's own
        id are excluded. Queries are deduplicated, but a duplicate candidate can appear once for each time it
        was indexed. The job fails if the components are large enough that a score could overflow 64 bits.
        """
        scale = self.scale

        def search_blocks(batches: Batches) -> Iterator[dict]:
            for block_pair in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                block = BitSlicedBlock.from_bytes(
                    *(block_pair[name][0].as_py() for name in _BLOCK_COLUMNS)
                )
                ids, keys, embeddings = block_pair["queries"].flatten().flatten()
                valid_idx, quantized = _quantize(embeddings, scale)
                if len(valid_idx):
                    query_idx, vec_ids, scores = block.top_k(
                        ids.to_numpy()[valid_idx], quantized, k
                    )
                    query_columns = {
                        "query_id": ids.take(valid_idx[query_idx]),
                        "query_key": keys.take(valid_idx[query_idx]),
                    }
                    yield query_columns | {"vec_id": vec_ids, "score": scores}

        schema = "query_id bigint, query_key bigint, vec_id bigint, score bigint"
        candidates_df = map_partitions(self._meetings(queries), search_blocks, schema)
        rank = F.row_number().over(
            Window.partitionBy("query_id", "query_key").orderBy(
                F.desc("score"), "vec_id"
            )
        )
        return (
            candidates_df.withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    def _meetings(self, queries: DataFrame) -> DataFrame:
        """Cross join the index blocks with blocks of ``queries``, partitioned by query block and index stripe."""
        queries = pin(_select_vectors(queries).distinct())
        num_query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
        num_partitions = shuffle_partitions(queries.sparkSession)
        num_stripes = max(1, min(self.blocks.count(), num_partitions))
        query_blocks_df = (
            queries.groupBy(
                F.pmod(F.hash("vec_id", "embedding"), F.lit(num_query_blocks)).alias(
                    "query_block"
                )
            )
            .agg(
                F.expr(
                    "collect_list(struct(vec_id, xxhash64(embedding) AS key, embedding)) AS queries"
                )
            )
            .selectExpr("*", f"explode(sequence(0, {num_stripes - 1})) AS stripe")
        )
        index_blocks_df = self.blocks.selectExpr(
            "*",
            f"pmod(hash(ids), {num_stripes}) AS stripe",
            f"explode(sequence(0, {num_query_blocks - 1})) AS query_block",
        )
        # There are few rows but each is expensive, so fix the partition count to stop AQE from coalescing by size.
        join_keys = ["query_block", "stripe"]
        return index_blocks_df.repartition(num_partitions, *join_keys).join(
            query_blocks_df.repartition(num_partitions, *join_keys), join_keys
        )


def _select_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    ).dropna()


def _quantize(embeddings: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid vectors and a matrix of their quantized integer components."""
    components, offsets = flatten_list_array(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(embeddings), max(1, lengths.max())))
    matrix[offsets_to_parent_indices(offsets), concat_ranges(0, lengths)] = components
    valid_idx = np.flatnonzero(np.isfinite(matrix).all(axis=1))
    # Clipped values are far too large for any score, so the search reports them as an overflow.
    return valid_idx, np.floor(
        scale * matrix[valid_idx].clip(-(2.0**60) / scale, 2.0**60 / scale)
    ).astype(np.int64)
