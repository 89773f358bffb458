"""Cluster documents that are near duplicates, either directly or transitively.

1. Sketch every text. Texts with identical shingle sets are collapsed into one representative.
2. The minimum key in an LSH band bucket is its *pivot*. Buckets with the same pivot form a *neighborhood*, so
   a text is shuffled once or twice instead of once per band, and texts that share a band share a neighborhood.
3. Each task searches one *tile* of texts at a time and emits at most as many edges as it has texts. Most
   neighborhoods fit in one tile. An oversized one (a *crowd*) is randomly split into tiles in two rounds,
   and its most representative text is replicated to every tile of the first. At linear cost, this connects
   dense clusters and all variants of the same original.
4. Texts still outside a crowd's largest component are then compared against the whole crowd, tile by
   tile. As a result, no bucket is capped and no link is lost.

Texts are joined and partitioned by ``text_key``. Ids only label the edges, so they need not be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.dedup.similarity import JaccardSimilarity
from quayside.llm.documents import select_keyed_texts, disable_broadcast
from quayside.llm.execution import (
    CHUNK_BYTES,
    Batches,
    split_batches,
    map_chunks,
    map_partitions,
    rebatch_by_key,
    working_tables,
)
from quayside.llm.key_filter import BlockedBloomFilter
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.session import shuffle_partitions
from quayside.storage.scratch import pin

# Tile capacity, in number of texts and in bytes of text. A tile is full when it reaches either limit.
TILE_TEXTS = 128
TILE_BYTES = 2 << 20

# A text assigned to more tiles than this is replicated by multiple tasks, in runs of this length.
COPIES_PER_RUN = 4096


def near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum reachable id) and ``kept`` for each row.

    A document is kept if it has the minimum id in its component. Null texts and texts without words match
    nothing. Rows with the same id belong to the same component. A row with a null id has no component and
    is kept. Other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as materialize:
        sketches = pin(map_chunks(texts, similarity.sketched, similarity.SKETCHED))
        eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        agg_exprs = map(
            F.expr,
            ("min(doc_id) AS a", "max(doc_id) AS last", "min(text_key) AS text_key"),
        )
        shingle_sets = pin(eligible.groupBy("set_key", "bands").agg(*agg_exprs))
        duplicate_sets = pin(shingle_sets.where("a < last").select("set_key", "a"))
        exact_edges = lookup_join(
            eligible.selectExpr("set_key", "doc_id AS b"),
            duplicate_sets,
            "set_key",
            "inner",
        ).select("a", "b")

        members = pin(
            _build_neighborhoods(shingle_sets, texts.where("doc_id IS NOT NULL"))
        )
        crowds = pin(_crowds(members))
        groups = pin(
            connected_components(
                exact_edges.union(
                    _find_similarity_edges(
                        _assign_random_tiles(members, crowds), similarity
                    )
                )
            )
        )
        grouped = sketches.join(groups, F.col("doc_id") == F.col("node"), "left")
        grouped = grouped.selectExpr(
            "doc_id", "n_shingles", "coalesce(group_id, doc_id) AS component_id"
        )
        if not crowds.isEmpty():
            merged = connected_components(
                _find_similarity_edges(
                    _outsider_tiles(members, crowds, groups), similarity
                )
            )
            grouped = lookup_join(
                grouped,
                pin(merged.withColumnRenamed("node", "component_id")),
                "component_id",
            )
            grouped = grouped.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(group_id, component_id) AS component_id",
            )
        return materialize(grouped.selectExpr("*", "doc_id <=> component_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns. Repeated rows are deduplicated."""
    with working_tables(docs.sparkSession) as materialize:
        groups = near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL")
        affected_ids = materialize(
            groups.groupBy("doc_id", "kept")
            .count()
            .where("NOT kept OR count > 1")
            .drop("count")
        )
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    bloom_filter = BlockedBloomFilter.of(affected_ids, "doc_id")
    candidates = bloom_filter.passed(rows, "doc_id")
    repeated_ids = affected_ids.where("kept")
    unaffected_rows = bloom_filter.turned_away(rows, "doc_id").unionByName(
        candidates.join(disable_broadcast(affected_ids), "doc_id", "left_anti")
    )
    if repeated_ids.isEmpty():
        return unaffected_rows.select("row.*")
    repeated_rows = candidates.join(
        disable_broadcast(repeated_ids), "doc_id", "left_semi"
    )
    return unaffected_rows.select("row.*").union(
        repeated_rows.select("row.*").dropDuplicates(["doc_id", "text"])
    )


def _build_neighborhoods(shingle_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per neighborhood member: ``pivot``, the ``texts`` columns, ``collisions`` and tile ``load``."""
    banded = shingle_sets.select("text_key", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("text_key").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = pin(buckets.where("size > 1"))
    candidates = BlockedBloomFilter.of(shared_buckets, "bucket").passed(
        banded, "bucket"
    )
    by_member = lookup_join(candidates, shared_buckets, "bucket", "inner").groupBy(
        "pivot", "text_key"
    )
    members = pin(
        by_member.agg(
            F.sum(F.sum("size"))
            .over(Window.partitionBy("text_key"))
            .alias("collisions")
        )
    )
    candidate_texts = BlockedBloomFilter.of(members, "text_key").passed(
        texts, "text_key"
    )
    load = F.greatest(
        F.lit(1 / TILE_TEXTS), F.least(F.octet_length("text") / TILE_BYTES, F.lit(1.0))
    )
    return (
        candidate_texts.join(disable_broadcast(members), "text_key")
        .distinct()
        .withColumn("load", load)
    )


def _crowds(members: DataFrame) -> DataFrame:
    """Return the neighborhoods that need multiple ``tiles``, with the most-colliding member as ``centre``."""
    center = F.max_by("text_key", "collisions").alias("centre")
    return (
        members.groupBy("pivot")
        .agg(F.ceil(F.sum("load")).alias("tiles"), center)
        .where("tiles > 1")
    )


def _assign_random_tiles(members: DataFrame, crowds: DataFrame) -> DataFrame:
    """Hash-partition each crowd into tiles in two rounds, replicating its center to every first-round tile."""
    count_expr = (
        "CASE WHEN tiles IS NULL THEN 1 WHEN text_key = centre THEN tiles ELSE 2 END"
    )
    tile_index_expr = "if(text_key != centre, copy * tiles + pmod(xxhash64(text_key, copy), tiles), copy)"
    replicated = _replicate_members(lookup_join(members, crowds, "pivot"), count_expr)
    return replicated.selectExpr(
        f"xxhash64(pivot, {tile_index_expr}) AS tile", "doc_id AS label", "text"
    )


def _outsider_tiles(
    members: DataFrame, crowds: DataFrame, groups: DataFrame
) -> DataFrame:
    """Pair each tile outside a crowd's largest component with every tile in the crowd. Outer tiles are numbered first."""
    labeled = pin(
        lookup_join(members, crowds, "pivot", "left_semi")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select(*members.columns, F.coalesce("group_id", "doc_id").alias("label"))
    )
    components = labeled.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    tile_counts = components.groupBy("pivot").agg(
        F.max_by("label", F.struct("load", "label")).alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer_tiles"),
        F.ceil(F.max("load")).alias("inner_tiles"),
    )
    assigned = lookup_join(
        labeled, pin(tile_counts.where("outer_tiles > 0")), "pivot", "inner"
    ).selectExpr(
        "*",
        "if(label = largest, outer_tiles + pmod(text_key, inner_tiles), pmod(text_key, outer_tiles)) AS own",
    )
    replicated = _replicate_members(
        assigned, "if(label = largest, outer_tiles, outer_tiles + inner_tiles)"
    )
    return replicated.selectExpr(
        "xxhash64(pivot, least(own, copy), greatest(own, copy)) AS tile",
        "label",
        "text",
    )


def _replicate_members(members: DataFrame, count: str) -> DataFrame:
    """Replicate each member ``count`` times, with a zero-based ``copy`` index. Large fan-outs are split across tasks."""
    with_counts = members.selectExpr("*", f"{count} AS copies")
    fits_one_run = F.col("copies") <= COPIES_PER_RUN
    runs = (
        with_counts.where(~fits_one_run)
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_RUN})) AS first"
        )
        .repartition(shuffle_partitions(members.sparkSession), "text_key", "first")
        .union(with_counts.where(fits_one_run).selectExpr("*", "0L AS first"))
    )
    return runs.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {COPIES_PER_RUN}, copies) - 1)) AS copy",
    )


def _find_similarity_edges(
    tiled_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[dict]:
        return map(
            similarity.links,
            rebatch_by_key(split_batches(batches), "tile", CHUNK_BYTES),
        )

    # Sort within each tile as well, so that a retried task produces the same edges.
    sorted_tiles = tiled_texts.repartition("tile").sortWithinPartitions(
        "tile", "label", "text"
    )
    return map_partitions(sorted_tiles, search_partition, "a bigint, b bigint")
