"""Exact co-occurrence counts for item pairs that frequently appear in the same baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.unions import union_all
from quayside.session import shuffle_partitions
from quayside.storage.scratch import pin

# Baskets with more items than this are considered large and are split into tiles of about this size.
TILE_ITEMS = 256


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``a`` < ``b`` that share at least ``min_baskets`` baskets, with the count in ``together``.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows and is scanned several times.

    Baskets of every size are counted, but the largest are never expanded into pairs. Each item's
    ``min_baskets - 1`` largest baskets are excluded from candidate generation. A frequent pair shares
    more baskets than that, so its smallest shared basket still generates it (prefix filtering; Chaudhuri,
    Ganti and Kaushik, 2006). The excluded baskets are then looked up only for the candidate pairs.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = pin(basket_sizes.where(F.col("size") > TILE_ITEMS))
    if large_baskets.isEmpty():
        pair_counts = _counted(
            _pairs_within_tiles(
                basket_items.groupBy("basket").agg(
                    F.collect_list("item").alias("items")
                )
            )
        )
    else:
        pair_counts = _count_pairs_with_large_baskets(
            basket_items, large_baskets, min_baskets - 1
        )
    return pair_counts.where(F.col("together") >= min_baskets)


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, max_excluded: int
) -> DataFrame:
    items_with_size = lookup_join(basket_items, large_baskets, "basket")
    large_basket_items = pin(items_with_size.where("size IS NOT NULL"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_basket_items.withColumn("rank", F.row_number().over(size_window))
    excluded = pin(ranked.where(F.col("rank") <= max_excluded).select("basket", "item"))

    tiles = (
        items_with_size.where("size IS NULL")
        .unionByName(large_basket_items.join(excluded, ["basket", "item"], "left_anti"))
        .withColumn("tiles", F.expr(f"int(coalesce(ceil(size / {TILE_ITEMS}), 1))"))
        .groupBy("basket", "tiles", F.expr("pmod(hash(item), tiles) AS tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    partial_counts = pin(
        _counted(_pairs_within_tiles(tiles).unionByName(_pairs_across_tiles(tiles)))
    )

    def join_excluded_baskets(join_col: str, other_col: str) -> DataFrame:
        candidates = lookup_join(
            partial_counts.select("a", "b"),
            excluded.withColumnRenamed("item", join_col),
            join_col,
            "inner",
        )
        return candidates.withColumn("item", F.col(other_col))

    candidates = union_all(
        [join_excluded_baskets("a", "b"), join_excluded_baskets("b", "a")]
    )
    shared_baskets = lookup_join(
        candidates, large_basket_items, ["item", "basket"], "left_semi"
    )
    remaining_counts = _counted(shared_baskets.select("a", "b", "basket").distinct())
    return (
        partial_counts.unionByName(remaining_counts)
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.selectExpr("explode(items) AS a", "items")
    return exploded.selectExpr("a", "explode(items) AS b").where("a < b")


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate the item pairs that span two tiles of a basket. Each pair of tiles has its own join key."""
    tile_pairs = tiles.where("tiles > 1").selectExpr(
        "basket", "tile", "explode(sequence(0, tiles - 1)) AS other", "items"
    )
    lower = tile_pairs.where("tile < other").selectExpr(
        "basket", "tile AS low", "other AS high", "items AS left_items"
    )
    upper = tile_pairs.where("other < tile").selectExpr(
        "basket", "other AS low", "tile AS high", "items AS right_items"
    )
    # These few rows explode into a large output, so their partitions must not be coalesced by input size.
    join_keys = ["basket", "low", "high"]
    repartitioned = lower.repartition(
        shuffle_partitions(tiles.sparkSession), *join_keys
    )
    return (
        repartitioned.join(upper, join_keys)
        .selectExpr("explode(left_items) AS one", "right_items")
        .selectExpr("one", "explode(right_items) AS two")
        .selectExpr("least(one, two) AS a", "greatest(one, two) AS b")
    )


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))
