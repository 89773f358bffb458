"""Product recommendations based on popularity and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_units
from quayside.marts.products import get_basket_items, find_frequent_pairs
from quayside.operators.joins import lookup_join, semi_join
from quayside.operators.sequences import SkewSafeWindow, assign_ids
from quayside.operators.skew import repartition_with_salt
from quayside.operators.unions import union_all
from quayside.operators.versions import get_latest_records
from quayside.storage.scratch import pin

# This many best sellers yield enough unpurchased candidates for most customers. Only the rest need lower ranks.
HEAD_PLACES = 64


def recommendations(
    orders: DataFrame,
    items: DataFrame,
    offers: int = 5,
    min_orders: int = 3,
    min_gain: float = 0.02,
) -> DataFrame:
    """Return each customer's top ``offers`` recommendations among products they have not purchased.

    A product's base ``score`` is its support (share of all baskets). Each association rule whose antecedent
    the customer has purchased adds its gain: the rule's confidence minus that support. A rule requires at
    least ``min_orders`` baskets and a gain of at least ``min_gain``. ``because_of`` is the antecedent
    of the strongest rule, or null if the recommendation is based on popularity alone.
    """
    basket_items = pin(get_basket_items(items))
    basket_count = max(basket_items.agg(F.count_distinct("basket")).first()[0], 1)
    order_counts = basket_items.groupBy("item").agg(F.count("*").alias("orders_offer"))
    best_sellers = assign_ids(
        order_counts.withColumn("rarity", -F.col("orders_offer")),
        "place",
        ["rarity", "item"],
    )

    # Compute these ratios after shuffling the candidates, because the raw counts compress far better.
    support = F.col("orders_offer") / basket_count
    gain = F.col("orders_both") / F.col("orders_had") - support

    basket_customers = (
        get_latest_records(orders, "order_id", ["customer_id"])
        .dropna()
        .withColumnRenamed("order_id", "basket")
    )
    purchases = pin(
        lookup_join(basket_items, basket_customers, "basket", "inner", narrow=True)
        .select("customer_id", "item")
        .distinct()
    )
    rules = pin(
        _build_association_rules(find_frequent_pairs(basket_items, min_orders)).where(
            gain >= min_gain
        )
    )

    # A product has no more customers than baskets, which bounds the number of matches for each of its rules.
    max_matches = rules.agg(sum_units("orders_had")).first()[0]
    rule_candidates = lookup_join(
        purchases.withColumnRenamed("item", "because_of"),
        rules,
        "because_of",
        "inner",
        matches=max_matches,
    )
    candidate_ranks = _get_candidate_ranks(purchases, best_sellers, offers)
    popular_candidates = lookup_join(
        candidate_ranks, best_sellers.drop("rarity"), "place", "inner"
    )
    candidates = union_all(
        [
            rule_candidates,
            popular_candidates.drop("place"),
            purchases.withColumn("owned", F.lit(True)),
        ],
        pad=True,
    )
    max_candidates = max_matches + 2 * purchases.count() + offers * basket_count
    scored = (
        repartition_with_salt(
            candidates,
            ["customer_id"],
            ["item"],
            keys_like=purchases,
            count=max_candidates,
        )
        .withColumns({"share": support, "gain": gain})
        .groupBy("customer_id", "_salt", F.col("item").alias("product_id"))
        .agg(
            F.expr("round(max(share) + coalesce(sum(gain), 0), 12) AS score"),
            F.max_by("because_of", F.struct("gain", "because_of")).alias("because_of"),
            F.count("owned").alias("owned"),
        )
        .where("owned = 0")
    )
    top_offers = _select_top_offers(
        _select_top_offers(scored, offers, "customer_id", "_salt"),
        offers,
        "customer_id",
    )
    return top_offers.select(
        "customer_id", "offer_rank", "product_id", "score", "because_of"
    )


def _select_top_offers(scored: DataFrame, offers: int, *keys: str) -> DataFrame:
    """Keep the top ``offers`` rows by score for each group of ``keys``, adding ``offer_rank``."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("score"), "product_id")
    return scored.withColumn("offer_rank", F.row_number().over(rank_window)).where(
        F.col("offer_rank") <= offers
    )


def _build_association_rules(pairs: DataFrame) -> DataFrame:
    """Expand each pair into a ``because_of`` -> ``item`` rule per direction, with individual and joint order counts."""
    rule_structs = ", ".join(
        f"struct(product_{antecedent} AS because_of, orders_{antecedent} AS orders_had, "
        f"product_{consequent} AS item, orders_{consequent} AS orders_offer, orders_both)"
        for antecedent, consequent in ("ab", "ba")
    )
    return pairs.selectExpr(f"inline(array({rule_structs}))")


def _get_candidate_ranks(
    purchases: DataFrame, best_sellers: DataFrame, offers: int
) -> DataFrame:
    """Return enough best-seller ranks per customer to leave ``offers`` products after excluding their purchases.

    One extra rank is added for each purchased product in the top ``HEAD_PLACES``. If the total exceeds
    ``HEAD_PLACES``, one extra rank is added for every purchased product instead.
    """
    ranked_purchases = purchases.join(
        F.broadcast(best_sellers.where(F.col("place") <= HEAD_PLACES)), "item", "left"
    )
    depths = pin(
        ranked_purchases.groupBy("customer_id").agg(
            (F.count("place") + offers).alias("depth")
        )
    )
    fits_in_head = F.col("depth") <= HEAD_PLACES
    head_ranks = depths.where(fits_in_head).selectExpr(
        "customer_id", "explode(sequence(1, depth)) AS place"
    )

    overflow_purchases = pin(
        semi_join(purchases, depths.where(~fits_in_head).select("customer_id"))
    )
    numbered = SkewSafeWindow.of(
        overflow_purchases, ["customer_id"], ["item"]
    ).with_running_total("nth", F.lit(1))
    ranks_sql = f"sequence(if(nth = 1, 1, nth + {offers}), nth + {offers})"
    return head_ranks.union(
        numbered.rows.selectExpr("customer_id", f"explode({ranks_sql}) AS place")
    )
