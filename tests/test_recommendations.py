"""Test recommendations against a brute-force implementation and check that shuffle cost stays low."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from quayside.models import recommendations as model
from quayside.operators import skew
from quayside.schema import ORDER_ITEMS, ORDERS
from tests.builders import physical_plan, rows_of, staged


def brute_force_recommendations(purchases: list[tuple[int, set[int]]]) -> list[tuple]:
    """Score every product a buyer has not purchased and return the top five per buyer."""
    item_counts = Counter(item for _, basket in purchases for item in basket)
    pair_counts = Counter(
        pair for _, basket in purchases for pair in permutations(basket, 2)
    )
    support = {item: count / len(purchases) for item, count in item_counts.items()}
    gains = {
        (lhs, rhs): count / item_counts[lhs] - support[rhs]
        for (lhs, rhs), count in pair_counts.items()
        if count >= 3
    }
    items_by_buyer, offers = defaultdict(set), []
    for buyer, basket in purchases:
        items_by_buyer[buyer] |= basket
    for buyer, owned_items in sorted(items_by_buyer.items()):
        candidates = []
        for item in item_counts.keys() - owned_items:
            rules = [
                (gains[lhs, item], lhs)
                for lhs in owned_items
                if gains.get((lhs, item), 0) >= 0.02
            ]
            score = round(support[item] + sum(gain for gain, _ in rules), 12)
            candidates.append((-score, item, max(rules, default=(0, None))[1]))
        for rank, (score, item, antecedent) in enumerate(
            sorted(candidates)[:5], start=1
        ):
            offers.append(
                (buyer, rank, item, pytest.approx(-score, abs=1e-11), antecedent)
            )
    return offers


def test_recommendations_match_brute_force_without_sort_before_shuffle(
    spark, large_data, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    monkeypatch.setattr(model, "HEAD_PLACES", 8)
    rng = Random(5)
    weights = [1 / rank for rank in range(1, 41)]
    buyers = [0] * 15 + [*range(60)]
    purchases = [
        (rng.choice(buyers), {*rng.choices(range(40), weights, k=4)})
        for _ in range(150)
    ]
    orders = [
        {"order_id": key, "customer_id": buyer}
        for key, (buyer, _) in enumerate(purchases)
    ]
    lines = [
        {"order_id": key, "product_id": item}
        for key, (_, basket) in enumerate(purchases)
        for item in basket
    ]
    items = [{"item_id": item_id, **line} for item_id, line in enumerate(lines * 2)]

    offers_df = model.recommendations(
        staged(spark, ORDERS, orders), staged(spark, ORDER_ITEMS, items)
    )
    plan_before_first_shuffle = (
        physical_plan(offers_df).partition("Union")[0].rpartition("Exchange")[2]
    )
    assert "Sort" not in plan_before_first_shuffle
    assert rows_of(offers_df) == brute_force_recommendations(purchases)


def test_owning_rare_products_adds_no_best_seller_candidates(spark):
    best_sellers_df = spark.range(1, 1001).selectExpr("id AS place", "id AS item")
    owned_df = (
        spark.range(1, 1001)
        .where("id = 2 OR id > 500")
        .selectExpr("7L AS customer_id", "id AS item")
    )
    assert rows_of(model._get_candidate_ranks(owned_df, best_sellers_df, 5)) == [
        (7, rank) for rank in range(1, 7)
    ]
