"""Tests that sample data follows the business rules and is deterministic for a given seed and inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product
from math import sqrt

import pytest
from pyspark.sql import functions as F

from quayside import rules
from quayside.operators.versions import distinct_ids
from quayside.plans import sample as plans
from quayside.quality.integrity import (
    order_total_problems,
    find_orphan_references,
    find_rule_violations,
)
from quayside.sample.customers import sample_customers
from quayside.sample.dataset import SampleSize, build_sample, generate_and_load
from quayside.sample.orders import (
    with_rounded_prices,
    sample_items,
    sample_orders,
    with_status_by_age,
    with_totals,
)
from quayside.sample.pools import IdPool
from quayside.sample.starter import StarterLookups
from quayside.schema import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS, SUPPLIERS, whole
from quayside.session import overriding
from tests.builders import as_on_large_data, make_df, rows_of

TODAY = date(2026, 1, 1)
CENT = Decimal("0.01")


def assert_uniform(values, options):
    """Assert that ``values`` covers exactly ``options``, with each count within five standard errors of uniform."""
    counts, options = Counter(values), list(options)
    assert set(counts) == set(options)
    expected = counts.total() / len(options)
    assert all(
        abs(observed - expected) <= 5 * sqrt(expected) for observed in counts.values()
    )


def make_id_pool(spark, key, ids):
    return IdPool.of(
        make_df(spark, [whole(key)], [(id_value,) for id_value in ids]), key
    )


def test_customers_are_adults_with_independent_attributes(spark):
    customers = sample_customers(
        spark, 200_000, make_id_pool(spark, "region_id", [7, 7, 7, None, 9]), 1, TODAY
    )
    bounds = customers.select(
        *(
            agg(name)
            for name in ("birth_date", "registration_date")
            for agg in (F.min, F.max)
        )
    )
    assert rows_of(bounds) == [
        (date(1955, 1, 2), date(2008, 1, 1), date(2023, 1, 1), date(2025, 12, 1))
    ]
    assert (
        customers.dropna()
        .where(r"email RLIKE '^[^@]+@example\\.(com|net|org)$'")
        .count()
        == 200_000
    )

    sampled_rows = rows_of(
        customers.limit(20_000), "gender", "region_id", "customer_segment"
    )
    assert_uniform(sampled_rows, product(rules.GENDERS, (7, 9), rules.SEGMENTS))


def test_orders_cover_two_years_and_all_customers(spark):
    orders = sample_orders(
        spark, 30_000, make_id_pool(spark, "customer_id", [5, 5, -3, 2**40]), 1, TODAY
    ).collect()
    assert sorted(order.order_id for order in orders) == list(range(1, 30_001))
    assert_uniform([(TODAY - order.order_date).days for order in orders], range(1, 731))
    assert_uniform(
        [(order.customer_id, order.channel) for order in orders],
        product((5, -3, 2**40), rules.CHANNELS),
    )
    assert_uniform([min(order.shipping_cost // 5, 9) for order in orders], range(10))


def test_empty_pools_give_null_ids_and_no_items(spark):
    orders = sample_orders(
        spark, 2, make_id_pool(spark, "customer_id", [None]), 1, TODAY
    )
    assert rows_of(orders, "customer_id") == [(None,), (None,)]
    assert sample_items(orders, make_id_pool(spark, "product_id", []), 1).isEmpty()


def group_into_baskets(items):
    baskets = defaultdict(tuple)
    for order_id, product_id in rows_of(items, "order_id", "product_id"):
        baskets[order_id] += (product_id,)
    return list(baskets.values())


def test_product_combinations_are_uniformly_distributed(spark):
    product_ids = [10, 20, 30, 40, 50, 60]
    items = sample_items(
        spark.range(12_000).toDF("order_id"),
        make_id_pool(spark, "product_id", product_ids),
        1,
    )
    baskets = group_into_baskets(items)
    assert_uniform(map(len, baskets), range(1, 6))
    for size in range(1, 6):
        assert_uniform(
            [basket for basket in baskets if len(basket) == size],
            combinations(product_ids, size),
        )

    _, item_ids, quantities = zip(*rows_of(items, "order_id", "item_id", "quantity"))
    assert list(item_ids) == list(range(1, len(item_ids) + 1))
    assert_uniform(quantities, (1, 2, 3))


def test_basket_size_is_capped_by_product_count(spark):
    items = sample_items(spark.range(100).toDF("order_id"), IdPool("product_id", 2), 1)
    assert set(group_into_baskets(items)) == {(1,), (2,), (1, 2)}


@pytest.mark.parametrize(
    ("age", "first_status"), [(-3, 0), (6, 0), (7, 1), (29, 1), (30, 2)]
)
def test_order_status_advances_with_age(spark, age, first_status):
    orders = (
        spark.range(900)
        .toDF("order_id")
        .withColumn("order_date", F.lit(TODAY - timedelta(age)))
    )
    sampled_rows = rows_of(with_status_by_age(orders, 1, TODAY), "age_days", "status")
    assert_uniform(sampled_rows, product([age], rules.ORDER_STATUSES[first_status:]))


def test_totals_are_computed_before_rounding(spark):
    line_items = spark.sql("""
        SELECT order_id, quantity, CAST(10.05 AS decimal(12,2)) AS list_price, CAST(0.1 AS decimal(7,6)) AS discount
        FROM VALUES (1, 3L), (1, 3L), (2, -3L), (3, NULL), (4, 9223372036854775807L) AS lines (order_id, quantity)
    """)
    priced_items = with_rounded_prices(line_items)
    assert {unit_price for (unit_price,) in rows_of(priced_items, "unit_price")} == {
        Decimal("9.05")
    }
    assert [
        str(total) for _, total in rows_of(priced_items, "order_id", "total_price")
    ] == ("27.14 27.14 -27.14 None None".split())
    order = spark.sql("SELECT 1 AS order_id, 5.00 AS shipping_cost")
    assert rows_of(with_totals(order, priced_items), "total_amount") == [
        (Decimal("59.27"),)
    ]


def test_staged_item_prices_match_decimal_arithmetic(spark, snapshot):
    items = plans.price_order_items(spark, snapshot.folder).collect()
    assert len(items) == distinct_ids(snapshot.staged(ORDER_ITEMS), "item_id").count()
    discounts = [item.discount for item in items if item.discount]
    assert len(discounts) / len(items) == pytest.approx(
        0.2, abs=5 * sqrt(0.16 / len(items))
    )
    assert_uniform([min(int(discount * 20), 4) for discount in discounts], range(1, 5))
    for item in items:
        if None in (item.list_price, item.quantity):
            assert item.total_price is None
        else:
            unrounded_price = item.list_price * (1 - item.discount)
            assert item.unit_price == unrounded_price.quantize(CENT, ROUND_HALF_UP)
            assert item.total_price == (unrounded_price * item.quantity).quantize(
                CENT, ROUND_HALF_UP
            )


def test_products_are_numbered_by_category_and_name_and_priced_within_band(
    spark, snapshot
):
    products = sorted(plans.generate_products(spark, snapshot.folder).collect())
    matched_df = snapshot.staged(PRODUCTS).join(
        snapshot.staged(CATEGORIES), "category_id", "left_semi"
    )
    names = rows_of(
        matched_df.select("category_id", "product_name").dropna().distinct()
    )
    assert [
        (row.product_id, (row.category_id, row.product_name)) for row in products
    ] == list(enumerate(names, 1))

    bands = {
        1: (800, 5000),
        2: (800, 5000),
        3: (300, 2000),
        5: (300, 2000),
        6: (150, 1500),
        7: (150, 1500),
    }
    price_bounds = [
        (row.price, *bands.get(row.category_id, (20, 200))) for row in products
    ]
    assert_uniform(
        [
            float(4 * (price - low) / (high - low + CENT)) // 1
            for price, low, high in price_bounds
        ],
        range(4),
    )
    suppliers = rows_of(distinct_ids(snapshot.staged(SUPPLIERS), "supplier_id"))
    assert_uniform([(row.supplier_id,) for row in products], suppliers)
    assert all(
        abs(row.cost - rules.COST_RATIO * row.price) <= Decimal("0.008")
        for row in products
    )
    assert all(
        date(2024, 1, 1) <= row.created_date <= date(2025, 1, 1) for row in products
    )


def test_sample_depends_on_seed_but_not_on_spark_config(spark):
    def collect_sample(seed):
        tables = build_sample(StarterLookups(spark), SampleSize(50, 200), seed, TODAY)
        return list(map(rows_of, tables.values()))

    baseline = collect_sample(1)
    assert collect_sample(2) != baseline
    with as_on_large_data(spark), overriding(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        assert collect_sample(1) == baseline


def test_loaded_sample_passes_quality_checks(spark, warehouse, landing):
    report = generate_and_load(
        StarterLookups(spark), warehouse, landing, SampleSize(), 42, TODAY
    )
    row_counts = {table: row_count for table, (row_count, _) in report.items()}
    assert row_counts.pop("stg_order_items") == pytest.approx(9000, rel=0.05)
    assert sorted(row_counts.values()) == [5, 5, 7, 35, 1000, 3000]
    assert find_orphan_references(warehouse).isEmpty()
    assert find_rule_violations(warehouse).isEmpty()
    assert order_total_problems(
        warehouse.staged(ORDERS), warehouse.staged(ORDER_ITEMS)
    ).isEmpty()


def test_sample_matches_snapshot_size_and_totals_reconcile(spark, snapshot):
    orders = sorted(
        plans.sample_dataset_load(spark, snapshot.folder).dropna().collect()
    )
    assert [order.order_id for order in orders] == list(
        range(1, snapshot.staged(ORDERS).count() + 1)
    )
    assert_uniform([order.item_count for order in orders], range(1, 6))
    for order in orders:
        assert (
            abs(order.total_amount - order.items_total - order.shipping_cost)
            <= CENT * (order.item_count + 1) / 2
        )
