"""Tests for incrementally updated tables.

All input files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from quayside.core.customers import CustomerDimension
from quayside.core.order_merge import OrderFact
from quayside.marts import daily_sales
from quayside.marts.daily_sales import DailySales
from quayside.schema import CUSTOMERS, ORDERS, REGIONS
from quayside.storage.warehouse import CORE, MARTS
from tests.builders import (
    EARLIER,
    LATER,
    NOON,
    physical_plan,
    rows_of,
    staged,
    stopped_after,
)


def test_customer_surrogate_keys_are_stable_across_updates(spark, warehouse):
    def make_customers(city_by_id, load_ts):
        rows = [
            {"customer_id": customer_id, "city": city, "region_id": 1}
            for customer_id, city in city_by_id.items()
        ]
        return staged(spark, CUSTOMERS, rows, load_ts)

    def make_regions(name):
        return staged(spark, REGIONS, [{"region_id": 1, "region_name": name}])

    dimension = CustomerDimension(warehouse)
    dimension.refresh(
        make_customers({20: "a", 30: "b", 40: "c", None: "d"}, NOON),
        make_regions("old"),
    )
    dimension.upsert(make_customers({30: "out of turn"}, EARLIER), make_regions("old"))
    for _ in range(2):
        dimension.refresh(
            make_customers({10: "new", 20: None}, LATER), make_regions("renamed")
        )

    assert rows_of(
        dimension.read(),
        "customer_key",
        "customer_id",
        "city",
        "first_load",
        "last_load",
    ) == [
        (1, 20, None, NOON, LATER),
        (2, 30, "b", EARLIER, NOON),
        (3, 40, "c", NOON, NOON),
        (4, 10, "new", LATER, LATER),
    ]
    assert rows_of(dimension.read(), "region_name") == [("renamed",)] * 4
    assert len(warehouse.table(CORE, "dim_customer_changes").batches("upsert")) == 2

    dimension.roll_back(
        make_customers({20: "a", 30: "b", 40: "c"}, NOON), make_regions("renamed"), NOON
    )
    assert rows_of(dimension.read(), "customer_key", "city") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "new"),
    ]


def test_upsert_skips_rename_scan_when_region_names_are_unchanged(
    spark, warehouse, monkeypatch
):
    dimension = CustomerDimension(warehouse)
    regions_df = staged(spark, REGIONS, [{"region_id": 1, "region_name": "Sul"}])
    for customer_id in (1, 2):
        dimension.upsert(
            staged(spark, CUSTOMERS, [{"customer_id": customer_id, "region_id": 1}]),
            regions_df,
        )
        monkeypatch.setattr("quayside.core.customers._in_renamed_regions", None)
    assert rows_of(dimension.read(), "customer_id", "region_name") == [
        (1, "Sul"),
        (2, "Sul"),
    ]


def test_merge_applies_only_newer_records_from_valid_folders(
    spark, warehouse, sender, landing
):
    fact = OrderFact(warehouse)
    fact.rebuild(
        staged(
            spark,
            ORDERS,
            [{"order_id": order_id, "customer_id": 9} for order_id in (1, 2, 3, 4)],
        )
    )
    sender.send(
        "newer/orders.csv",
        "1,7",
        "1,",
        "2,9",
        ",7",
        modified=NOON + timedelta(microseconds=1),
    )
    sender.send("as_old/orders.csv", "3,7", "5,7", modified=NOON)
    sender.send("bad/orders.csv", "4,7", "x", modified=LATER)

    for _ in range(2):
        fact.merge(landing)
        assert rows_of(fact.read(), "order_id", "customer_id", "merge_action") == [
            (1, None, "updated"),
            *((order_id, 9, "unchanged") for order_id in (2, 3, 4)),
            (5, 7, "inserted"),
        ]


def make_staged_orders(spark, day_by_order_id, load_ts):
    rows = [
        {
            "order_id": order_id,
            "order_date": day and date(2025, 1, day),
            "total_amount": Decimal(order_id),
        }
        for order_id, day in day_by_order_id.items()
    ]
    return staged(spark, ORDERS, rows, load_ts)


def get_totals_by_day(mart):
    return {
        order_date.day: total
        for order_date, total in rows_of(mart.read(), "order_date", "total_amount")
    }


@pytest.fixture
def first_orders(spark):
    return make_staged_orders(spark, {1: 1, 2: 2, 4: 2, 8: 3, 16: 4}, NOON)


@pytest.fixture
def all_orders(spark, first_orders):
    """Add a later load in which order 1 moves to the next day, order 8 has a null date and order 32 is new."""
    return first_orders.union(make_staged_orders(spark, {1: 2, 8: None, 32: 5}, LATER))


def test_refresh_rewrites_only_changed_days(warehouse, first_orders, all_orders):
    mart = DailySales(warehouse)
    for orders_df in (first_orders, all_orders, all_orders):
        mart.refresh(orders_df)
    assert get_totals_by_day(mart) == {2: 7, 4: 16, 5: 32}
    rewritten_df = (
        warehouse.table(MARTS, "daily_sales_changes").read().where("_upsert > 0")
    )
    assert [
        order_date.day for (order_date,) in rows_of(rewritten_df, "order_date")
    ] == [1, 2, 3, 5]

    mart.refresh(first_orders, version=2)
    assert get_totals_by_day(mart) == {1: 1, 2: 6, 3: 8, 4: 16}


def test_refresh_prunes_unchanged_month_partitions(
    spark, warehouse, first_orders, monkeypatch
):
    mart = DailySales(warehouse)
    original_daily_totals = daily_sales.daily_totals
    plans = []
    mart.refresh(first_orders)
    monkeypatch.setattr(
        daily_sales,
        "daily_totals",
        lambda df: plans.append(physical_plan(df)) or original_daily_totals(df),
    )
    may_orders = staged(
        spark,
        ORDERS,
        [{"order_id": 9, "order_date": date(2025, 5, 20), "total_amount": 9}],
        LATER,
    )
    mart.refresh(first_orders.union(may_orders))
    assert (
        "PartitionFilters: [isnotnull(partition_value" in plans[0]
        and "= 2025-05-01" in plans[0]
    )
    assert get_totals_by_day(mart) == {1: 1, 2: 6, 3: 8, 4: 16, 20: 9}


@pytest.mark.parametrize("renames", [1, 2, 4])
def test_refresh_recovers_from_interrupted_run(
    spark, warehouse, first_orders, all_orders, renames
):
    DailySales(warehouse).refresh(first_orders)
    with stopped_after(renames):
        DailySales(warehouse).refresh(all_orders)
    updated_orders = make_staged_orders(spark, {32: 6}, LATER + timedelta(hours=1))
    DailySales(warehouse).refresh(all_orders.union(updated_orders))
    assert get_totals_by_day(DailySales(warehouse)) == {2: 7, 4: 16, 6: 32}
