"""Fact tables for orders and order items."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from quayside.functions.times import timestamp_literal
from quayside.operators.joins import as_of_join, lookup_join
from quayside.operators.versions import get_latest_records
from quayside.rules import ORDER_STATUSES
from quayside.schema import LOAD_ORDER

_STATUS_TIMESTAMP_COLUMNS = dict(
    zip(ORDER_STATUSES, ("processing_at", "shipped_at", "delivered_at"))
)


def orders_as_of(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's latest record staged at or before ``as_of``, with its version count at that time."""
    return get_latest_records(
        orders.where(F.col("stg_load_ts") <= timestamp_literal(as_of)),
        "order_id",
        versions=F.count("*"),
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each order's total as the sum of quantity times unit price over its items, plus shipping."""
    item_totals_df = (
        get_latest_records(items, "item_id", ["order_id", "quantity", "unit_price"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            sum_money(F.expr("quantity * unit_price")).alias("items_total"),
        )
    )
    total = F.expr("items_total + coalesce(shipping_cost, 0)").cast(MONEY_TOTAL_TYPE)
    return (
        get_latest_records(orders, "order_id", ["shipping_cost"])
        .join(item_totals_df, "order_id", "left")
        .fillna(0, ["item_count", "items_total"])
        .select(
            "order_id",
            "item_count",
            "items_total",
            "shipping_cost",
            total.alias("total_amount"),
        )
    )


def status_milestones(orders: DataFrame) -> DataFrame:
    """Return when each order was first seen in each status, and flag status regressions in ``went_back``.

    An order regressed if its last row in one status was loaded after its first row in a later status.
    This needs only a single aggregation, with no window over the order's rows.
    """
    load_order_sql = f"struct({', '.join(LOAD_ORDER)})"
    regression_sql = " OR ".join(
        f"max(if(status = '{earlier}', {load_order_sql}, NULL)) > min(if(status = '{later}', {load_order_sql}, NULL))"
        for earlier, later in combinations(ORDER_STATUSES, 2)
    )
    first_seen_exprs = (
        f"min(if(status = '{status}', stg_load_ts, NULL)) AS {name}"
        for status, name in _STATUS_TIMESTAMP_COLUMNS.items()
    )
    return (
        orders.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *map(F.expr, first_seen_exprs),
            F.expr(f"({regression_sql}) IS TRUE AS went_back"),
        )
    )


def order_line_fact(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the sales fact: one row per order item, with cost, margin and customer attributes as of the order date.

    The customer's region and segment are looked up once per order, before orders fan out into items.
    """
    order_headers_df = as_of_join(
        get_latest_records(
            orders, "order_id", ["order_date", "channel", "customer_id"]
        ),
        customers,
        "customer_id",
        "order_date",
        ["region_id", "customer_segment"],
        or_first=True,
        keys_like=orders,
    )
    latest_products_df = get_latest_records(
        products, "product_id", ["category_id", "supplier_id", "cost"]
    )
    lines_df = get_latest_records(
        items, "item_id", ["order_id", "product_id", "quantity", "total_price"]
    )
    lines_df = lookup_join(
        lines_df, latest_products_df, "product_id", keys_like=items, narrow=True
    )
    return lookup_join(
        lines_df, order_headers_df, "order_id", keys_like=items, narrow=True
    ).selectExpr(
        "item_id",
        "order_id",
        "order_date",
        "channel",
        "customer_id",
        "region_id",
        "customer_segment",
        "product_id",
        "category_id",
        "supplier_id",
        "quantity",
        "total_price AS revenue",
        f"CAST(quantity * cost AS {MONEY_TOTAL_TYPE}) AS line_cost",
        f"CAST(total_price - quantity * cost AS {MONEY_TOTAL_TYPE}) AS margin",
    )
