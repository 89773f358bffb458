"""Sales by month, region, channel and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_money, sum_units
from quayside.functions.times import truncate_to_month
from quayside.operators.joins import lookup_join
from quayside.operators.skew import repartition_by_keys, preaggregate_hot_keys
from quayside.operators.versions import get_latest_records


def sales_rollup(
    orders: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up order counts, buyer counts and amounts by month, region and channel.

    ``grouping_level`` is the number of columns rolled up, from the right: 3 is the grand total. Orders are
    pre-aggregated per customer, so even a high-volume customer adds only one row per month and channel to the join.
    """
    customer_totals = (
        get_latest_records(
            orders,
            "order_id",
            ["customer_id", "order_date", "channel", "total_amount", "shipping_cost"],
        )
        .groupBy(
            "customer_id",
            truncate_to_month("order_date").alias("order_month"),
            "channel",
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("shipping_cost").alias("shipping_cost"),
        )
    )
    customer_regions = get_latest_records(customers, "customer_id", ["region_id"])
    totals = (
        lookup_join(customer_totals, customer_regions, "customer_id", keys_like=orders)
        .rollup("order_month", "region_id", "channel")
        .agg(
            F.bit_count(F.grouping_id()).alias("grouping_level"),
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_money("total_amount").alias("total_amount"),
            sum_money("shipping_cost").alias("shipping_cost"),
        )
    )
    with_region_name = lookup_join(
        totals,
        get_latest_records(regions, "region_id", ["region_name"]),
        "region_id",
        keys_like=customers,
    )
    return with_region_name.select(
        "grouping_level",
        "order_month",
        "region_id",
        "channel",
        "region_name",
        "orders",
        "buyers",
        "total_amount",
        "shipping_cost",
    )


def category_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate monthly sales per category from inputs deduplicated by id. Null months and categories are kept."""
    line_items = items.select(
        "item_id", "order_id", "product_id", "quantity", "total_price"
    )
    line_items = lookup_join(
        line_items,
        products.select("product_id", "category_id"),
        "product_id",
        narrow=True,
    )
    order_months = orders.select(
        "order_id", truncate_to_month("order_date").alias("order_month")
    )
    line_items = lookup_join(
        line_items, order_months, "order_id", keys_like=items, narrow=True
    ).selectExpr(
        "order_month",
        "category_id",
        "order_id",
        "1L AS item_count",
        "quantity",
        "total_price",
    )
    line_items = preaggregate_hot_keys(
        line_items,
        ["order_id"],
        ["item_count", "quantity", "total_price"],
        keys_like=items,
    )
    return (
        repartition_by_keys(line_items, ["order_id"])
        .groupBy("order_month", "category_id")
        .agg(
            sum_units("item_count").alias("item_count"),
            F.count_distinct("order_id").alias("orders"),
            sum_units("quantity").alias("units"),
            sum_money("total_price").alias("revenue"),
        )
    )
