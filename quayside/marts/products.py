"""Product marts: margins, best sellers, discounts, stock cover and market basket analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.core.products import with_category_and_supplier_names
from quayside.functions.amounts import MONEY_TOTAL_TYPE, sum_money, sum_units
from quayside.functions.times import truncate_to_month
from quayside.operators.cooccurrence import frequent_pairs
from quayside.operators.joins import as_of_join, lookup_join
from quayside.operators.skew import (
    repartition_by_keys,
    repartition_with_salt,
    preaggregate_hot_keys,
)
from quayside.operators.versions import get_latest_records
from quayside.storage.scratch import pin

SALES_WINDOW_DAYS = 90


def supplier_margin(
    items: DataFrame, products: DataFrame, suppliers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute product count, units, revenue and gross margin per supplier and category, including unsold products.

    A product's margin is linear in its cost, so items are aggregated per product before joining the cost.
    """
    sales = (
        get_latest_records(items, "item_id", ["product_id", "quantity", "total_price"])
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
            F.expr(
                "sum(quantity) FILTER (WHERE total_price IS NOT NULL) AS priced_units"
            ),
            F.expr(
                "sum(total_price) FILTER (WHERE quantity IS NOT NULL) AS counted_revenue"
            ),
        )
    )
    totals = (
        get_latest_records(
            products, "product_id", ["supplier_id", "category_id", "cost"]
        )
        .join(sales, "product_id", "left")
        .groupBy("supplier_id", "category_id")
        .agg(
            F.count("*").alias("products"),
            sum_units("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money(F.expr("counted_revenue - priced_units * cost")).alias("margin"),
        )
    )
    return with_category_and_supplier_names(totals, categories, suppliers).select(
        "supplier_id",
        "category_id",
        "supplier_name",
        "category_name",
        "products",
        "units",
        "revenue",
        "margin",
    )


def top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` products by revenue in each category and quarter.

    Hot products are salted by order, so the distinct order counts of the salt buckets sum exactly.
    Spark applies the rank limit within each task first, so a category is never sorted in full.
    """
    line_items = _get_items_with_order_date(
        items, orders, ["total_price"], "total_price IS NOT NULL"
    ).select(
        F.trunc("order_date", "quarter").alias("order_quarter"),
        "product_id",
        "order_id",
        "total_price",
    )
    line_items = preaggregate_hot_keys(
        line_items, ["product_id", "order_id"], ["total_price"], keys_like=items
    )
    partial_totals = (
        repartition_with_salt(line_items, ["product_id"], ["order_id"], keys_like=items)
        .groupBy("order_quarter", "product_id", "_salt")
        .agg(
            F.sum("total_price").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    sales = (
        repartition_by_keys(partial_totals, ["product_id"])
        .groupBy("order_quarter", "product_id")
        .agg(sum_money("revenue").alias("revenue"), sum_units("orders").alias("orders"))
    )
    latest_products = get_latest_records(
        products, "product_id", ["category_id", "product_name"]
    )
    rank_window = Window.partitionBy("order_quarter", "category_id").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        sales.join(latest_products.where("category_id IS NOT NULL"), "product_id")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top)
        .select(
            "order_quarter",
            "category_id",
            "sales_rank",
            "product_id",
            "product_name",
            "revenue",
            "orders",
        )
    )


def discounts(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute discount counts and amounts per month and category, using the list price as of the order date."""
    sales = _get_items_with_order_date(
        items,
        orders,
        ["quantity", "unit_price"],
        "quantity IS NOT NULL AND unit_price IS NOT NULL",
    )
    with_list_price = as_of_join(
        sales,
        products,
        "product_id",
        "order_date",
        ["price", "category_id"],
        keys_like=items,
    )
    return (
        with_list_price.where("price IS NOT NULL")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "category_id")
        .agg(
            F.count("*").alias("item_count"),
            F.expr("count_if(unit_price < price) AS discounted_items"),
            sum_money(F.expr("quantity * price")).alias("list_value"),
            sum_money(
                F.expr("if(unit_price < price, quantity * (price - unit_price), 0)")
            ).alias("discount_amount"),
        )
    )


def stock_cover(
    products: DataFrame, items: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute each product's stock value and days of cover at the recent sales rate."""
    age_days = F.datediff(F.lit(as_of), "order_date")
    sales = (
        _get_items_with_order_date(items, orders, ["quantity"], "quantity > 0")
        .where(age_days >= 1)
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sale"),
            F.sum(F.when(age_days <= SALES_WINDOW_DAYS, F.col("quantity"))).alias(
                "recent_units"
            ),
        )
    )
    return (
        get_latest_records(products, "product_id", ["stock_quantity", "cost"])
        .join(sales, "product_id", "left")
        .selectExpr(
            "product_id",
            "stock_quantity",
            f"CAST(stock_quantity * cost AS {MONEY_TOTAL_TYPE}) AS stock_value",
            "last_sale",
            "coalesce(recent_units, 0) AS units_90d",
            f"{SALES_WINDOW_DAYS} * double(stock_quantity) / recent_units AS days_of_cover",
        )
    )


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their ``lift``."""
    basket_items = pin(get_basket_items(items))
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("orders_both").cast("double")
        * basket_count
        / F.expr("double(orders_a) * orders_b")
    )
    return find_frequent_pairs(basket_items, min_orders).withColumn("lift", lift)


def get_basket_items(items: DataFrame) -> DataFrame:
    """Return the distinct order and product pairs as ``basket`` and ``item``.

    For large tables, a basket's rows are colocated in one partition, so later aggregations by basket shuffle less.
    """
    columns = ("order_id AS basket", "product_id AS item")
    line_items = (
        get_latest_records(items, "item_id", ["order_id", "product_id"])
        .selectExpr(*columns)
        .dropna()
    )
    return (
        repartition_with_salt(
            line_items,
            ["basket"],
            ["item"],
            keys_like=items.selectExpr(*columns).dropna(),
        )
        .distinct()
        .drop("_salt")
    )


def find_frequent_pairs(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Find frequent pairs in the output of ``get_basket_items``, with order counts for the pair and each product."""
    pairs = pin(
        frequent_pairs(basket_items, min_orders).toDF(
            "product_a", "product_b", "orders_both"
        )
    )
    order_counts = basket_items.groupBy("item").count()
    with_counts = lookup_join(
        pairs, order_counts.toDF("product_a", "orders_a"), "product_a"
    )
    with_counts = lookup_join(
        with_counts,
        order_counts.toDF("product_b", "orders_b"),
        "product_b",
        keys_like=pairs,
    )
    return with_counts.select(*pairs.columns, "orders_a", "orders_b")


def _get_items_with_order_date(
    items: DataFrame, orders: DataFrame, columns: list[str], condition: str
) -> DataFrame:
    """Return the latest items that have a ``product_id`` and match ``condition``, joined to their order date."""
    line_items = get_latest_records(
        items, "item_id", ["order_id", "product_id", *columns]
    )
    order_dates = get_latest_records(orders, "order_id", ["order_date"]).where(
        "order_date IS NOT NULL"
    )
    line_items = line_items.where("product_id IS NOT NULL").where(condition)
    return lookup_join(
        line_items, order_dates, "order_id", "inner", keys_like=items, narrow=True
    )
