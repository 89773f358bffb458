"""Sample orders and order items. Every step after ``sample_orders`` also works on real orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import rules
from quayside.functions.draws import RowRandomGenerator
from quayside.operators.joins import lookup_join
from quayside.operators.sequences import assign_ids_presorted
from quayside.sample.pools import IdPool


def sample_orders(
    spark: SparkSession, count: int, customer_pool: IdPool, seed: int, as_of: date
) -> DataFrame:
    """Generate order headers with ids from 1 to ``count``, random customers and dates in the last two years."""
    rng = RowRandomGenerator(seed, "order_id")
    age_days = rng.whole("age", *rules.ORDER_AGE_DAYS_RANGE).cast("int")
    return customer_pool.drawn_for(
        spark.range(1, count + 1).toDF("order_id"), rng
    ).select(
        "order_id",
        "customer_id",
        F.date_sub(F.lit(as_of), age_days).alias("order_date"),
        rng.choice("channel", rules.CHANNELS).alias("channel"),
        rng.real("shipping_cost", *rules.SHIPPING_COST_RANGE)
        .cast("decimal(10,2)")
        .alias("shipping_cost"),
    )


def with_status_by_age(orders: DataFrame, seed: int, as_of: date) -> DataFrame:
    """Add ``age_days`` and a random ``status`` that is valid for an order of that age."""
    rng = RowRandomGenerator(seed, "order_id")
    age_days = F.datediff(F.lit(as_of), "order_date")
    status = (
        F.when(age_days >= rules.DELIVERED_BY_DAY, rules.DELIVERED)
        .when(
            age_days >= rules.SHIPPED_BY_DAY,
            rng.choice("status", (rules.SHIPPED, rules.DELIVERED)),
        )
        .when(age_days.isNotNull(), rng.choice("status", rules.ORDER_STATUSES))
    )
    return orders.withColumns({"age_days": age_days, "status": status})


def sample_items(order_ids: DataFrame, product_pool: IdPool, seed: int) -> DataFrame:
    """Generate items with distinct products and random quantities per order, numbered by ``order_id``."""
    item_count = F.least(
        RowRandomGenerator(seed, "order_id").whole(
            "items", *rules.ITEMS_PER_ORDER_RANGE
        ),
        F.lit(product_pool.size),
    )
    slots = _random_subset(seed, "order_id", item_count, product_pool.size)
    sorted_orders = (
        order_ids.select("order_id")
        .repartitionByRange("order_id")
        .sortWithinPartitions("order_id")
    )
    order_slots = sorted_orders.withColumn(
        "slot", F.explode(F.when(item_count > 0, slots))
    )
    items = product_pool.looked_up(
        assign_ids_presorted(order_slots, "item_id"), F.col("slot")
    )
    quantity = RowRandomGenerator(seed, "order_id", "product_id").whole(
        "quantity", *rules.UNITS_PER_ITEM_RANGE
    )
    return items.select("item_id", "order_id", "product_id", quantity.alias("quantity"))


def _random_subset(
    seed: int, key: str, sample_size: Column, population_size: int
) -> Column:
    """Sample ``sample_size`` integers from 1 to ``population_size`` uniformly without replacement.

    Floyd's algorithm needs one random draw per sampled value, regardless of the population size.
    """

    def append_sample(acc: Column, upper_bound: Column) -> Column:
        candidate = RowRandomGenerator(seed, key, upper_bound).whole(
            "subset", 1, upper_bound
        )
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), upper_bound).otherwise(candidate),
        )

    upper_bounds = F.sequence(population_size - sample_size + 1, F.lit(population_size))
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), append_sample)


def with_prices(
    items: DataFrame, products: DataFrame, seed: int, keys_like: DataFrame | None = None
) -> DataFrame:
    """Price ``items`` using the list prices in ``products``, applying random discounts to some.

    Adds ``list_price``, ``discount``, the line's ``exact_total``, ``unit_price`` and ``total_price``.
    The last two are rounded independently from their exact values, and are null on overflow.
    """
    rng = RowRandomGenerator(seed, "item_id")
    is_discounted = rng.real("discounted") < rules.DISCOUNT_PROBABILITY
    discount = (
        F.when(is_discounted, rng.real("discount", *rules.DISCOUNT_RANGE))
        .otherwise(0)
        .cast("decimal(7,6)")
    )
    list_prices = products.selectExpr("product_id", "price AS list_price")
    priced_items = lookup_join(items, list_prices, "product_id", keys_like=keys_like)
    return with_rounded_prices(priced_items.withColumn("discount", discount))


def with_rounded_prices(items: DataFrame) -> DataFrame:
    """Add the exact total and rounded prices derived from ``list_price``, ``discount`` and ``quantity``."""
    # The product of these two decimal types has precision 38. Beyond that, Spark would reduce the scale.
    exact_unit_price = "CAST(list_price * (1 - discount) AS decimal(18,8))"
    exact_total = f"CAST(quantity AS decimal(19,0)) * {exact_unit_price}"
    return items.selectExpr(
        "*",
        f"{exact_total} AS exact_total",
        f"try_cast({exact_unit_price} AS decimal(12,2)) AS unit_price",
        f"try_cast({exact_total} AS decimal(14,2)) AS total_price",
    )


def with_totals(orders: DataFrame, priced_items: DataFrame) -> DataFrame:
    """Add ``total_amount``: the exact line totals plus shipping, rounded once."""
    item_totals = priced_items.groupBy("order_id").agg(
        F.sum("exact_total").cast("decimal(30,8)").alias("_lines")
    )
    total = F.expr(
        "try_cast(coalesce(_lines, 0) + coalesce(shipping_cost, 0) AS decimal(14,2))"
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .withColumn("total_amount", total)
        .drop("_lines")
    )
