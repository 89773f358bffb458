"""Plans that generate sample data using a snapshot's ids, names and row counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_money
from quayside.operators.versions import get_latest_records, distinct_ids
from quayside.plans.sandbox import TODAY, Sandbox, held_clock
from quayside.sample.customers import sample_customers
from quayside.sample.dataset import SampleSize, generate_and_load
from quayside.sample.orders import (
    sample_items,
    sample_orders,
    with_prices,
    with_status_by_age,
)
from quayside.sample.pools import IdPool
from quayside.sample.products import sample_products
from quayside.schema import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REGIONS,
    SUPPLIERS,
)
from quayside.sources.snapshot import Snapshot

SEED = 42


def generate_products(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED, as_of: date = TODAY
) -> DataFrame:
    """Generate a product catalogue with prices from the snapshot's product names."""
    read_staged = Snapshot(spark, snapshot_dir).staged
    supplier_pool = IdPool.of(read_staged(SUPPLIERS), SUPPLIERS.key)
    return sample_products(
        read_staged(PRODUCTS), read_staged(CATEGORIES), supplier_pool, seed, as_of
    )


def generate_customers(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED, as_of: date = TODAY
) -> DataFrame:
    """Generate one synthetic customer per customer row in the snapshot, distributed across its regions."""
    read_staged = Snapshot(spark, snapshot_dir).staged
    region_pool = IdPool.of(read_staged(REGIONS), REGIONS.key)
    return sample_customers(
        spark, read_staged(CUSTOMERS).count(), region_pool, seed, as_of
    )


def generate_orders(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED, as_of: date = TODAY
) -> DataFrame:
    """Generate one order header per order row in the snapshot, assigned to its customers."""
    read_staged = Snapshot(spark, snapshot_dir).staged
    customer_pool = IdPool.of(read_staged(CUSTOMERS), CUSTOMERS.key)
    return sample_orders(spark, read_staged(ORDERS).count(), customer_pool, seed, as_of)


def sample_order_items(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate one to five items for each order in the snapshot, sampled from its products."""
    read_staged = Snapshot(spark, snapshot_dir).staged
    return sample_items(
        distinct_ids(read_staged(ORDERS), ORDERS.key),
        IdPool.of(read_staged(PRODUCTS), PRODUCTS.key),
        seed,
    )


def order_status_by_age(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED, as_of: date = TODAY
) -> DataFrame:
    """Assign each order in the snapshot a status that is plausible for its age."""
    orders = get_latest_records(
        Snapshot(spark, snapshot_dir).staged(ORDERS), ORDERS.key, ["order_date"]
    )
    return with_status_by_age(orders, seed, as_of)


def price_order_items(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED
) -> DataFrame:
    """Reprice the snapshot's order items from its product list prices, discounting about 20% of them."""
    read_staged = Snapshot(spark, snapshot_dir).staged
    items = get_latest_records(
        read_staged(ORDER_ITEMS),
        ORDER_ITEMS.key,
        ["order_id", "product_id", "quantity"],
    )
    products = get_latest_records(read_staged(PRODUCTS), PRODUCTS.key, ["price"])
    return with_prices(
        items, products, seed, keys_like=read_staged(ORDER_ITEMS)
    ).select(*items.columns, "list_price", "discount", "unit_price", "total_price")


def sample_dataset_load(
    spark: SparkSession, snapshot_dir: str, seed: int = SEED, as_of: date = TODAY
) -> DataFrame:
    """Generate, export and load a snapshot-sized dataset. Returns the loaded orders with item counts and totals."""
    sandbox = Sandbox(spark, snapshot_dir)
    snapshot = sandbox.snapshot
    warehouse = sandbox.warehouse
    size = SampleSize(
        snapshot.staged(CUSTOMERS).count(), snapshot.staged(ORDERS).count()
    )
    generate_and_load(
        snapshot, warehouse, sandbox.landing, size, seed, as_of, held_clock
    )

    items_by_order = warehouse.staged(ORDER_ITEMS).groupBy("order_id")
    item_totals = items_by_order.agg(
        F.count("*").alias("item_count"), sum_money("total_price").alias("items_total")
    )
    orders = warehouse.staged(ORDERS).select(ORDERS.columns)
    return orders.join(item_totals, "order_id", "left").fillna(
        0, ["item_count", "items_total"]
    )
