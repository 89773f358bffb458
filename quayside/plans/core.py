"""Plans that build the core layer from a snapshot."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import builds
from quayside.core import customers, orders
from quayside.core.order_merge import OrderFact
from quayside.plans.sandbox import (
    DEFAULT_CUTOFF,
    TODAY,
    Sandbox,
    split_by_load_time,
    landed,
)
from quayside.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, REGIONS
from quayside.sources.snapshot import Snapshot


def build_table(
    spark: SparkSession,
    snapshot_dir: str,
    build: builds.TableBuild,
    as_of: date = TODAY,
) -> DataFrame:
    """Run ``build`` on the snapshot in a sandbox and return the stored table."""
    sandbox = Sandbox(spark, snapshot_dir)
    return build.run(sandbox.warehouse, as_of, sandbox.snapshot)


def dim_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the date dimension, covering every date that an order can join to."""
    return build_table(spark, snapshot_dir, builds.DIM_DATE)


def dim_product(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the product dimension."""
    return build_table(spark, snapshot_dir, builds.DIM_PRODUCT)


def dim_customer_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build each customer's location and segment history as validity periods (SCD Type 2)."""
    return build_table(spark, snapshot_dir, builds.DIM_CUSTOMER_HISTORY)


def fact_order_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the sales fact table, with one row per order item."""
    return build_table(spark, snapshot_dir, builds.FACT_ORDER_LINES)


def fact_monthly_stock(
    spark: SparkSession, snapshot_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Build the inventory fact table, with each product's month-end stock level and value."""
    return build_table(spark, snapshot_dir, builds.FACT_MONTHLY_STOCK, as_of)


def dim_customer_upsert(
    spark: SparkSession, snapshot_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the customer dimension as of ``cut``, then upsert the later rows twice to simulate a retry."""
    sandbox = Sandbox(spark, snapshot_dir)
    dimension = customers.CustomerDimension(sandbox.warehouse)
    initial_batch, incremental_batch = split_by_load_time(
        sandbox.snapshot.staged(CUSTOMERS), cut
    )
    for batch in (initial_batch, incremental_batch, incremental_batch):
        dimension.upsert(batch, sandbox.snapshot.staged(REGIONS))
    return dimension.read()


def fact_orders_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge the landed order files into the order fact table and return the current orders."""
    with landed(spark, snapshot_dir) as sandbox:
        fact = OrderFact(sandbox.warehouse)
        fact.rebuild(sandbox.snapshot.staged(ORDERS))
        fact.merge(sandbox.landing)
    return fact.read()


def customer_change_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the fields that changed between consecutive versions of each customer."""
    return customers.change_feed(Snapshot(spark, snapshot_dir).staged(CUSTOMERS))


def orders_as_of(
    spark: SparkSession, snapshot_dir: str, moment: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a point-in-time view of the orders as of ``moment``."""
    return orders.orders_as_of(Snapshot(spark, snapshot_dir).staged(ORDERS), moment)


def order_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each order's total from its items and shipping."""
    snapshot = Snapshot(spark, snapshot_dir)
    return orders.order_totals(snapshot.staged(ORDERS), snapshot.staged(ORDER_ITEMS))


def order_status_milestones(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return when each order was first seen in each status, and whether its status ever regressed."""
    return orders.status_milestones(Snapshot(spark, snapshot_dir).staged(ORDERS))
