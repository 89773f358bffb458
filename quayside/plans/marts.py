"""Plans that build the data marts from a snapshot and read them back from storage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import builds
from quayside.marts.daily_sales import DailySales
from quayside.plans.core import build_table
from quayside.plans.sandbox import (
    DEFAULT_CUTOFF,
    TODAY,
    Sandbox,
    split_by_load_time,
    held_clock,
    landed,
)
from quayside.schema import ORDER_ITEMS, ORDERS, PRODUCTS


def files_to_sales_mart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append the pending files to staging, rebuild the core layer, and publish monthly sales per category."""
    with landed(spark, snapshot_dir) as sandbox:
        sandbox.restore(PRODUCTS, ORDERS, ORDER_ITEMS, history=True)
        return builds.refresh_category_sales(
            sandbox.warehouse, sandbox.landing, held_clock
        )


def mart_daily_sales_refresh(
    spark: SparkSession, snapshot_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build daily sales from the orders staged before ``cut``, then refresh the mart from all staged orders."""
    sandbox = Sandbox(spark, snapshot_dir)
    mart = DailySales(sandbox.warehouse)
    orders = sandbox.snapshot.staged(ORDERS)
    mart.refresh(split_by_load_time(orders, cut)[0])
    mart.refresh(orders)
    return mart.read()


def mart_sales_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll up sales by month, region and channel, with subtotals."""
    return build_table(spark, snapshot_dir, builds.SALES_ROLLUP)


def mart_supplier_margin(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute units, revenue and gross margin per supplier and category."""
    return build_table(spark, snapshot_dir, builds.SUPPLIER_MARGIN)


def mart_top_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the five best-selling products per category and quarter."""
    return build_table(spark, snapshot_dir, builds.TOP_PRODUCTS)


def mart_discounts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute discount frequency and depth relative to the list price on the day of sale."""
    return build_table(spark, snapshot_dir, builds.DISCOUNTS)


def mart_stock_cover(
    spark: SparkSession, snapshot_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute stock value and days of cover per product."""
    return build_table(spark, snapshot_dir, builds.STOCK_COVER, as_of)


def mart_customer_value(
    spark: SparkSession, snapshot_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer."""
    return build_table(spark, snapshot_dir, builds.CUSTOMER_VALUE, as_of)


def mart_cohort_retention(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute monthly retention rates for each cohort of first-time buyers."""
    return build_table(spark, snapshot_dir, builds.COHORT_RETENTION)


def mart_products_bought_together(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the product pairs that appear in the same order, with their lift."""
    return build_table(spark, snapshot_dir, builds.BOUGHT_TOGETHER)
