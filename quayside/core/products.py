"""The product dimension and monthly stock snapshots."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.amounts import MONEY_TOTAL_TYPE
from quayside.functions.times import timestamp_literal, truncate_to_month
from quayside.operators.joins import lookup_join
from quayside.operators.versions import get_latest_records
from quayside.schema import LOAD_ORDER, PRODUCTS


def product_dimension(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the latest record for each product, with its category and supplier names."""
    latest_df = get_latest_records(products, "product_id", PRODUCTS.columns)
    enriched_df = with_category_and_supplier_names(latest_df, categories, suppliers)
    return enriched_df.select(*PRODUCTS.columns, "category_name", "supplier_name")


def with_category_and_supplier_names(
    df: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add the current ``category_name`` and ``supplier_name``, which are null for unmatched IDs."""
    df = lookup_join(
        df,
        get_latest_records(categories, "category_id", ["category_name"]),
        "category_id",
    )
    return lookup_join(
        df,
        get_latest_records(suppliers, "supplier_id", ["supplier_name"]),
        "supplier_id",
    )


def monthly_stock(products: DataFrame, as_of: date) -> DataFrame:
    """Return each product's month-end stock and its value at cost, from its first load until ``as_of``.

    Months without a load are forward-filled with the entire previous row, and ``reported_at`` shows when
    that row was loaded. Loads are first deduplicated to one per product and month, which keeps window
    partitions small regardless of how often a product was loaded.
    """
    stock_struct = F.struct("category_id", "supplier_id", "stock_quantity", "cost")
    snapshots_df = (
        products.where(
            F.isnotnull("product_id")
            & (
                F.col("stg_load_ts")
                < timestamp_literal(datetime.combine(as_of, time.min))
            )
        )
        .groupBy("product_id", truncate_to_month("stg_load_ts").alias("month"))
        .agg(
            F.max_by(stock_struct, F.struct(*LOAD_ORDER)).alias("stock"),
            F.max("stg_load_ts").alias("reported_at"),
        )
    )
    next_snapshot_month = F.lead("month").over(
        Window.partitionBy("product_id").orderBy("month")
    )
    last_month = F.coalesce(
        F.add_months(next_snapshot_month, -1),
        F.lit((as_of - timedelta(1)).replace(day=1)),
    )
    return snapshots_df.withColumn("last_month", last_month).select(
        "product_id",
        F.expr("explode(sequence(month, last_month, INTERVAL 1 MONTH)) AS stock_month"),
        "stock.*",
        F.expr("stock.stock_quantity * stock.cost")
        .cast(MONEY_TOTAL_TYPE)
        .alias("stock_value"),
        "reported_at",
    )
