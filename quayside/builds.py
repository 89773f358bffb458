"""Build definitions and input dependencies for the core and mart tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from quayside.core.calendar import date_dimension
from quayside.core.customers import CustomerDimension, customer_history
from quayside.core.orders import order_line_fact
from quayside.core.products import monthly_stock, product_dimension
from quayside.functions.times import Clock, utc_now
from quayside.loading.loader import Loader
from quayside.marts import customers, products, sales
from quayside.marts.daily_sales import DailySales
from quayside.operators.versions import get_latest_records
from quayside.schema import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REGIONS,
    SUPPLIERS,
    Entity,
    Staging,
)
from quayside.session import run_concurrently
from quayside.sources.landing import LandingArea
from quayside.storage.scratch import pin_scope
from quayside.storage.warehouse import CORE, MARTS, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableBuild:
    """A table derived by ``compute`` from the staged ``inputs``, plus an as-of date if ``dated`` is set."""

    layer: str
    name: str
    compute: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    dated: bool = False

    def run(
        self, warehouse: Warehouse, as_of: date, source: Staging | None = None
    ) -> DataFrame:
        """Rebuild and overwrite the table from ``source``, which defaults to the warehouse's staging layer."""
        logger.info("building %s.%s", self.layer, self.name)
        input_dfs = [(source or warehouse).staged(entity) for entity in self.inputs]
        with pin_scope(warehouse.spark):
            result_df = (
                self.compute(*input_dfs, as_of)
                if self.dated
                else self.compute(*input_dfs)
            )
            return warehouse.table(self.layer, self.name).replace(result_df)


DIM_DATE = TableBuild(CORE, "dim_date", date_dimension, (ORDERS,))
DIM_PRODUCT = TableBuild(
    CORE, "dim_product", product_dimension, (PRODUCTS, CATEGORIES, SUPPLIERS)
)
DIM_CUSTOMER_HISTORY = TableBuild(
    CORE, "dim_customer_history", customer_history, (CUSTOMERS,)
)
FACT_ORDER_LINES = TableBuild(
    CORE,
    "fact_order_lines",
    order_line_fact,
    (ORDER_ITEMS, ORDERS, PRODUCTS, CUSTOMERS),
)
FACT_MONTHLY_STOCK = TableBuild(
    CORE, "fact_monthly_stock", monthly_stock, (PRODUCTS,), dated=True
)
SALES_ROLLUP = TableBuild(
    MARTS, "sales_rollup", sales.sales_rollup, (ORDERS, CUSTOMERS, REGIONS)
)
SUPPLIER_MARGIN = TableBuild(
    MARTS,
    "supplier_margin",
    products.supplier_margin,
    (ORDER_ITEMS, PRODUCTS, SUPPLIERS, CATEGORIES),
)
TOP_PRODUCTS = TableBuild(
    MARTS, "top_products", products.top_products, (ORDER_ITEMS, ORDERS, PRODUCTS)
)
DISCOUNTS = TableBuild(
    MARTS, "discounts", products.discounts, (ORDER_ITEMS, ORDERS, PRODUCTS)
)
STOCK_COVER = TableBuild(
    MARTS,
    "stock_cover",
    products.stock_cover,
    (PRODUCTS, ORDER_ITEMS, ORDERS),
    dated=True,
)
BOUGHT_TOGETHER = TableBuild(
    MARTS, "products_bought_together", products.bought_together, (ORDER_ITEMS,)
)
CUSTOMER_VALUE = TableBuild(
    MARTS, "customer_value", customers.customer_value, (ORDERS, CUSTOMERS), dated=True
)
COHORT_RETENTION = TableBuild(
    MARTS, "cohort_retention", customers.cohort_retention, (ORDERS,)
)

BUILDS = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_CUSTOMER_HISTORY,
    FACT_ORDER_LINES,
    FACT_MONTHLY_STOCK,
    SALES_ROLLUP,
    SUPPLIER_MARGIN,
    TOP_PRODUCTS,
    DISCOUNTS,
    STOCK_COVER,
    BOUGHT_TOGETHER,
    CUSTOMER_VALUE,
    COHORT_RETENTION,
)


def build_all(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild every table in ``BUILDS``, then refresh the customer dimension and daily sales."""
    for build in BUILDS:
        build.run(warehouse, as_of)
    CustomerDimension(warehouse).refresh(
        warehouse.staged(CUSTOMERS), warehouse.staged(REGIONS)
    )
    DailySales(warehouse).refresh(
        warehouse.staged(ORDERS), warehouse.staging(ORDERS).version
    )


def refresh_category_sales(
    warehouse: Warehouse, landing: LandingArea, clock: Clock = utc_now
) -> DataFrame:
    """Load pending files into staging, then rebuild the core tables and the monthly category sales mart.

    Each layer is derived from the persisted upstream layer, so an interrupted run is safe to retry.
    """
    entities = (ORDER_ITEMS, ORDERS, PRODUCTS)
    Loader(warehouse, landing, clock=clock).copy_into(entities)

    def rebuild_current_table(entity: Entity) -> DataFrame:
        latest_df = get_latest_records(
            warehouse.staged(entity), entity.key, entity.columns
        )
        return warehouse.table(CORE, f"current_{entity.name}").replace(latest_df)

    current_dfs = run_concurrently(warehouse.spark, rebuild_current_table, entities)
    return warehouse.table(MARTS, "category_sales").replace(
        sales.category_sales(*current_dfs)
    )
