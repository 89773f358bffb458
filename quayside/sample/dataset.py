"""Generate a referentially consistent sample of all seven entities and load it into staging."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import Clock, utc_now
from quayside.loading.loader import Loader, raise_if_failed
from quayside.operators.unions import union_all
from quayside.operators.versions import get_latest_records
from quayside.sample.customers import sample_customers
from quayside.sample.orders import (
    sample_items,
    sample_orders,
    with_prices,
    with_status_by_age,
    with_totals,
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
    Entity,
    Staging,
)
from quayside.sources.export import export_entities
from quayside.sources.landing import LandingArea
from quayside.storage.warehouse import Warehouse


@dataclass(frozen=True)
class SampleSize:
    customers: int = 1_000
    orders: int = 3_000


def build_sample(
    source: Staging, size: SampleSize, seed: int, as_of: date
) -> dict[Entity, DataFrame]:
    """Build a DataFrame per entity, parents first. Lookup tables and product names come from ``source``."""
    tables = {
        entity: get_latest_records(source.staged(entity), entity.key, entity.columns)
        for entity in (REGIONS, CATEGORIES, SUPPLIERS)
    }
    spark = tables[REGIONS].sparkSession
    region_pool, supplier_pool = (
        IdPool.of(tables[entity], entity.key) for entity in (REGIONS, SUPPLIERS)
    )
    products = sample_products(
        source.staged(PRODUCTS), tables[CATEGORIES], supplier_pool, seed, as_of
    )
    headers = sample_orders(
        spark, size.orders, IdPool("customer_id", size.customers), seed, as_of
    )
    items = with_prices(
        sample_items(headers, IdPool("product_id", products.count()), seed),
        products,
        seed,
    )

    tables[PRODUCTS] = products
    tables[CUSTOMERS] = sample_customers(
        spark, size.customers, region_pool, seed, as_of
    )
    tables[ORDERS] = with_totals(with_status_by_age(headers, seed, as_of), items)
    tables[ORDER_ITEMS] = items
    return {entity: _sanitize_for_load(df, entity) for entity, df in tables.items()}


def load_sample(
    tables: Mapping[Entity, DataFrame],
    warehouse: Warehouse,
    landing: LandingArea,
    clock: Clock = utc_now,
) -> dict[str, tuple[int, int]]:
    """Export a sample to an otherwise idle landing area and load it.

    Returns the generated and loaded row counts for each table, and raises if they differ.
    """
    export_entities(tables, landing)
    attempts = Loader(warehouse.set_up(), landing, clock=clock).copy_into()
    raise_if_failed(attempts)

    built_counts = (
        df.selectExpr(f"'{entity.table}' AS table_name", "count(*) AS built")
        for entity, df in tables.items()
    )
    totals = (
        union_all([*built_counts, attempts.select("table_name", "row_count")], pad=True)
        .groupBy("table_name")
        .sum()
    )
    row_counts = {
        table: (built, loaded or 0) for table, built, loaded in totals.collect()
    }
    if any(built != loaded for built, loaded in row_counts.values()):
        raise RuntimeError(f"rows built and rows loaded differ: {row_counts}")
    return row_counts


def generate_and_load(
    source: Staging,
    warehouse: Warehouse,
    landing: LandingArea,
    size: SampleSize,
    seed: int,
    as_of: date,
    clock: Clock = utc_now,
) -> dict[str, tuple[int, int]]:
    """Generate a sample with ``build_sample`` and load it with ``load_sample``."""
    return load_sample(
        build_sample(source, size, seed, as_of), warehouse, landing, clock
    )


def _sanitize_for_load(df: DataFrame, entity: Entity) -> DataFrame:
    """Select the entity's columns, replacing characters that are invalid in a landed record with spaces."""
    invalid_chars = "\r\n\N{REPLACEMENT CHARACTER}"
    text_columns = (field.name for field in entity.fields if field.is_text)
    return df.select(entity.columns).withColumns(
        {
            name: F.translate(name, invalid_chars, " " * len(invalid_chars))
            for name in text_columns
        }
    )
