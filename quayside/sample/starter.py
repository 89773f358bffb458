"""Seed lookup tables for generating a sample when no real data is available yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.schema import (
    CATEGORIES,
    PRODUCTS,
    REGIONS,
    SUPPLIERS,
    Entity,
    conform_to_schema,
)

# Brazil's five regions and their codes, in id order.
_REGIONS = (
    ("Norte", "N"),
    ("Nordeste", "NE"),
    ("Centro-Oeste", "CO"),
    ("Sudeste", "SE"),
    ("Sul", "S"),
)

# Product categories in id order. The price bands are keyed by these ids.
_CATEGORIES = (
    "Smartphones",
    "Laptops",
    "Tablets",
    "Acessórios",
    "Games",
    "Audio",
    "Wearables",
)


@dataclass(frozen=True)
class StarterLookups:
    """Regions, categories, numbered suppliers and numbered product names, using the staging schemas."""

    spark: SparkSession
    suppliers: int = 5
    products_per_category: int = 5

    def staged(self, entity: Entity) -> DataFrame:
        region_values = ", ".join(
            f"({region_id}, '{name}', '{code}')"
            for region_id, (name, code) in enumerate(_REGIONS, 1)
        )
        category_values = ", ".join(
            f"({category_id}, '{name}')"
            for category_id, name in enumerate(_CATEGORIES, 1)
        )
        category_sql = (
            f"inline(array({category_values})) AS (category_id, category_name)"
        )
        queries = {
            REGIONS: f"VALUES {region_values} AS regions (region_id, region_name, region_code)",
            CATEGORIES: f"SELECT *, 'Linha de ' || category_name AS category_description FROM (SELECT {category_sql})",
            SUPPLIERS: f"""
                SELECT id AS supplier_id, 'Fornecedor ' || id AS supplier_name,
                    'fornecedor' || id || '@example.com' AS contact_email, lpad(id, 11, '0') AS phone
                FROM range(1, {self.suppliers + 1})""",
            PRODUCTS: f"""
                SELECT category_id, category_name || ' modelo ' || id AS product_name
                FROM (SELECT id, {category_sql} FROM range(1, {self.products_per_category + 1}))""",
        }
        return conform_to_schema(
            self.spark.sql(queries.get(entity, "FROM range(0)")), entity.staged_fields
        )
