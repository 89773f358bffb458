"""Sample product catalogue with random prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import rules
from quayside.functions.draws import RowRandomGenerator
from quayside.operators.joins import lookup_join
from quayside.operators.sequences import assign_ids
from quayside.operators.versions import distinct_ids
from quayside.sample.pools import IdPool
from quayside.schema import PRODUCTS, conform_to_schema


def sample_products(
    names: DataFrame,
    categories: DataFrame,
    supplier_pool: IdPool,
    seed: int,
    as_of: date,
) -> DataFrame:
    """Generate one product per distinct ``category_id`` and ``product_name`` in ``names``.

    Unknown categories are skipped. The price is sampled from the category's price band, and the cost
    is a fixed fraction of it. Both are computed before either is rounded to cents.
    """
    key_columns = ["category_id", "product_name"]
    category_ids = distinct_ids(categories, "category_id")
    valid_names = lookup_join(
        names.select(key_columns).dropna().distinct(),
        category_ids,
        "category_id",
        "left_semi",
    )
    rng = RowRandomGenerator(seed, *key_columns)
    as_of_date = F.lit(as_of)
    price = _random_price_in_band(rng).cast("decimal(18,10)")
    products = supplier_pool.drawn_for(
        assign_ids(valid_names, "product_id", key_columns), rng
    ).withColumns(
        {
            "price": price,
            "cost": price * F.lit(rules.COST_RATIO),
            "stock_quantity": rng.whole("stock_quantity", *rules.STOCK_UNITS_RANGE),
            "created_date": rng.day(
                "created_date",
                F.add_months(as_of_date, -24),
                F.add_months(as_of_date, -12),
            ),
        }
    )
    return conform_to_schema(products, PRODUCTS.fields)


def _random_price_in_band(rng: RowRandomGenerator) -> Column:
    price = rng.real("price", *rules.DEFAULT_PRICE_BAND)
    for category_ids, band in rules.PRICE_BANDS.items():
        price = F.when(
            F.col("category_id").isin(*category_ids), rng.real("price", *band)
        ).otherwise(price)
    return price
