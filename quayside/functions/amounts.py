"""Exact sums of monetary amounts and unit counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, ignoring nulls. Return 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_units(units: Column | str) -> Column:
    """Sum integer unit counts, ignoring nulls. Return 0 if there are no non-null values."""
    return F.coalesce(F.sum(units), F.lit(0))
