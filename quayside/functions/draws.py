"""Deterministic random values derived from a seed and a row key.

``rand`` depends on partitioning, so its output varies between clusters. Hashing the seed, a salt
and the key produces the same values on any cluster and across retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.sql_text import quoted_list


class RowRandomGenerator:
    """Generate uniform random values for the row identified by ``keys``. Different salts give independent values."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def real(
        self, salt: str, low: Column | float = 0, high: Column | float = 1
    ) -> Column:
        return low + (high - low) * (
            F.shiftrightunsigned(self._bits(salt), 11) / 2.0**53
        )

    def whole(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return low + F.pmod(self._bits(salt), F.lit(high - low + 1))

    def day(self, salt: str, start_date: Column, end_date: Column) -> Column:
        """Return a random date between ``start_date`` and ``end_date``, inclusive."""
        return F.date_add(
            start_date,
            self.whole(salt, 0, F.datediff(end_date, start_date)).cast("int"),
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        options_array = F.expr(f"array({quoted_list(options)})")
        return F.get(options_array, self.whole(salt, 0, len(options) - 1).cast("int"))

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self._seed}/{salt}"), *self._keys)
