"""Id pools for random sampling of foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.draws import RowRandomGenerator
from quayside.operators.sequences import assign_ids
from quayside.operators.versions import distinct_ids


@dataclass(frozen=True)
class IdPool:
    """A pool of ``size`` values of the column ``key``, indexed by 1-based slot number.

    Without a ``slots`` lookup table, the ids are the slot numbers themselves and sampling needs no join.
    """

    key: str
    size: int
    slots: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> IdPool:
        """Build a pool of the distinct non-null values of ``key``, so duplicates do not bias sampling."""
        slots = assign_ids(distinct_ids(df, key), "_slot", [key])
        return cls(key, slots.count(), slots)

    def drawn_for(self, df: DataFrame, rng: RowRandomGenerator) -> DataFrame:
        """Add a uniformly sampled id to each row, or null if the pool is empty."""
        slot = (
            rng.whole(self.key, 1, self.size)
            if self.size
            else F.lit(None).cast("bigint")
        )
        return self.looked_up(df, slot)

    def looked_up(self, df: DataFrame, slot: Column) -> DataFrame:
        """Add the id at index ``slot``. Sampled slots are uniformly distributed, so the join is not skewed."""
        if self.slots is None:
            return df.withColumn(self.key, slot)
        return (
            df.withColumn("_slot", slot).join(self.slots, "_slot", "left").drop("_slot")
        )
