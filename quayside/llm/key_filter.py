"""Bloom filter that keeps rows with no matching join key out of a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is broadcast, so its size is capped. Beyond the cap, more keys only raise the false positive rate.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) of integer keys, stored as a table of 64-bit words."""

    _words: DataFrame
    _size: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> BlockedBloomFilter:
        num_words = min(MAX_WORDS, 1 + keys_df.count() // _KEYS_PER_WORD)
        word_index, mask = _place(keys_df[key], num_words)
        return cls(
            keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits")),
            num_words,
        )

    def passed(self, df: DataFrame, key: str) -> DataFrame:
        """Return all rows whose key is in the filter, with a false positive rate of about 1%."""
        return self._split(df, key, "left_semi")

    def turned_away(self, df: DataFrame, key: str) -> DataFrame:
        return self._split(df, key, "left_anti")

    def _split(self, df: DataFrame, key: str, how: str) -> DataFrame:
        (word_index, mask), words = _place(df[key], self._size), self._words
        return df.join(
            F.broadcast(words),
            (words["word"] == word_index) & (words["bits"].bitwiseAND(mask) == mask),
            how,
        )


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key.cast("bigint"))
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit = F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).bitwiseOR(
            mask
        )
    return F.pmod(key_hash, F.lit(num_words)), mask
