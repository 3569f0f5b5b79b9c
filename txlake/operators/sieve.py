"""Bloom filtering to separate out rows that can't match before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from txlake.workspace import materialize

# The filter is broadcast, so its size is capped at this many 64-bit words regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def _word_and_bits(
    keys: Sequence[Column | str], num_words: int
) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words)), bits


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter backed by a materialized table, with no false negatives and about 1% false positives.

    Once the filter reaches its maximum size, more keys raise the false positive rate. An exact join must follow.
    """

    keys: Sequence[str]
    words: int
    masks: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, most_words: int = MAX_FILTER_WORDS) -> BloomFilter:
        """Build a filter from just the key columns, whose types must match the rows to filter. Null is a valid key."""
        num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, most_words)
        word_index, bits = _word_and_bits(keys_df.columns, num_words)
        masks = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bits).alias("_mask")
        )
        return cls(keys_df.columns, num_words, materialize(masks, "sieve"))

    def passed(self, df: DataFrame) -> DataFrame:
        return self._sift(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bits = _word_and_bits(self.keys, self.words)
        might_contain = (word_index == col("_word")) & (
            col("_mask").bitwiseAND(bits) == bits
        )
        return df.join(broadcast(self.masks), might_contain, how)
