"""Prefilter a large table by the keys of a smaller one, without shuffling the large table.

The keys populate a blocked Bloom filter, which is a broadcast DataFrame of at most ``WORDS`` rows.
It has no false negatives. The false positive rate grows with the number of keys, and is about 1%
at two million. Rows with the same key either all pass or all fail.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

WORDS = 2**19


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``keys``, plus a few false positives.

    The key columns must have the same types in both DataFrames.
    """
    return split_by_key_filter(df, keys, on)[0]


def split_by_key_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`prefilter_by_keys`) and definite non-matches."""
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 38, 44)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", expr("1L"), n) for n in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
