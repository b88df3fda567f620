"""Bloom filter pre-filtering, so that only the few wide rows that need a shuffle are shuffled.

Their keys are first computed from a narrow projection and added to a blocked Bloom filter, of which
only the non-zero words are broadcast. The filter size is bounded: beyond a few million keys the
false positive rate rises, which only passes more rows to the exact step downstream.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

_BITS_PER_KEY = 3


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row, treating nulls as equal."""
    return df.groupBy(*keys).count().filter("count > 1").drop("count")


def split_by_key_filter(
    df: DataFrame, *key_dfs: DataFrame, n_words: int = 1 << 19
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of ``key_dfs`` and rows that match none.

    Each key DataFrame has a subset of the columns of ``df``, with the same types. Rows that are
    equal on all key columns end up in the same output.
    """
    flagged_df = df.withColumn("_listed", lit(False))
    for key_df in key_dfs:
        word_index, bitmask = _probe(xxhash64(*key_df.columns), n_words)
        bloom_df = key_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        might_match = col("_listed") | col("_bits").bitwiseAND(bitmask).eqNullSafe(
            bitmask
        )
        flagged_df = flagged_df.join(
            broadcast(bloom_df), word_index == col("_word"), "left"
        )
        flagged_df = flagged_df.withColumn("_listed", might_match).drop(
            "_word", "_bits"
        )
    return tuple(
        flagged_df.filter(condition).drop("_listed")
        for condition in ("_listed", "NOT _listed")
    )


def _probe(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    one = lit(1).cast("long")
    # shiftleft uses only the low six bits of the shift amount, so the hash needs no modulo.
    bits = [
        call_function("shiftleft", one, F.hash(key_hash, lit(salt)))
        for salt in range(_BITS_PER_KEY)
    ]
    return pmod(key_hash, lit(n_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)
