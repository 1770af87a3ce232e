"""Pre-filter rows with a Bloom filter before a join, without shuffling them. Uses only DataFrame functions.

Most rows have no matching key, but a regular join would shuffle them all. Instead, the join keys are added to a blocked
Bloom filter, where each key sets a few bits in one 64-bit word. The filter has one row per word, is built by
aggregation and probed with a broadcast join, and is much smaller than the table it summarizes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 4
# The false positive rate is under 2% at the target load and over a third at the maximum load.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 6, 24
# About 100 MB when broadcast.
_MOST_WORDS = 2_000_000


class BloomSplit(NamedTuple):
    """Possible matches (``suspects``) and definite non-matches (``untouched``).

    Every input row is in exactly one of the two. Each triggers a separate scan, so evaluate only the ones you need.
    """

    suspects: DataFrame
    untouched: DataFrame


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame) -> BloomSplit:
    """Split ``df`` into rows whose ``row_key`` may be in ``keys_df`` and rows whose key definitely is not.

    ``keys_df`` is read more than once, so it should be materialized. If it would saturate the largest allowed filter,
    all rows are possible matches. Rows with equal keys, including null, end up on the same side, and all columns are
    preserved. If ``keys_df`` is empty, all rows are non-matches.
    """
    n_keys = keys_df.count()
    if n_keys > _MOST_WORDS * _MOST_KEYS_PER_WORD:
        return BloomSplit(df, df.limit(0))
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.pmod(F.xxhash64("row_key"), F.lit(n_words))
    mask = _bloom_mask()
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    is_candidate = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return BloomSplit(
        *(
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (is_candidate, ~is_candidate)
        )
    )


def _bloom_mask() -> Column:
    """Build the bitmask a key sets in its word. Each bit position comes from six bits of a second hash."""
    key_hash = F.xxhash64("row_key", F.lit("bits"))
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions),
    )
