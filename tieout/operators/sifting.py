"""Bloom filter prefiltering, to avoid shuffling unmatched rows when a join's other side is too large to broadcast.

A bounded-size Bloom filter is built from that side's join keys and broadcast instead. It has no false negatives, and
its false positive rate grows as it fills. The subsequent join is exact regardless.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import JoinKeys, equi_join, join_key_mapping
from tieout.sizing import (
    BROADCAST_BYTES,
    fits_broadcast,
    is_small,
    largest_source_bytes,
)

# The Bloom filter is a table of at most this many 64-bit words. Each key sets three bits in one word.
WORDS = 1 << 19


def prefilter_by_keys(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep rows of ``df`` whose join key (null-safe) occurs in the stored table ``other``, plus any false positives."""
    return (
        _split_by_filter(df, other, on)[0] if _should_prefilter(df, other, on) else df
    )


def prefiltered_join(
    left: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left or anti ``equi_join`` against a stored ``table`` that matches few rows. ``left`` is read twice."""
    if how not in ("left", "anti"):
        raise ValueError(f"a sifted join is left or anti, not {how}")
    if fits_broadcast(table) or not _should_prefilter(left, table, on):
        return equi_join(left, table, on, how, nulls_match=nulls_match)
    candidates_df, unmatched_df = _split_by_filter(left, table, on)
    return equi_join(
        candidates_df, table, on, how, nulls_match=nulls_match
    ).unionByName(unmatched_df, allowMissingColumns=True)


def _should_prefilter(df: DataFrame, other: DataFrame, on: JoinKeys) -> bool:
    """Check that the join key types match and ``df`` is large enough to benefit from prefiltering.

    Equal keys of different types hash differently, and a small DataFrame is cheaper to shuffle than to prefilter.
    """
    types_match = all(
        df.schema[left_key].dataType == other.schema[right_key].dataType
        for left_key, right_key in join_key_mapping(on).items()
    )
    return types_match and (
        largest_source_bytes(df) > BROADCAST_BYTES or not is_small(df)
    )


def _split_by_filter(
    df: DataFrame, other: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass the Bloom filter and those that do not."""
    keys = join_key_mapping(on)
    word_index, bitmask = _place(keys.values())
    bloom_df = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    word_index, bitmask = _place(keys)
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _place(key: Iterable[str]) -> tuple[Column, Column]:
    hash_sql = (
        f"xxhash64({', '.join('`' + name.replace('`', '``') + '`' for name in key)})"
    )
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))")
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_sql}, {WORDS})"), reduce(Column.bitwiseOR, bits)
