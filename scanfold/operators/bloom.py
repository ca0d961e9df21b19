"""Bloom filter joins that avoid shuffling wide rows when only a few of them have a match.

The join keys are hashed into a blocked Bloom filter: a table of 64-bit words in which each key sets four bits of one
word. The table has at most ``2**_WORD_BITS`` rows regardless of the key count, so it is always safe to broadcast.
The false positive rate is about 1 in 30 at 16 million keys and rises beyond that. False positives cost time but never
change a join's result.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from scanfold.session import estimate_size_bytes, fits_broadcast

_WORD_BITS = 21
_BITS_PER_KEY = 4
# Approximate size of 100 million materialized keys, at which point the filter is saturated and passes nearly every row.
_SATURATING_BYTES = 2 * 2**30


def maybe_among(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all ``rows`` whose key is in ``keys``, plus some false positives, without shuffling ``rows``."""
    return _apply_bloom_filter(rows, keys, on, "left_semi")


def filter_definite_non_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the complement of ``maybe_among``. Rows with equal keys, including null, always land on the same side."""
    return _apply_bloom_filter(rows, keys, on, "left_anti")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like ``maybe_among`` for non-null keys, but use an exact semi join if ``keys`` is small enough to broadcast."""
    keys = keys.select(*on)
    if not fits_broadcast(keys):
        return maybe_among(rows, keys, on)
    return rows.join(keys, list(on), "left_semi").select(*rows.columns)


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join ``rows`` to ``keys``, shuffling only the rows that may have a match."""
    keys = keys.select(*on)
    candidates = rows if fits_broadcast(keys) else maybe_among(rows, keys, on)
    return candidates.join(keys, list(on), "left_semi").select(*rows.columns)


def bloom_left_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, scanning ``rows`` twice in order to shuffle only possible matches.

    Falls back to a plain left join if the materialized ``lookup_df`` is large enough to saturate the filter.
    """
    if estimate_size_bytes(lookup_df) > _SATURATING_BYTES:
        return rows.join(lookup_df, list(on), "left")
    joined = maybe_among(rows, lookup_df, on).join(lookup_df, list(on), "left")
    return joined.unionByName(
        filter_definite_non_matches(rows, lookup_df, on), allowMissingColumns=True
    )


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(
        *(col(name).cast(rows.schema.toNullable()[name].dataType) for name in on)
    )
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    mask = _build_bit_mask(key_hash)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def _build_bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
