"""Deterministically shuffle rows into shards using a seeded permutation of the row numbers.

The permutation is a Feistel network with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). A row's shard and slot depend only on its row number, the row count and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scanfold.functions.columns import let, evaluate_once
from scanfold.llm.frames import unwrap_row
from scanfold.operators.skew import with_row_numbers

_FEISTEL_ROUNDS = 8


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based position within the shard.

    Shard sizes differ by at most one row, and duplicate texts are distributed like any other rows. Rows are
    numbered by id (nulls first) and then by content hash, so the result is independent of input partitioning and
    order. Duplicate rows each get a slot, and texts may be null, empty or of any length. Other columns pass
    through, but existing ``shard`` and ``slot`` columns are overwritten. Empty input produces an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    content_hash = xxhash64(struct("*").cast("string")).alias("content")
    wrapped = docs.select(
        struct("*").alias("row"), col(id_column).alias("id"), content_hash
    )
    numbered = with_row_numbers(wrapped, ["id", "content"], "number")
    permuted = numbered.select(
        "row",
        evaluate_once(
            permute_index(col("number"), max(numbered.count(), 1), seed)
        ).alias("place"),
    )
    return unwrap_row(
        permuted,
        shard=(col("place") % n_shards).cast("int"),
        slot=_integer_divide(col("place"), n_shards),
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
) -> None:
    """Write the shuffled rows to a new directory as Parquet, partitioned by ``shard``.

    Rows are assigned by ``assign_shards``. Reading a shard's files in name order yields ascending slots. Empty
    shards get no partition directory.
    """
    assigned = assign_shards(docs, n_shards, seed, id_column)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``count - 1`` determined by ``seed``."""
    height = math.isqrt(count - 1) + 1
    width = -(-count // height)

    def feistel_round(value: Column, round_number: Column) -> Column:
        round_hash = pmod(
            xxhash64(lit(seed).cast("bigint"), round_number, value % width), lit(height)
        )
        return (
            value % width * height
            + (_integer_divide(value, width) + round_hash) % height
        )

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, feistel_round)

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        # The height * width domain has a few out-of-range values. Each is visited at most once, which bounds the walk.
        steps = array_repeat(value, height * width - count)
        return when(value < count, value).otherwise(
            aggregate(steps, value, cycle_walk_step)
        )

    return let(encrypt(index.cast("bigint")), cycle_walk)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
