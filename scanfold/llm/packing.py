"""Bin packing of document chunks into training sequences, using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. Its shortest chunk is then replaced by the pair of unpacked
chunks that best fills the resulting space, if that leaves less unused capacity.

Chunks of equal length are interchangeable, so the plan is built from a histogram of lengths, whose size depends on
the capacity rather than the corpus. The result is identical to packing all chunks on a single machine. Spark counts
the chunks, ranks them within each length, and uses the rank to look up each chunk's position in the plan.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scanfold.llm.frames import unwrap_row
from scanfold.operators.skew import with_row_numbers
from scanfold.session import materialize, small_batches

_PLAN_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first", "end", "per_sequence", "sequence", "offset")
)


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Return every row with a ``sequence_id``, consecutive from 0, and its ``offset`` in that sequence.

    Each ``length`` must be between 1 and ``capacity``, as in the output of ``tokenize_and_chunk``. Chunks of equal
    length are ordered by row hash, so the result is independent of input order and partitioning. Duplicate rows are
    each packed. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Empty input gives empty output.
    """
    with small_batches(chunks.sparkSession):
        materialized = materialize(
            chunks.select(struct("*").alias("row"), col("length").cast("bigint"))
        )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    ranked = with_row_numbers(
        materialized, ["length", xxhash64(col("row").cast("string"))], "number"
    )
    # Each pattern nearly exhausts the chunks of one length, so the plan's size is also bounded by the capacity.
    plan = broadcast(
        chunks.sparkSession.createDataFrame(_build_packing_plan(histogram, capacity))
    )
    assigned = ranked.join(plan, "length").filter(
        (col("first") <= col("number")) & (col("number") < col("end"))
    )
    index_in_range = col("number") - col("first")
    return unwrap_row(
        assigned,
        sequence_id=col("sequence")
        + call_function("div", index_in_range, col("per_sequence")),
        offset=col("offset") + index_in_range % col("per_sequence") * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks.

    Null and duplicate ids are preserved. Other columns are ignored. Empty input gives empty output.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack a histogram of chunk lengths, yielding each pattern of lengths with the number of sequences that use it."""
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    lengths = sorted(histogram)
    while lengths:
        greedy_pattern = _fill_greedily(remaining_counts, lengths, capacity)
        pattern = (
            _refine_with_best_pair(greedy_pattern, remaining_counts, capacity)
            if greedy_pattern.total() > 1
            else greedy_pattern
        )
        # The pattern repeats only while the swapped-out chunk is still available to the greedy step.
        swapped_out = greedy_pattern - pattern
        repeats = int(
            min(
                (remaining_counts[length] - swapped_out[length]) // count
                for length, count in pattern.items()
            )
        )
        for length, count in pattern.items():
            remaining_counts[length] -= repeats * count
            if not remaining_counts[length]:
                del lengths[bisect.bisect_left(lengths, length)]
        yield pattern, repeats


def _fill_greedily(
    remaining_counts: np.ndarray, lengths: list[int], capacity: int
) -> Counter[int]:
    pattern = Counter()
    free_space = capacity
    end = len(lengths)
    while end := bisect.bisect_right(lengths, free_space, hi=end):
        end -= 1
        pattern[lengths[end]] = min(
            int(remaining_counts[lengths[end]]), free_space // lengths[end]
        )
        free_space -= pattern[lengths[end]] * lengths[end]
    return pattern


def _refine_with_best_pair(
    pattern: Counter[int], remaining_counts: np.ndarray, capacity: int
) -> Counter[int]:
    shortest = min(pattern)
    free_space = (
        capacity - sum(length * count for length, count in pattern.items()) + shortest
    )
    unpacked_counts = remaining_counts.copy()
    unpacked_counts[list(pattern)] -= list(pattern.values())
    lengths = np.flatnonzero(unpacked_counts[:free_space])
    # Pair each length with the longest equal or shorter one that still fits. Pairing with itself requires two chunks.
    partner_indices = (
        np.searchsorted(
            lengths,
            np.minimum(free_space - lengths, lengths - (unpacked_counts[lengths] < 2)),
            "right",
        )
        - 1
    )
    pair_sums = np.where(partner_indices >= 0, lengths + lengths[partner_indices], 0)
    if pair_sums.max(initial=0) <= shortest:
        return pattern
    # Ties go to the most balanced pair, which saves short chunks for later gaps.
    best_idx = pair_sums.argmax()
    return (
        pattern
        - Counter([shortest])
        + Counter([int(lengths[best_idx]), int(lengths[partner_indices[best_idx]])])
    )


def _build_packing_plan(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Map each range ``[first, end)`` of chunk row numbers, ordered by length, to its starting sequence and offset."""
    lengths = sorted(histogram)
    next_row_number = dict(
        zip(lengths, np.cumsum([0, *map(histogram.get, lengths)]).tolist())
    )
    rows, sequence_id = [], 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first, next_row_number[length] = (
                next_row_number[length],
                next_row_number[length] + repeats * count,
            )
            rows.append(
                dict(
                    zip(
                        _PLAN_SCHEMA.names,
                        (
                            length,
                            first,
                            next_row_number[length],
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)
