"""Prefilter near-duplicate candidates by counting the segments each shingle set shares with other sets.

A set matches a similar set on all of its non-empty segments, up to its mismatch budget. A set that shares fewer
segments than that with the rest of the corpus cannot have a near-duplicate and is pruned (``is_open`` is false).
This rules out nearly all documents without generating any candidate pairs.

There is roughly one signature for every two words in the corpus, too many to shuffle as individual rows. Each task
buffers a million at a time, deduplicates them to avoid hot keys, and emits one packed signature row per bucket. The
shuffle's bucket count is capped by the session's partition count. If a bucket wouldn't fit in memory, its task splits
it into sub-buckets, which Spark sorts on that task's local disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scanfold.llm.arrays import (
    map_batches,
    offsets,
    find_run_starts,
    slice_by_label,
    slice_by_text_bytes,
)
from scanfold.llm.segments import SegmentScheme, build_shingle_sets

# Union schema for four row types: packed ``signatures`` with their ``holders`` (set IDs), set metadata, the number of
# shared segments ``needed`` for a match, and a ``shared`` count. ``side`` (band parity) distinguishes a set's two bands.
_ROWS = pa.schema(
    {
        "bucket": pa.int64(),
        "signatures": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int64()),
        "holder": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "min_hash": pa.int64(),
        "side": pa.int8(),
        "needed": pa.int64(),
        "shared": pa.int64(),
    }
)
# Sentinel holder ID for a signature already known to occur in multiple sets.
_SEVERAL = 0
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_SIGNATURES_AT_ONCE = 1_000_000
_FAN_OUT = 256


def prefilter_texts(
    texts_df: DataFrame, scheme: SegmentScheme, n_bytes: int
) -> DataFrame:
    """Return one row per distinct ``digest``, with its shingle set's ``size``, ``min_hash`` and ``is_open`` flag.

    ``is_open`` is true for every set that has a near-duplicate. ``n_bytes`` is the approximate total size of ``text``.
    """
    spark = texts_df.sparkSession
    schema = from_arrow_schema(_ROWS)
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks, *sub_bucket_counts = plan_bucket_counts(n_bytes, cores, partitions)
    keyed_df = texts_df.select("digest", xxhash64("digest").alias("holder"), "text")
    scattered_df = map_batches(
        keyed_df, _scatter_signatures, schema, scheme=scheme, n_buckets=n_tasks
    )
    bucketed_df = scattered_df.repartitionById(n_tasks, col("bucket").cast("int"))
    for n_buckets in sub_bucket_counts:
        bucketed_df = map_batches(
            bucketed_df, _combine_and_bucket, schema, n_buckets=n_buckets
        ).sortWithinPartitions("bucket")

    def meets_threshold(side: int) -> Column:
        shared, needed = (
            when(col("side") == side, col(name)) for name in ("shared", "needed")
        )
        return (coalesce(F.sum(shared), lit(0)) >= F.min(needed)).eqNullSafe(True)

    set_metadata = when(col("digest").isNotNull(), struct("digest", "size", "min_hash"))
    grouped_by_holder = map_batches(bucketed_df, _reduce_buckets, schema).groupBy(
        "holder"
    )
    flagged_df = grouped_by_holder.agg(
        collect_set(set_metadata).alias("sets"),
        (meets_threshold(0) | meets_threshold(1)).alias("is_open"),
    )
    return flagged_df.select(inline("sets"), "is_open")


def plan_bucket_counts(n_bytes: int, cores: int, partitions: int) -> list[int]:
    """Return the bucket count for the shuffle, followed by the count after each task-local re-bucketing pass."""
    target_buckets = max(cores, n_bytes // _TEXT_BYTES_PER_BUCKET)
    counts = [min(target_buckets, max(cores, partitions))]
    while counts[-1] < target_buckets:
        counts.append(
            counts[-1] * min(math.ceil(target_buckets / counts[-1]), _FAN_OUT)
        )
    return counts


def _scatter_signatures(
    batches: Iterable[pa.RecordBatch], scheme: SegmentScheme, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[pa.RecordBatch]:
        for raw_batch in slice_by_text_bytes(batches):
            batch = raw_batch.take(
                pc.index_in(raw_batch["digest"].unique(), raw_batch["digest"])
            )
            (hashes, sizes), holders = (
                build_shingle_sets(batch["text"], scheme.width),
                batch["holder"].to_numpy(),
            )
            min_hashes = np.append(hashes.view(np.int64), 0)[offsets(sizes)[:-1]]
            yield _rows(
                bucket=holders % n_buckets,
                holder=holders,
                digest=batch["digest"],
                size=sizes,
                min_hash=np.where(sizes > 0, min_hashes, 0),
            )
            segmentations = scheme.cut(hashes, sizes, sizes)
            segmentation_idx = segmentations.cut[segmentations.filled]
            holders = holders[segmentations.row]
            side = segmentations.band & 1
            min_shared = (
                np.bincount(segmentation_idx, minlength=len(side))
                - segmentations.budget
            )
            yield _rows(
                bucket=holders % n_buckets, holder=holders, side=side, needed=min_shared
            )
            yield _pack_signature_rows(
                np.zeros(len(segmentation_idx), np.int8),
                segmentations.signature[segmentations.filled] << 1
                | side[segmentation_idx],
                holders[segmentation_idx],
            )

    return _combine_and_bucket(generate_rows(), n_buckets)


def _combine_and_bucket(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count shared signatures in a bounded in-memory buffer, then repack the deduplicated signatures by bucket."""

    def flush(signature_batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, signatures, holders = _count_shared_signatures(signature_batches)
        yield _rows(bucket=counts["holder"] % n_buckets, **counts)
        buckets = ((signatures >> 1) % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        yield _pack_signature_rows(buckets[order], signatures[order], holders[order])

    buffer, n_buffered = [], 0
    for batch in batches:
        signature_rows, other_rows = _split_signature_rows(batch)
        yield other_rows
        if len(signature_rows):
            buffer.append(signature_rows)
            n_buffered += len(signature_rows["signatures"].flatten())
        if n_buffered >= _SIGNATURES_AT_ONCE:
            yield from flush(buffer)
            n_buffered = 0
    if buffer:
        yield from flush(buffer)


def _reduce_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shared signatures one complete bucket at a time."""
    buffer = []
    for batch in batches:
        signature_rows, other_rows = _split_signature_rows(batch)
        yield other_rows
        for bucket_rows in slice_by_label(
            signature_rows, signature_rows["bucket"].to_numpy()
        ):
            if buffer and buffer[0]["bucket"][0] != bucket_rows["bucket"][0]:
                yield _rows(**_count_shared_signatures(buffer)[0])
            buffer.append(bucket_rows)
    if buffer:
        yield _rows(**_count_shared_signatures(buffer)[0])


def _count_shared_signatures(
    signature_batches: list[pa.RecordBatch],
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Count shared signatures per holder and deduplicate the signatures. Clears the input list to free memory."""
    signatures, holders = (
        np.concatenate(
            [batch[name].flatten().to_numpy() for batch in signature_batches]
        )
        for name in ("signatures", "holders")
    )
    signature_batches.clear()
    order = np.argsort(signatures)
    run_lengths = np.diff(find_run_starts(signatures[order]), append=len(order))
    duplicate_idx = order[np.repeat(run_lengths > 1, run_lengths)]
    run_lengths = run_lengths[run_lengths > 1]
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    duplicate_idx = duplicate_idx[np.lexsort((holders[duplicate_idx], run_ids))]

    holder_starts = find_run_starts(run_ids, holders[duplicate_idx])
    is_shared = np.bincount(run_ids[holder_starts], minlength=len(run_lengths)) > 1
    shared_idx = duplicate_idx[holder_starts[is_shared[run_ids[holder_starts]]]]
    shared_idx = shared_idx[holders[shared_idx] != _SEVERAL]
    shared_table = pa.table(
        {"holder": holders[shared_idx], "side": signatures[shared_idx] & 1}
    )
    counts_table = shared_table.group_by(
        ["holder", "side"], use_threads=False
    ).aggregate([([], "count_all")])
    counts = {name: counts_table[name].to_numpy() for name in ("holder", "side")} | {
        "shared": counts_table["count_all"].to_numpy()
    }

    first_idx = duplicate_idx[offsets(run_lengths)[:-1]]
    holders[first_idx[is_shared]] = _SEVERAL
    keep_mask = np.ones(len(signatures), bool)
    keep_mask[duplicate_idx], keep_mask[first_idx] = False, True
    return counts, signatures[keep_mask], holders[keep_mask]


def _split_signature_rows(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into packed signature rows and all other rows."""
    return batch.filter(batch["signatures"].is_valid()), batch.filter(
        batch["signatures"].is_null()
    ).cast(_ROWS)


def _pack_signature_rows(
    buckets: np.ndarray, signatures: np.ndarray, holders: np.ndarray
) -> pa.RecordBatch:
    starts = find_run_starts(buckets)
    list_offsets = np.append(starts, len(buckets)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(list_offsets, values)
        for values in (signatures, holders)
    )
    return _rows(
        bucket=buckets[starts], **dict(zip(("signatures", "holders"), list_arrays))
    )


def _rows(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        pa.array(columns.get(field.name, pa.nulls(n_rows, field.type))).cast(field.type)
        for field in _ROWS
    ]
    return pa.record_batch(arrays, schema=_ROWS)
