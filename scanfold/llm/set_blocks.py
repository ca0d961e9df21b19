"""Group similar shingle sets into blocks and compute corpus-wide posting list statistics for each block's keys.

For every shingle and index entry, the similarity join needs the number of sets containing it and their ranks.
One row per occurrence would dominate the join's shuffle, and heavily duplicated texts would create hot keys. Sets
are therefore sorted by minimum hash, which similar sets tend to share, and split into *blocks* of bounded size.
Each block emits one partial aggregate per key and receives global totals only for keys shared with other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, shiftleft, xxhash64

from scanfold.llm.arrays import map_batches, offsets, slice_by_label
from scanfold.llm.segments import build_shingle_sets
from scanfold.operators.skew import with_row_numbers
from scanfold.session import materialize

# A rank packs a weight into the high bits and a node id into the low bits, so it uniquely identifies its set.
_NODE_BITS = 44
_SETS_PER_BLOCK = 128
_SHINGLES_PER_BLOCK = 100_000


class SetBlock(NamedTuple):
    """A block of sets. ``counts`` is each set's number of ``hashes``, which is less than its size if it was trimmed."""

    nodes: np.ndarray
    ranks: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, sets: pa.RecordBatch) -> SetBlock:
        """Build a block from a batch of ``shingle_texts`` output rows."""
        shingles = sets["shingles"]
        metadata = (sets[name].to_numpy() for name in ("node", "rank", "size"))
        return cls(
            *metadata,
            shingles.value_lengths().to_numpy().astype(np.int64),
            shingles.flatten().to_numpy(),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class PostingEntries(NamedTuple):
    """Index entries. Each adds the set at ``row`` of its block to the whole or ``deleted`` posting list of ``key``."""

    key: np.ndarray
    row: np.ndarray
    deleted: np.ndarray


class PostingListStats(NamedTuple):
    """Per entry, the length and maximum rank of each of its key's two posting lists, and the minimum rank of both."""

    n_whole: np.ndarray
    n_deleted: np.ndarray
    top_whole: np.ndarray
    top_deleted: np.ndarray
    bottom: np.ndarray


_TOTALS = dict(zip(PostingListStats._fields, (F.sum, F.sum, F.max, F.max, F.min)))


def encode_rank(weight: Column, node: Column) -> Column:
    """Pack a small ``weight`` and a ``node`` id into one integer that sorts by weight and then by node."""
    return shiftleft(weight.cast("bigint"), _NODE_BITS) + node


def decode_node_ids(ranks: np.ndarray) -> np.ndarray:
    """Extract the node ids from packed ranks."""
    return ranks % 2**_NODE_BITS


def assign_node_ids(sets: DataFrame) -> DataFrame:
    """Assign a ``node`` id and a ``block`` to each ``digest``, based on its ``min_hash`` and ``size``."""
    numbered = with_row_numbers(
        sets.select("digest", "size", "min_hash"), ["min_hash", "digest"], "node"
    )
    bucket = col("node") - col("node") % _SETS_PER_BLOCK
    shingle_offset = F.sum("size").over(
        Window.partitionBy(bucket).orderBy("node")
    ) - col("size")
    return numbered.select(
        "digest",
        "node",
        xxhash64(bucket, floor(shingle_offset / _SHINGLES_PER_BLOCK)).alias("block"),
    )


def shingle_texts(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``block`` and ``node`` with the hashed ``shingles`` of its ``text``, their ``size`` and a ``rank``.

    Edited copies of a text may all be similar to the original but not to each other. A set therefore ranks higher
    the more of its shingles are shared by most related sets in the block, and the fewer other shingles it has.
    """

    def shingle_block(block: pa.Table) -> pa.Table:
        hashes, sizes = build_shingle_sets(block["text"].combine_chunks(), width)
        bounds = offsets(sizes)
        shingle_ids = pd.factorize(hashes)[0]
        doc_freq = np.bincount(shingle_ids)[shingle_ids]
        mean_doc_freq = np.repeat(np.add.reduceat(doc_freq, bounds[:-1]) / sizes, sizes)
        centrality = np.add.reduceat(
            np.where(2 * doc_freq > mean_doc_freq + 1, 1, -1), bounds[:-1]
        )
        ranks = (
            centrality.clip(0, 2 ** (63 - _NODE_BITS) - 1) << _NODE_BITS
            | block["node"].to_numpy()
        )
        shingles = pa.ListArray.from_arrays(
            bounds.astype(np.int32), hashes.view(np.int64)
        )
        id_columns = {name: block[name] for name in ("block", "node")}
        return pa.table(
            id_columns | {"rank": ranks, "size": sizes, "shingles": shingles}
        )

    blocks = texts.select("block", "node", "text").groupBy("block")
    return blocks.applyInArrow(
        shingle_block,
        "block long, node long, rank long, size long, shingles array<long>",
    )


def map_with_list_stats(
    sets: DataFrame,
    build_entries: Callable[[SetBlock], PostingEntries],
    func: Callable[[pa.RecordBatch, PostingEntries, PostingListStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of the materialized ``sets``, with its entries and their global posting list stats."""

    def compute_partial_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A block split across batches emits a key once per chunk, and the chunks are merged like separate blocks.
        for chunk in (
            group
            for batch in batches
            for group in slice_by_label(batch, batch["block"].to_numpy())
        ):
            block = SetBlock.of(chunk)
            keys, _, stats = _aggregate_list_stats(build_entries(block), block)
            key_columns = {
                "block": np.full(len(keys), chunk["block"][0].as_py()),
                "key": keys,
            }
            yield pa.record_batch(
                key_columns | dict(zip(PostingListStats._fields, stats))
            )

    def process_block(rows: pa.Table, shared_stats: pa.Table) -> pa.Table:
        (batch,) = rows.combine_chunks().to_batches()
        entries = build_entries(block := SetBlock.of(batch))
        keys, key_indices, stats = _aggregate_list_stats(entries, block)
        shared_indices = pd.Index(keys).get_indexer(shared_stats["key"].to_numpy())
        stats[:, shared_indices] = [
            shared_stats[name].to_numpy() for name in PostingListStats._fields
        ]
        return func(batch, entries, PostingListStats(*stats[:, key_indices]))

    partial_stats = map_batches(
        sets,
        compute_partial_stats,
        ", ".join(f"{name} long" for name in ("block", "key", *_TOTALS)),
    )
    # Skew stays low in this shuffle: even a key present in every set is only one of each block's many rows.
    key_window = Window.partitionBy("key")
    total_columns = (
        aggregate(name).over(key_window).alias(name)
        for name, aggregate in _TOTALS.items()
    )
    totals = partial_stats.select(
        "block", "key", count("*").over(key_window).alias("n"), *total_columns
    )
    shared_stats = materialize(totals.where(col("n") > 1).drop("n"))
    return (
        sets.groupBy("block")
        .cogroup(shared_stats.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _aggregate_list_stats(
    entries: PostingEntries, block: SetBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each entry's key index, and per-key stats with one row per ``PostingListStats`` field."""
    key_indices, keys = pd.factorize(entries.key)
    list_ids = key_indices + len(keys) * entries.deleted
    ranks = block.ranks[entries.row]
    max_ranks = np.full(2 * len(keys), -1)
    min_ranks = np.full(len(keys), np.iinfo(np.int64).max)
    np.maximum.at(max_ranks, list_ids, ranks)
    np.minimum.at(min_ranks, key_indices, ranks)
    return (
        keys,
        key_indices,
        np.concatenate(
            [np.bincount(list_ids, minlength=len(max_ranks)), max_ranks, min_ranks]
        ).reshape(-1, len(keys)),
    )
