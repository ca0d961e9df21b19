"""Candidate generation for the similarity join, using an inverted index of segments with cost-based probing.

Every set is indexed by each segment's subset and by that subset's one-deletion neighbourhood. It then probes the
shortest posting lists that the pigeonhole principle allows, looking only for sets of a higher rank. Sets of the same
rank form a *group*, whose members need not be paired with each other.

A long posting list is split into *buckets* (the ``shelf`` column) by set size and by the number of shingles shared
with other groups. These two values bound a pair's similarity, so a probe reads only the buckets that could contain a
match. Copies that are edited too heavily to match most of their cluster therefore skip most of those comparisons.

Sets on the same posting list are first compared by their bitmap *sketches*, in which each shingle flips one bit. The
Hamming distance between two sketches is a lower bound on the number of differing shingles, so near misses are
filtered out before they become candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from scanfold.llm.arrays import offsets
from scanfold.llm.segments import SegmentedSets, SegmentScheme
from scanfold.llm.set_blocks import (
    SetBlock,
    PostingEntries,
    PostingListStats,
    map_with_list_stats,
    decode_node_ids,
)
from scanfold.operators.bloom import maybe_among
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize, materialize_and_clean_up

_ENTRIES_PER_LANE = 1000
_SKETCH_WORDS = 16
# A posting list up to this length is a single bucket. In longer lists, each bucket spans sizes within the factor below.
_SHORT_LIST = 32
_SHELF_STEP = 1.01
_PART_KEY = ["signature", "deleted", "part"]
# A head whose count is below this fraction of the most frequent head's count is treated as a chance collision.
_SHARE_OF_LISTS = 0.2


class _Probes(NamedTuple):
    """Lookups of an ``entry``'s key in one of its posting lists, after cheaper probes prove ``n_proven`` differences."""

    entry: np.ndarray
    in_deleted: np.ndarray
    n_proven: np.ndarray


def find_head_pairs(sets_df: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Pair each ``node`` with up to two ``partner`` sets from the *heads* (top-ranked sets) of the lists it probes.

    The partners are the highest-ranked frequent head and the head with the greatest sum of inverse list lengths.
    This takes two pairs per member for a near-duplicate cluster of any size, and usually connects the cluster.
    """

    def select_heads(
        block: SetBlock,
        entries: PostingEntries,
        list_stats: PostingListStats,
        probes: _Probes,
    ) -> pa.Table:
        def gather_by_probe(whole: np.ndarray, deleted: np.ndarray) -> np.ndarray:
            return np.where(
                probes.in_deleted, deleted[probes.entry], whole[probes.entry]
            )

        hits = {
            "node": block.nodes[entries.row[probes.entry]],
            "head": gather_by_probe(list_stats.top_whole, list_stats.top_deleted),
            "rarity": 1 / gather_by_probe(list_stats.n_whole, list_stats.n_deleted),
        }
        votes = (
            pd.DataFrame(hits)
            .groupby(["node", "head"])["rarity"]
            .agg(["count", "sum"])
            .reset_index()
        )
        frequent = votes[
            votes["count"]
            >= _SHARE_OF_LISTS * votes.groupby("node")["count"].transform("max")
        ]
        best = pd.concat(
            sorted_votes.drop_duplicates("node", keep="last")
            for sorted_votes in (frequent, votes.sort_values("sum"))
        )
        return pa.table(
            {
                "node": best["node"].to_numpy(np.int64),
                "partner": decode_node_ids(best["head"].to_numpy(np.int64)),
            }
        )

    return _map_probes(sets_df, scheme, select_heads, "node long, partner long")


def find_candidate_pairs(sets_df: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return candidate pairs (``node``, ``partner``) that include every match between sets of different ranks."""
    pruned_df = prune_sets(sets_df, scheme)
    return join_posting_lists(build_posting_lists(pruned_df, scheme), pruned_df, scheme)


def build_posting_lists(sets_df: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Materialize the probes for ``prune_sets`` output and the index entries they may hit (null ``n_proven``)."""

    def build_postings(
        block: SetBlock,
        entries: PostingEntries,
        list_stats: PostingListStats,
        probes: _Probes,
    ) -> pa.Table:
        reachable_idx = np.flatnonzero(
            (list_stats.bottom < block.ranks[entries.row]) & (list_stats.n_whole > 0)
        )
        entry_idx = np.concatenate([probes.entry, reachable_idx])
        row_idx = entries.row[entry_idx]
        return pa.table(
            {
                "signature": entries.key[entry_idx],
                "deleted": np.concatenate(
                    [probes.in_deleted, entries.deleted[reachable_idx]]
                ),
                "length": (list_stats.n_whole + list_stats.n_deleted)[entry_idx],
                "node": block.nodes[row_idx],
                "rank": block.ranks[row_idx],
                "size": block.sizes[row_idx],
                "n_shared": block.counts[row_idx],
                "n_proven": pa.concat_arrays(
                    [
                        pa.array(probes.n_proven),
                        pa.nulls(len(reachable_idx), pa.int64()),
                    ]
                ),
            }
        )

    schema = "signature long, deleted boolean, length long, node long, rank long, size long, n_shared long"
    return _map_probes(sets_df, scheme, build_postings, f"{schema}, n_proven long")


def estimate_mean_list_length(postings_df: DataFrame) -> float:
    """Estimate the mean number of entries per probe in ``build_posting_lists`` output if lists are scanned in full."""
    return (
        postings_df.where(col("n_proven").isNotNull()).agg(avg("length")).first()[0]
        or 0.0
    )


def join_posting_lists(
    postings_df: DataFrame,
    sets_df: DataFrame,
    scheme: SegmentScheme,
    reach: int | None = None,
) -> DataFrame:
    """Join probes to index entries and return the pairs (``node``, ``partner``) that may match.

    ``postings_df`` comes from ``build_posting_lists`` and ``sets_df`` from ``prune_sets``. If ``reach`` is set, each
    list is hash-partitioned into parts of about that many entries, and a probe reads only one of them.
    """
    join_keys = [*_PART_KEY, "shelf"]
    set_columns = ["node", "rank", "size", "n_shared", "sketch"]
    n_parts = ceil(col("length") / reach) if reach else lit(1)
    partitioned_df = postings_df.withColumn(
        "part", pmod(xxhash64("node", "signature"), n_parts)
    )

    def add_sketches(df: DataFrame) -> DataFrame:
        return skew_lookup_join(
            df, sets_df.select("node", "sketch"), ["node"], "signature", "inner"
        )

    probes_df, entries_df = _bucket_posting_lists(partitioned_df, scheme)
    probes_df, entries_df = add_sketches(probes_df), add_sketches(
        materialize(maybe_among(entries_df, probes_df, join_keys))
    )

    # Salt long lists on a 2D grid to avoid skew, so that no single task gets all of a list's entries or probes.
    n_salts = ceil(sqrt(col("length") / n_parts / _ENTRIES_PER_LANE))
    own_salt = pmod("node", n_salts)
    all_salts = explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    probes_df = probes_df.select(
        *join_keys,
        own_salt.alias("across"),
        all_salts.alias("down"),
        *set_columns,
        "n_proven",
    )
    entries_df = entries_df.select(
        *join_keys,
        all_salts.alias("across"),
        own_salt.alias("down"),
        struct(*set_columns).alias("to"),
    )

    hamming_distance = sum(
        bit_count(col("sketch")[i].bitwiseXOR(col("to.sketch")[i]))
        for i in range(_SKETCH_WORDS)
    )
    is_candidate = _may_match(col("to"), greatest("n_proven", hamming_distance), scheme)
    # Force a sort-merge join: the stored size of these rows is a poor estimate once they are decoded and replicated.
    candidates_df = probes_df.join(
        entries_df.hint("merge"), [*join_keys, "across", "down"]
    ).where(is_candidate)
    return candidates_df.select("node", col("to.node").alias("partner"))


def prune_sets(sets_df: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Reduce sets to the shingles shared with other groups, add a ``sketch``, and drop sets with too few to match.

    A shingle that no other group has is a guaranteed difference from every possible partner. Deducting it from the
    set's difference budget avoids probing the long posting lists of a template that many documents nearly copy. The
    result can be pruned again after groups have merged.
    """
    numerator, denominator = scheme.threshold.as_integer_ratio()

    def build_shingle_entries(block: SetBlock) -> PostingEntries:
        return PostingEntries(
            block.hashes, block.rows, np.zeros(len(block.hashes), bool)
        )

    def prune_batch(
        batch: pa.RecordBatch, shingles: PostingEntries, list_stats: PostingListStats
    ) -> pa.Table:
        is_shared = list_stats.bottom < list_stats.top_whole
        shared_counts = np.bincount(shingles.row[is_shared], minlength=len(batch))
        shared_shingles = pa.ListArray.from_arrays(
            offsets(shared_counts).astype(np.int32), shingles.key[is_shared]
        )
        base_columns = {name: batch[name] for name in ("block", "node", "rank", "size")}
        shingle_columns = {
            "shingles": shared_shingles,
            "sketch": _build_sketches(
                shingles.key[is_shared], shingles.row[is_shared], len(batch)
            ),
        }
        return pa.table(base_columns | shingle_columns).filter(
            shared_counts * denominator >= batch["size"].to_numpy() * numerator
        )

    schema = "block long, node long, rank long, size long, shingles array<long>, sketch array<long>"
    return materialize_and_clean_up(
        lambda: map_with_list_stats(sets_df, build_shingle_entries, prune_batch, schema)
    )


def _bucket_posting_lists(
    postings_df: DataFrame, scheme: SegmentScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the probes, materialized once per bucket (``shelf``) they read, and the entries with their bucket."""
    is_long = col("length") > _SHORT_LIST
    is_probe = col("n_proven").isNotNull()
    log_bins = (floor(log(_SHELF_STEP, name)) for name in ("size", "n_shared"))
    bucketed_df = postings_df.withColumn(
        "shelf", when(is_long, xxhash64(*log_bins)).otherwise(0)
    )
    probes_df = bucketed_df.where(is_probe)
    entries_df = bucketed_df.where(~is_probe)

    # Bound each bucket's similarity by treating it as a single set with the best-case values of its members.
    bounds = (
        F.max("rank").alias("rank"),
        F.min("size").alias("size"),
        F.max("n_shared").alias("n_shared"),
    )
    buckets_df = (
        entries_df.where(is_long)
        .groupBy(*_PART_KEY, "shelf")
        .agg(struct("shelf", *bounds).alias("best"))
    )
    parts_df = buckets_df.groupBy(*_PART_KEY).agg(collect_list("best").alias("shelves"))
    candidate_buckets = F.filter(
        "shelves", lambda bucket: _may_match(bucket, col("n_proven"), scheme)
    )["shelf"]
    bucket_probes_df = skew_lookup_join(
        probes_df.where(is_long), parts_df, _PART_KEY, "node", "inner"
    ).withColumn("shelf", explode(candidate_buckets))
    return (
        materialize(
            probes_df.where(~is_long).unionByName(bucket_probes_df.drop("shelves"))
        ),
        entries_df,
    )


def _may_match(other: Column, min_differences: Column, scheme: SegmentScheme) -> Column:
    """Return whether a probe may match a higher-ranked ``other``, given a lower bound on differing shared shingles."""
    numerator, denominator = scheme.threshold.as_integer_ratio()
    probe_n_shared = col("n_shared")
    other_n_shared = other["n_shared"]
    twice_max_overlap = least(
        2 * probe_n_shared,
        2 * other_n_shared,
        probe_n_shared + other_n_shared - min_differences,
    )
    meets_threshold = twice_max_overlap * (denominator + numerator) >= 2 * numerator * (
        col("size") + other["size"]
    )
    return (col("rank") < other["rank"]) & meets_threshold


def _build_sketches(
    hashes: np.ndarray, row_idx: np.ndarray, n_sets: int
) -> pa.ListArray:
    words = np.zeros(n_sets * _SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        words,
        row_idx * _SKETCH_WORDS + (hashes >> 6) % _SKETCH_WORDS,
        1 << (hashes & 63),
    )
    return pa.ListArray.from_arrays(
        np.arange(n_sets + 1, dtype=np.int32) * _SKETCH_WORDS, words
    )


def _map_probes(
    sets_df: DataFrame,
    scheme: SegmentScheme,
    task: Callable[[SetBlock, PostingEntries, PostingListStats, _Probes], pa.Table],
    schema: str,
) -> DataFrame:
    """Index all sets, allocate their probes, and materialize the result of applying ``task`` to each block."""

    def segment_block(block: SetBlock) -> SegmentedSets:
        return scheme.cut(block.hashes.view(np.uint64), block.counts, block.sizes)

    def build_index_entries(block: SetBlock) -> PostingEntries:
        segmented = segment_block(block)
        segment_idx = np.concatenate([np.arange(len(segmented.cut)), segmented.segment])
        signatures = np.concatenate([segmented.signature, segmented.deletions()])
        return PostingEntries(
            signatures,
            segmented.row[segmented.cut[segment_idx]],
            np.arange(len(segment_idx)) >= len(segmented.cut),
        )

    def probe_batch(
        batch: pa.RecordBatch, entries: PostingEntries, list_stats: PostingListStats
    ) -> pa.Table:
        block = SetBlock.of(batch)
        return task(
            block,
            entries,
            list_stats,
            _allocate_probes(block, segment_block(block), entries, list_stats),
        )

    return materialize_and_clean_up(
        lambda: map_with_list_stats(sets_df, build_index_entries, probe_batch, schema)
    )


def _allocate_probes(
    block: SetBlock,
    segmented: SegmentedSets,
    entries: PostingEntries,
    list_stats: PostingListStats,
) -> _Probes:
    """Choose the posting lists that each set probes. ``entries`` holds all segments, followed by all deletions.

    Each segment has two probe steps: the first finds sets that match the segment exactly, and the second adds those
    that differ by one shingle. Every step proves one more difference from the sets it doesn't find, so budget + 1
    steps find all similar sets. A step's cost is the length of its lists, and the cheapest steps are selected. Lists
    with no higher-ranked set cannot yield candidates, so they cost nothing and are skipped.
    """
    ranks = block.ranks[entries.row]
    n_segments = len(segmented.cut)
    whole_idx = np.flatnonzero(list_stats.top_whole > ranks)
    deleted_idx = np.flatnonzero((list_stats.top_deleted > ranks)[:n_segments])
    segment_idx = np.concatenate([np.arange(n_segments), segmented.segment])
    step_idx = np.concatenate(
        [2 * segment_idx[whole_idx] + entries.deleted[whole_idx], 2 * deleted_idx + 1]
    )
    list_lengths = np.concatenate(
        [list_stats.n_whole[whole_idx], list_stats.n_deleted[deleted_idx]]
    )

    first_cost, second_cost = (
        np.bincount(step_idx, list_lengths, minlength=2 * n_segments).reshape(-1, 2).T
    )
    # The second step depends on the first, so average their costs when the second is cheaper.
    mean_cost = (first_cost + second_cost) / 2
    costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    ).ravel()
    segmentation_idx = np.repeat(segmented.cut, 2)
    n_proven = np.empty(len(costs), np.int64)
    n_proven[np.lexsort((costs, segmentation_idx))] = (
        np.arange(len(costs)) - 2 * offsets(segmented.n_segments)[segmentation_idx]
    )

    remaining_budget = segmented.budget - (block.sizes - block.counts)[segmented.row]
    selected_idx = np.flatnonzero(
        n_proven[step_idx] <= remaining_budget[segmentation_idx[step_idx]]
    )
    return _Probes(
        np.concatenate([whole_idx, deleted_idx])[selected_idx],
        selected_idx >= len(whole_idx),
        n_proven[step_idx[selected_idx]],
    )
