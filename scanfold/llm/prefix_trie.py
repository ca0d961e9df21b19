"""A prefix trie over conversations, for finding shared leading turns and the tokens that sharing them would save.

Turns are hashed map-side, so no text is shuffled. Each conversation is split into *blocks* of a few turns, and each
block is keyed by the digests of all blocks up to and including it. A single aggregation on that key groups
conversations at every depth. A block whose first turn is unique among its siblings expands to a linear chain of nodes.
Only sibling blocks that share a first turn and then diverge are regrouped turn by turn.

Subtree totals need no traversal either. A node's *members* are the conversations that pass through it, and its *owner*
is the member with the lowest ``conv_id``. A conversation therefore shares a prefix with lower-id conversations and owns
all its remaining nodes, so a subtree total is a sum over the members of the subtree's root.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    greatest,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from scanfold.functions.columns import ColumnOrName, column, join_sorted_numbers, total
from scanfold.llm.frames import record
from scanfold.operators.skew import skew_lookup_join, with_running_sums
from scanfold.session import materialize

BLOCK_TURNS = 4

# Block hashes are summed in four 32-bit lanes so that the running sums don't overflow.
_LANES = [f"lane_{number}" for number in range(4)]
# ``stem`` is the key of the node preceding a block, and ``tip`` is the key of the block's last node.
_BLOCK = ["stem", "tip", "steps"]
_NODE = ["node", "parent", "depth", "digest", "tokens", "tokens_before"]

# Aggregate functions by column name. Each must give the same result when reapplied to partial aggregates.
Measures = dict[str, Callable[[str], Column]]


class Trie(NamedTuple):
    """A trie with one node per distinct prefix of turns, rooted at ``depth`` 0, plus each conversation's end node.

    ``nodes`` has the 128-bit keys ``node`` and ``parent``, the ``digest`` and ``tokens`` of the node's last turn, and:

    - ``conv_id`` and ``parent_conv_id``: the lowest member id of the node and of its parent;
    - ``n_convs`` and ``n_children``: the number of conversations with this prefix and the number of child nodes;
    - ``n_leaves``: the number of leaves in its subtree, including the node itself;
    - ``saved_tokens``: the tokens in its subtree that don't need to be stored or recomputed for another member.

    ``conversations`` has every ``conv_id`` with its last ``node``, ``n_turns``, ``n_tokens``, the ``shared_turns``
    and ``shared_tokens`` of the prefix it shares with a lower-id conversation, and ``is_redundant``: whether it is a
    strict prefix of another conversation or a duplicate of one with a lower id.

    A node's key depends only on its turns, their tokens and ``block_turns``, so keys are stable across tries.
    """

    nodes: DataFrame
    conversations: DataFrame
    block_turns: int = BLOCK_TURNS


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: ColumnOrName | None = None,
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``, scanning them once.

    Two turns are equal if their role and text match, with nulls treated as empty strings. ``tokens`` is a turn's size
    (its length in code points by default) and must be the same for equal turns. Ids in ``conversations`` are members
    of the root even if they have no turns. ``block_turns`` affects only performance and the node keys.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A duplicate row counts as an additional
    turn, and rows with a null ``conv_id`` are dropped. Texts and conversations may have any length. Other columns are
    ignored. If there are no conversations, the trie is empty and has no root.
    """
    if block_turns < 1:
        raise ValueError("a block must hold at least one turn")
    blocks = materialize(
        _group_into_blocks(_hash_turns(turns, conversations, tokens), block_turns)
    )
    sibling_counts = blocks.groupBy(_first_turn_key().alias("opening")).agg(
        count_distinct("tip").alias("n_siblings")
    )
    diverging = materialize(sibling_counts.filter(col("n_siblings") > 1))

    owner_stats = _summarize_owned_nodes(
        _nodes(blocks, diverging, {"conv_id": F.min, "n_turns": F.max})
    )
    members = skew_lookup_join(
        blocks, materialize(owner_stats), ["conv_id"], shiftright("block", 10)
    ).withColumns(
        {
            "n_convs": lit(1),
            "n_leaves": coalesce("n_leaves", lit(0)),
            "shared_turns": coalesce("shared_turns", "n_turns"),
            "shared_tokens": coalesce("shared_tokens", "n_tokens"),
        }
    )
    owner_measures = dict.fromkeys(
        ["n_turns", "shared_turns", "shared_tokens"],
        lambda name: min_by(name, "conv_id"),
    )
    measures = {
        "conv_id": F.min,
        "n_convs": F.sum,
        "n_leaves": F.sum,
        "all_shared": F.sum,
    } | owner_measures
    nodes = materialize(
        _nodes(
            members.withColumn("all_shared", col("shared_tokens")), diverging, measures
        )
    )

    end_nodes = members.filter(element_at("steps", -1)["depth"] == col("n_turns"))
    size_cols = "n_turns", "n_tokens", "shared_turns", "shared_tokens"
    end_nodes = end_nodes.select(
        "conv_id",
        col("tip").alias("node"),
        *size_cols,
        (col("n_leaves") == 0).alias("is_redundant"),
    )
    return Trie(_with_branch_links(nodes), end_nodes, block_turns)


def find_longest_prefixes(
    trie: Trie, turns: DataFrame, tokens: ColumnOrName | None = None
) -> DataFrame:
    """Find each conversation's longest prefix match in ``trie``, to measure prefix cache savings or overlap.

    Returns each ``conv_id`` with its ``n_turns`` and ``n_tokens``, the deepest matching ``node``, and the
    ``shared_turns`` and ``shared_tokens`` up to that node. Whole blocks are looked up first, then the individual turns
    of the block where the conversation diverges from the trie. ``tokens`` must be computed as it was for the trie.

    Rows are handled as in ``build_trie``, and ids may overlap with the trie's. If the trie is empty, ``node`` is null.
    """
    known_nodes = materialize(trie.nodes.select("node")).withColumn(
        "is_known", lit(True)
    )
    conv_cols = ["conv_id", "n_turns", "n_tokens"]
    is_known = col("is_known").isNotNull()

    def find_first_mismatch(
        df: DataFrame, join_key: str, position: Column
    ) -> DataFrame:
        """Return each conversation's first row whose key is not in the trie, or its last row if all keys match."""
        joined = skew_lookup_join(
            df, known_nodes.withColumnRenamed("node", join_key), [join_key], "conv_id"
        )
        sort_key = struct(is_known, when(is_known, -position).otherwise(position))
        return materialize(
            joined.groupBy("conv_id")
            .agg(min_by(struct("*"), sort_key).alias("row"))
            .select("row.*")
        )

    boundary_blocks = find_first_mismatch(
        materialize(
            _group_into_blocks(_hash_turns(turns, None, tokens), trie.block_turns)
        ),
        "tip",
        col("block"),
    )
    boundary_turns = find_first_mismatch(
        boundary_blocks.select(*conv_cols, inline(_build_block_nodes())),
        "node",
        col("depth"),
    )
    return boundary_turns.select(
        *conv_cols,
        when(is_known, col("node")).when(col("depth") > 0, col("parent")).alias("node"),
        greatest(col("depth") - (~is_known).cast("int"), lit(0)).alias("shared_turns"),
        (col("tokens_before") + col("tokens") * is_known.cast("int")).alias(
            "shared_tokens"
        ),
    )


def with_texts(trie: Trie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn: the corpus with shared turns stored once.

    Both columns are null for the root. Nulls in the source turns become empty strings.
    """
    turn_texts = turns.select(
        "conv_id",
        _turn_digest().alias("digest"),
        *map(_coalesce_empty, ("role", "text")),
    ).distinct()
    return skew_lookup_join(trie.nodes, turn_texts, ["conv_id", "digest"], "node")


def drop_redundant_conversations(turns: DataFrame, trie: Trie) -> DataFrame:
    """Drop conversations that duplicate a lower-id one or are a strict prefix of another, preserving all columns."""
    kept_ids = trie.conversations.filter(~col("is_redundant")).select("conv_id")
    wrapped_turns = turns.select("conv_id", struct("*").alias("row"))
    return skew_lookup_join(
        wrapped_turns, kept_ids, ["conv_id"], "row.turn", "left_semi"
    ).select("row.*")


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the conversations ending at each, for comparing runs.

    The checksum covers their decimal ids, sorted ascending and comma-separated. SHA-256 can't be parallelized, so the
    ids are concatenated in small buckets across the cluster, and each node's buckets are then hashed incrementally in
    constant memory.
    """
    buckets = trie.conversations.groupBy("node", shiftright("conv_id", 12).alias("run"))
    id_lists = buckets.agg(
        join_sorted_numbers(collect_list("conv_id")).cast("binary").alias("ids")
    )
    sorted_id_lists = id_lists.repartition("node").sortWithinPartitions("node", "run")
    digests = sorted_id_lists.mapInArrow(
        _compute_end_digests, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _hash_turns(
    turns: DataFrame, conversations: DataFrame | None, tokens: ColumnOrName | None
) -> DataFrame:
    """Return the hashed turns, plus a root row per conversation that sorts first and holds its totals."""
    token_count = coalesce(
        (length("text") if tokens is None else column(tokens)).cast("bigint"), lit(0)
    )
    hashed = turns.select(
        "conv_id", "turn", _turn_digest().alias("digest"), token_count.alias("tokens")
    )
    turn_steps = all_rows = materialize(hashed).withColumn("step", lit(1))
    if conversations is not None:
        all_rows = turn_steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    roots = all_rows.groupBy("conv_id").agg(
        count("step").alias("all_turns"), total("tokens").alias("all_tokens")
    )
    steps = turn_steps.unionByName(roots, allowMissingColumns=True).filter(
        col("conv_id").isNotNull()
    )
    return steps.fillna(0, ["step", "tokens", "all_turns", "all_tokens"])


def _group_into_blocks(steps: DataFrame, block_turns: int) -> DataFrame:
    """Return one row per conversation and block. The root forms its own block."""
    running_sums = {
        "depth": "step",
        "tokens_so_far": "tokens",
        "n_turns": "all_turns",
        "n_tokens": "all_tokens",
    }
    cumulative_steps = with_running_sums(
        steps, ["conv_id"], ["step", "turn", "digest"], **running_sums
    )
    step = struct(
        "depth",
        "digest",
        "tokens",
        (col("tokens_so_far") - col("tokens")).alias("tokens_before"),
    )
    block_number = ceil(col("depth") / block_turns).alias("block")
    blocks = cumulative_steps.groupBy(
        "conv_id", "n_turns", "n_tokens", block_number
    ).agg(sort_array(collect_list(step)).alias("steps"))
    # A block's hash includes its depths, so a running sum of hashes also encodes their order without iteration.
    lane_hashes = {
        lane: shiftright(xxhash64(lit(lane), "steps"), 32) for lane in _LANES
    }
    cumulative_blocks = with_running_sums(
        blocks, ["conv_id"], ["block"], source=steps, **lane_hashes
    )
    stem = _hash_key(
        array(*(col(lane) - lane_hashes[lane] for lane in _LANES)).cast("string")
    )
    is_partial_block = element_at("steps", -1)["depth"] % block_turns != 0
    tip = when(is_partial_block, _intra_block_key(stem, col("steps"))).otherwise(
        _hash_key(array(*_LANES).cast("string"))
    )
    return cumulative_blocks.withColumns({"stem": stem, "tip": tip}).drop(*_LANES)


def _nodes(members: DataFrame, diverging: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate ``measures`` over each node's members: first by block, then by turn where sibling blocks diverge."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    block_groups = (
        members.groupBy(*_BLOCK)
        .agg(*agg_exprs)
        .withColumn("opening", _first_turn_key())
    )
    block_groups = skew_lookup_join(block_groups, diverging, ["opening"], "tip")
    turns = block_groups.select(
        col("n_siblings").isNull().alias("is_chain"),
        inline(_build_block_nodes()),
        *measures,
    )
    regrouped = turns.filter(~col("is_chain")).groupBy(*_NODE).agg(*agg_exprs)
    return turns.filter("is_chain").drop("is_chain").unionByName(regrouped)


def _build_block_nodes() -> Column:
    def build_key(n_steps: Column) -> Column:
        inner_key = _intra_block_key(col("stem"), F.slice("steps", 1, n_steps))
        return (
            when(n_steps == 0, col("stem"))
            .when(n_steps == size("steps"), col("tip"))
            .otherwise(inner_key)
        )

    def build_node(step: Column, i: Column) -> Column:
        return record(
            node=build_key(i + 1),
            parent=build_key(i),
            **{name: step[name] for name in _NODE[2:]},
        )

    return transform("steps", build_node)


def _summarize_owned_nodes(nodes: DataFrame) -> DataFrame:
    """For each owner, return the size of the prefix before its first owned node and whether its last node is a leaf."""
    return nodes.groupBy("conv_id").agg(
        greatest(F.min("depth") - 1, lit(0)).alias("shared_turns"),
        F.min("tokens_before").alias("shared_tokens"),
        count_if(col("depth") == col("n_turns")).alias("n_leaves"),
    )


def _with_branch_links(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, ``n_children`` and ``saved_tokens`` by joining branch points with their branches.

    Every other node has the same owner as its parent and at most one child, so it skips the shuffle.
    """
    depth = col("depth")
    is_shared = col("n_convs") > 1
    is_first_owned = depth == col("shared_turns") + 1
    parent_owners = nodes.filter(is_shared).select(
        col("node").alias("parent"), col("conv_id").alias("above")
    )
    branch_counts = (
        nodes.filter(is_first_owned)
        .groupBy(col("parent").alias("node"))
        .agg(count("*").alias("n_offshoots"))
    )
    needs_join = is_first_owned | is_shared | (depth == 0)
    branch_nodes = skew_lookup_join(
        nodes.filter(needs_join), parent_owners, ["parent"], "node"
    ).join(branch_counts, "node", "left")
    has_owned_child = (depth > 0) & (col("n_turns") > depth)
    shared_outside_subtree = col("shared_tokens") + (col("n_convs") - 1) * col(
        "tokens_before"
    )
    return branch_nodes.unionByName(
        nodes.filter(~needs_join), allowMissingColumns=True
    ).select(
        "conv_id",
        "depth",
        when(depth > 0, coalesce("above", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        (coalesce("n_offshoots", lit(0)) + has_owned_child.cast("bigint")).alias(
            "n_children"
        ),
        "n_leaves",
        (col("all_shared") - shared_outside_subtree).alias("saved_tokens"),
        "tokens",
        "digest",
        "node",
        when(depth > 0, col("parent")).alias("parent"),
    )


def _compute_end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_buckets(buckets: Iterator[tuple[bytes, bytes]]) -> str:
        checksum = hashlib.sha256(next(buckets)[1])
        for _, ids in buckets:
            checksum.update(b"," + ids)
        return checksum.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (node, hash_buckets(buckets))
        for node, buckets in itertools.groupby(rows, key=lambda row: row[0])
    )
    while output_rows := list(itertools.islice(digests, 10_000)):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), names=["node", "ends_sha256"]
        )


def _first_turn_key() -> Column:
    """Return a key shared by sibling blocks with the same first turn. A collision only causes extra regrouping."""
    return xxhash64("stem", col("steps")[0]["digest"])


def _turn_digest() -> Column:
    role = _coalesce_empty("role")
    text = _coalesce_empty("text")
    return _hash_key(concat_ws(":", octet_length(role).cast("string"), role, text))


def _coalesce_empty(name: str) -> Column:
    return coalesce(name, lit("")).alias(name)


def _intra_block_key(stem: Column, steps: Column) -> Column:
    """Return the key of a node inside a block, as opposed to one at the end of a full block."""
    return _hash_key(
        aggregate(steps["digest"], stem, lambda acc, digest: concat(acc, digest))
    )


def _hash_key(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))
