"""Test the conversation prefix trie against a pure Python reference. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, size, split

from scanfold.llm import prefix_trie
from scanfold.llm.prefix_trie import (
    build_trie,
    drop_redundant_conversations,
    find_longest_prefixes,
    with_end_digests,
    with_texts,
)
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            (len(ids) - 1) * len(node[-1][1]) if node else 0
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return sort_rows(rows)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def conversations_to_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def collect_nodes(trie):
    return to_sorted_tuples(with_end_digests(trie), *COLUMNS)


def make_branching_conversations(seed: int, count: int) -> dict[int, list]:
    """Generate conversations that each extend a random prefix of an earlier one, using a small set of turns."""
    rng, conversations = random.Random(seed), [[]]
    turn_pool = [
        ("user", "a"),
        ("assistant", "a"),
        ("user", "né😀"),
        ("us", "era"),
        ("user", ""),
    ]
    for _ in range(count - 1):
        conversations.append(
            rng.choice(conversations)[: rng.randrange(14)]
            + rng.choices(turn_pool, k=rng.randrange(7))
        )
    return dict(zip(rng.sample(range(-9000, 9000), count), conversations))


@pytest.mark.parametrize("block_turns", [1, 4, 50])
def test_trie_is_independent_of_block_size(spark, block_turns):
    conversations = make_branching_conversations(block_turns, 300)
    ids_df = spark.createDataFrame(zip(conversations), "conv_id bigint")
    trie = build_trie(
        conversations_to_df(spark, conversations), ids_df, block_turns=block_turns
    )
    assert collect_nodes(trie) == brute_force_trie(conversations)


def test_handles_long_conversation_and_large_duplicate_group(spark, as_at_scale):
    long_conversation = [("user", str(i % 7)) for i in range(400)]
    conversations = {
        conv_id: turns
        for conv_id, turns in make_branching_conversations(7, 60).items()
        if turns
    }
    conversations |= {
        10_000: long_conversation,
        10_001: [*long_conversation[:203], ("user", "else")],
    }
    conversations |= {i * 997 + 20_000: long_conversation[:2] for i in range(200)}
    assert collect_nodes(
        build_trie(conversations_to_df(spark, conversations))
    ) == brute_force_trie(conversations)


def test_refines_only_blocks_with_diverging_siblings(spark, monkeypatch):
    def make_user_turns(texts):
        return [("user", text) for text in texts]

    refined_dfs = []
    original_nodes = prefix_trie._nodes
    monkeypatch.setattr(
        prefix_trie,
        "_nodes",
        lambda *args: refined_dfs.append(args[1]) or original_nodes(*args),
    )
    conversations = dict(
        enumerate(
            map(
                make_user_turns,
                ["abcdefgh", "abcdefgh", "abcdWXYZ", "abcdefXY", "ABCD"],
            )
        )
    )
    assert collect_nodes(
        build_trie(conversations_to_df(spark, conversations))
    ) == brute_force_trie(conversations)
    assert to_sorted_tuples(refined_dfs[0], "n_siblings") == [(2,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 7, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "user", "x"), (3, 0, "user", "x"), (4, 0, "user", "x")]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "depth", "tokens", "steps"
    )
    trie = build_trie(turns_df)
    shared_turns = [("", ""), ("user", long_text)]
    repeated_turns = [("user", "x")] * 2
    assert collect_nodes(trie) == brute_force_trie(
        {1: shared_turns, 2: shared_turns, 3: repeated_turns, 4: repeated_turns[:1]}
    )
    assert to_sorted_tuples(
        trie.conversations, "conv_id", "shared_turns", "shared_tokens", "is_redundant"
    ) == [
        (1, 0, 0, False),
        (2, 2, len(long_text), True),
        (3, 0, 0, False),
        (4, 1, 1, True),
    ]
    expected_texts = [
        (1, 0, None),
        (1, 1, ""),
        (1, 2, long_text),
        (3, 1, "x"),
        (3, 2, "x"),
    ]
    assert (
        to_sorted_tuples(with_texts(trie, turns_df), "conv_id", "depth", "text")
        == expected_texts
    )
    assert to_sorted_tuples(
        drop_redundant_conversations(turns_df, trie), "conv_id"
    ) == [(1,), (1,), (3,), (3,)]
    assert_conflicting_columns_preserved(drop_redundant_conversations(turns_df, trie))


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "one two"),
        (1, 0, "user", "three"),
        (2, 9, "user", "three"),
        (2, 9, "user", "one two"),
    ]
    trie = build_trie(make_turns_df(spark, rows), tokens=size(split("text", " ")))
    assert to_sorted_tuples(trie.nodes, "depth", "n_convs", "saved_tokens")[:2] == [
        (0, 2, 3),
        (1, 2, 3),
    ]


def test_empty_input_has_no_nodes_and_empty_conversation_has_only_root(spark):
    empty_df = make_turns_df(spark, [])
    assert collect_nodes(build_trie(empty_df)) == []
    assert collect_nodes(
        build_trie(empty_df, spark.range(5, 6).toDF("conv_id"))
    ) == brute_force_trie({5: []})


def test_longest_prefix_lookup_matches_brute_force(spark, as_at_scale):
    conversations = list(make_branching_conversations(3, 400).items())
    indexed_convs = dict(conversations[::2])
    query_convs = {conv_id: turns for conv_id, turns in conversations[::3] if turns}
    id_by_prefix = {}
    for conv_id, turns in sorted(indexed_convs.items(), reverse=True):
        id_by_prefix |= {
            tuple(turns[:depth]): conv_id for depth in range(len(turns) + 1) if turns
        }
    expected = []
    for conv_id, turns in query_convs.items():
        prefix = max(
            (
                tuple(turns[:n])
                for n in range(len(turns) + 1)
                if tuple(turns[:n]) in id_by_prefix
            ),
            key=len,
        )
        expected.append(
            (
                conv_id,
                len(turns),
                len(prefix),
                sum(len(text) for _, text in prefix),
                id_by_prefix[prefix],
            )
        )

    trie = build_trie(conversations_to_df(spark, indexed_convs), block_turns=3)
    result_df = find_longest_prefixes(
        trie,
        conversations_to_df(spark, query_convs).withColumn("is_known", lit("clash")),
    )
    id_by_node = {
        (bytes(node), depth): conv_id
        for node, depth, conv_id in trie.nodes["node", "depth", "conv_id"].collect()
    }
    rows = result_df.select(
        "conv_id", "n_turns", "shared_turns", "shared_tokens", "node"
    ).collect()
    assert sort_rows(
        (*row[:4], id_by_node[bytes(row.node), row.shared_turns]) for row in rows
    ) == sort_rows(expected)


def test_lookup_in_empty_trie_finds_no_shared_prefix(spark):
    empty_df = make_turns_df(spark, [])
    edge_case_df = make_turns_df(
        spark,
        [
            (1, None, None, None),
            (1, 2, "user", "né"),
            (1, 2, "user", "né"),
            (None, 1, "user", "a"),
        ],
    )
    assert to_sorted_tuples(
        find_longest_prefixes(trie := build_trie(empty_df), edge_case_df)
    ) == [(1, 3, 4, None, 0, 0)]
    assert to_sorted_tuples(find_longest_prefixes(trie, empty_df)) == []
