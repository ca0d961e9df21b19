"""Test tokenization against the underlying tokenizer and packing against a per-piece best-two-fit reference."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scanfold.llm import queries, tokens
from scanfold.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tests.comparing import sort_rows, read_table_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\u0301\u200b.,'!",
    "'s",
    "It",
    "e",
    "ΟΔΟΣ",
    "İ",
    "12",
    "語😀",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "\u0958", "É"]


def tokenizer_path(name=queries.TOKENIZER_NAME):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, tokens.CachingEncoder(tokenizer.to_str())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def pack_by_patterns(histogram, capacity):
    patterns = best_two_fit(histogram, capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def reference_pack(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        free_space = capacity - sum(packed[:-1])
        candidates = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if len(packed) > 1 and candidates:
            best_pair = max(candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed += best_pair
        yield sorted(packed)


@example(
    [
        f"a{chr(code_point)}{suffix}"
        for code_point in range(0x2000)
        for suffix in (".", "?!")
    ]
)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@example({1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 8: 4, 9: 1, 14: 5, 15: 1})
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_packing_matches_per_piece_reference(histogram):
    assert pack_by_patterns(histogram, 30) == list(
        reference_pack(Counter(histogram).elements(), 30)
    )


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    assert pack_by_patterns({4: 2, 3: 4}, 10) == [[3, 3, 4], [3, 3, 4]]


def test_edge_case_rows_are_packed_without_token_loss(spark, as_at_scale):
    rows = [
        (1, None),
        (2, ""),
        (None, "a " * 63),
        (4, "a " * 64),
        (5, "twice"),
        (5, "twice"),
        (6, prose(0, 30_000)),
    ]
    rows += [(i, prose(i, i % 23)) for i in range(10, 200)]
    pieces_df = tokens.tokenize_and_chunk(
        with_conflicting_columns(table(spark, rows), "ids"), tokenizer_path(), 1, 64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset", "first"), 64)
    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected_pieces(rows, 64))
    assert_conflicting_columns_preserved(packed_df)
    sequences = dict(
        to_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_gapless_sequences(packed_df, 64)
    for sequence_id, offset, ids in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


def test_query_packs_all_pieces_with_minimal_padding(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4096)
    ]
    packed_df = queries.packed_documents(spark, sample_dir)
    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= sum(piece[3] for piece in expected) / 4096 * 1.01 + 1
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            tokens.tokenize_and_chunk(table(spark, []), tokenizer_path(), 1, 8), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, [(9,), (None,), (8,)], "length"), 8)
