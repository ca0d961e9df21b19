"""Tests for syncmer anchors, similarity scores and shared passage detection."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from scanfold.llm import syncmers
from scanfold.llm.syncmers import SyncmerConfig, fingerprint_texts, find_shared_passages
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

SMALL_SYNCMERS = SyncmerConfig(k=9, s=3)
TEXTS = st.text("abé 😀", min_size=1, max_size=120)


def smer_hash(text):
    return syncmers._rolling_reduce(
        syncmers._code_points(text) * syncmers._ODD, len(text), syncmers._combine_hashes
    )[0]


def hashes(fingerprint):
    return [fingerprint[i : i + 4] for i in range(0, len(fingerprint), 5)]


@given(TEXTS)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(text):
    padded = text.center(len(text) + 2 * SMALL_SYNCMERS.padding, "\0")
    smer_hashes = [smer_hash(padded[i : i + 3]) for i in range(len(padded) - 2)]
    expected = [
        i
        for i in range(len(padded) - 8)
        if min(smer_hashes[i : i + 7]) in (smer_hashes[i], smer_hashes[i + 6])
    ]
    assert (
        SMALL_SYNCMERS.places(SMALL_SYNCMERS.fingerprint(text)) + SMALL_SYNCMERS.padding
    ).tolist() == expected
    assert np.diff([-1, *expected, len(padded) - 8]).max() <= 6


@given(TEXTS, TEXTS, TEXTS)
def test_passage_anchors_are_independent_of_context(prefix, passage, suffix):
    def get_passage_anchors(fingerprint, start):
        anchors = zip(SMALL_SYNCMERS.places(fingerprint) - start, hashes(fingerprint))
        return [anchor for anchor in anchors if 0 <= anchor[0] <= len(passage) - 9]

    assert get_passage_anchors(
        SMALL_SYNCMERS.fingerprint(prefix + passage + suffix), len(prefix)
    ) == get_passage_anchors(SMALL_SYNCMERS.fingerprint(passage), 0)


@given(TEXTS, TEXTS)
def test_similarity_is_fraction_of_text_covered_by_matched_anchors(text_a, text_b):
    def count_covered_chars(text, fingerprint, remaining_counts):
        covered_positions = set()
        for position, anchor_hash in zip(
            SMALL_SYNCMERS.places(fingerprint), hashes(fingerprint)
        ):
            remaining_counts[anchor_hash] -= 1
            covered_positions.update(
                range(position, position + 9)
                if remaining_counts[anchor_hash] >= 0
                else ()
            )
        return len(covered_positions & set(range(len(text))))

    texts = text_a + text_a, text_a + text_b
    fingerprints = list(map(SMALL_SYNCMERS.fingerprint, texts))
    shared_chars = sum(
        map(
            count_covered_chars,
            texts,
            fingerprints,
            map(Counter, map(hashes, fingerprints[::-1])),
        )
    )
    assert (
        SMALL_SYNCMERS.likeness(*fingerprints)
        == SMALL_SYNCMERS.likeness(*fingerprints[::-1])
        == shared_chars / len("".join(texts))
    )


def test_texts_shorter_than_kmer_can_partially_match():
    left, right = map(SyncmerConfig().fingerprint, ["the red door", "the blue door"])
    assert SyncmerConfig().likeness(
        left, right
    ) == 18 / 25 and SyncmerConfig().passages(left, right) == [(0, 0, 4), (7, 8, 5)]


def test_fingerprint_is_independent_of_chunk_size(monkeypatch):
    expected = SyncmerConfig().fingerprint(prose(1, 500))
    monkeypatch.setattr(syncmers, "_CHARS_AT_ONCE", 7)
    assert SyncmerConfig().fingerprint(prose(1, 500)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(0, 300_000)
    rows = [
        (1, None, ""),
        (1, None, ""),
        (None, "ab", "ba"),
        (3, "ab", "ab"),
        (4, "a" * 999, None),
        (5, long_text, long_text),
    ]
    result_df = fingerprint_texts(
        with_conflicting_columns(
            table(spark, rows, "doc_id", "text", "draft"), "fingerprint"
        ),
        ["draft"],
    )
    expected = zip(
        (row[0] for row in rows),
        (SyncmerConfig().fingerprint(row[1] or "") for row in rows),
        [1, 1, 0, 1, 0, 1],
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "fingerprint", "near_draft"
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result_df)
    assert fingerprint_texts(table(spark, [])).collect() == []


def test_locates_moved_passage_in_both_texts(spark):
    passage = prose("shared", 100)
    text_filler = prose(1, 50, "xyz")
    draft_filler = prose(2, 200, "uvw")
    docs_df = table(
        spark,
        [
            (1, text_filler + passage, draft_filler + passage + draft_filler),
            (2, None, passage),
        ],
        "doc_id",
        "text",
        "draft",
    )
    fingerprints_df = fingerprint_texts(docs_df, ["draft"]).orderBy("doc_id")
    (match,), null_text_matches = (
        row[0]
        for row in fingerprints_df.select(
            find_shared_passages("fingerprint", "draft_fingerprint")
        ).collect()
    )
    assert (
        match.start - len(text_filler)
        == match.other_start - len(draft_filler)
        in range(24)
    )
    assert len(passage) - 48 <= match.length <= len(passage)
    assert null_text_matches == []
