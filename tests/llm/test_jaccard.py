"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanfold.llm import candidates, jaccard, queries, screening, set_blocks
from scanfold.llm.segments import SegmentScheme, build_shingle_sets
from tests.comparing import (
    assert_same_rows,
    sort_rows,
    read_table_rows,
    to_sorted_tuples,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(rows, threshold=Fraction(4, 5), width=5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (n_common := len(left & right)) and n_common >= threshold * (
            n_union := len(left) + len(right) - n_common
        ):
            yield i, j, n_common / n_union


def brute_force_groups(rows):
    groups = [{i} for i in range(len(rows))]
    for i, j, _ in brute_force_similar_pairs(rows):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    min_doc_ids = (
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    )
    return [
        (doc_id, len(shingles(text)), min_doc_id)
        for (doc_id, text), min_doc_id in zip(rows, min_doc_ids)
    ]


def make_near_duplicate_texts(seed):
    """Generate clusters of texts of varying length, with similarities on both sides of the threshold."""
    rng, texts = random.Random(seed), []
    for n_words in (5, 8, 9, 12, 15, 22, 33, 50, 75, 110, 170, 260):
        cluster = [prose((seed, n_words), n_words).split()]
        for _ in range(24):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 1 + n_words // 45)):
                position = rng.choice(
                    [0, len(words) - 1, len(words), rng.randrange(len(words))]
                )
                inserted_text = prose(rng.random(), rng.randint(1, 1 + n_words // 8))
                words[position : position + rng.randint(0, 1)] = inserted_text.split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, None),
    (1002, ""),
    (1003, " \t\n\x0b\x0c\r"),
    (1004, "Two words"),
    (1005, " TWO\x0bwords\n"),
    (1006, "two\xa0words"),
    (1007, "É"),
    (1008, "é"),
    (1009, "a b c d e f g h"),
    (1010, "a b c d e f g h i"),
    (1011, "again " * 50),
    (1012, "again " * 5),
    (1013, "again " * 4),
    (1014, prose("twice", 30)),
    (1014, prose("twice", 30)),
    (1014, prose("same id", 30)),
    (None, prose("twice", 31)),
    (None, prose("no id", 30)),
    (None, None),
    (-5, prose("long", 60_000)),
    (2**62, prose("long", 50_000)),
]


def test_groups_match_brute_force(spark, as_at_scale, monkeypatch):
    monkeypatch.setattr(screening, "_TEXT_BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(screening, "_FAN_OUT", 4)
    monkeypatch.setattr(set_blocks, "_SETS_PER_BLOCK", 7)
    rows = make_near_duplicate_texts(1) + EDGE_CASE_ROWS
    groups = jaccard.find_similar_groups(
        with_conflicting_columns(table(spark, rows), "component_id")
    )
    assert to_sorted_tuples(groups) == sort_rows(brute_force_groups(rows))


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.55", 2)])
def test_index_alone_finds_all_similar_pairs(spark, threshold, width, monkeypatch):
    monkeypatch.setattr(candidates, "_ENTRIES_PER_LANE", 3)
    rows = make_near_duplicate_texts(2)
    result = jaccard.find_similar_pairs(table(spark, rows), float(threshold), width)
    assert_same_rows(
        to_sorted_tuples(result),
        brute_force_similar_pairs(rows, Fraction(threshold), width),
    )


def test_similar_documents_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(f"{data_root}/sf0.001", "documents")
    ]
    assert to_sorted_tuples(
        queries.similar_documents(spark, f"{data_root}/sf0.001")
    ) == sort_rows(brute_force_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated = jaccard.drop_near_duplicates(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS), "stays")
    )
    expected = (
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (5, 10, 12, 15, 17, 21)
    )
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == sort_rows(expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_comparisons_are_bounded_for_variants_around_threshold(spark, monkeypatch):
    rng = random.Random(3)
    words = prose("model", 150).split()
    comparison_counts = []
    original_verify = jaccard._verified

    def make_variant(doc_id):
        edits = {
            rng.randrange(150): rng.choice(["the", f"typo{doc_id}"])
            for _ in range(doc_id % 7)
        }
        return " ".join(
            edits.get(position, word) for position, word in enumerate(words)
        )

    def verify_spy(pairs, *args):
        comparison_counts.append(pairs.select("node", "partner").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(600)]
    assert to_sorted_tuples(
        jaccard.find_similar_groups(table(spark, rows))
    ) == brute_force_groups(rows)
    assert sum(comparison_counts) < 20 * len(rows)


@pytest.mark.parametrize("reach", [64, 4])
def test_comparisons_are_bounded_for_variants_with_shared_boilerplate(
    spark, monkeypatch, reach
):
    rng = random.Random(5)
    comparison_counts = []
    original_verify = jaccard._verified
    boilerplate_lines = [prose(("stock line", i), 12) for i in range(14)]

    def verify_spy(pairs, *args):
        comparison_counts.append(pairs.select("node", "partner").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    monkeypatch.setattr(jaccard, "_REACH", reach, raising=False)
    rows = [
        (doc_id, "\n".join([prose("form", 100), *rng.sample(boilerplate_lines, 4)]))
        for doc_id in range(800)
    ]
    assert to_sorted_tuples(
        jaccard.find_similar_groups(table(spark, rows))
    ) == brute_force_groups(rows)
    assert sum(comparison_counts) < 8 * len(rows)


def test_candidate_join_is_bounded_for_near_misses_in_large_cluster(spark, monkeypatch):
    rng = random.Random(6)
    words = prose("circular", 150).split()
    original_prefilter = candidates.maybe_among
    entry_counts, join_row_counts = [], []

    def make_variant(doc_id):
        # Replace a few random words with synthetic typos.
        typo_positions = rng.sample(range(150), rng.choice([2, 3, 3, 4, 4, 5]))
        return " ".join(
            f"typo{doc_id}" if position in typo_positions else word
            for position, word in enumerate(words)
        )

    def prefilter_spy(entries, probes, on):
        filtered_entries = original_prefilter(entries, probes, on)
        entry_counts.append(filtered_entries.count())
        join_row_counts.append(
            filtered_entries.select(*on).join(probes.select(*on), on).count()
        )
        return filtered_entries

    monkeypatch.setattr(candidates, "maybe_among", prefilter_spy)
    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(1000)]
    assert to_sorted_tuples(
        jaccard.find_similar_groups(table(spark, rows))
    ) == brute_force_groups(rows)
    assert sum(entry_counts) < 20 * len(rows) and sum(join_row_counts) < 100 * len(rows)


@pytest.mark.parametrize("step", [1.01, 1.3])
def test_finds_all_similar_pairs_for_any_bucket_width(
    spark, as_at_scale, monkeypatch, step
):
    monkeypatch.setattr(candidates, "_SHORT_LIST", 2)
    monkeypatch.setattr(candidates, "_SHELF_STEP", step)
    monkeypatch.setattr(candidates, "_ENTRIES_PER_LANE", 3)
    rows = make_near_duplicate_texts(3)
    assert_same_rows(
        to_sorted_tuples(jaccard.find_similar_pairs(table(spark, rows))),
        brute_force_similar_pairs(rows),
    )


def test_posting_list_heads_connect_variants_similar_only_to_original(spark):
    rng = random.Random(4)
    words = prose("original", 200).split()

    def make_variant(doc_id):
        typo_positions = rng.sample(range(200), 4)
        return " ".join(
            f"typo{doc_id}" if position in typo_positions else word
            for position, word in enumerate(words)
        )

    scheme = SegmentScheme(Fraction(4, 5), 5)
    rows = [*enumerate(map(make_variant, range(1000))), (1000, " ".join(words))]
    shingle_sets = jaccard._prefilter_corpus(table(spark, rows), scheme).sets
    pairs = set(to_sorted_tuples(candidates.find_head_pairs(shingle_sets, scheme)))
    ((_, max_in_degree),) = Counter(partner for _, partner in pairs).most_common(1)
    assert max_in_degree == 1000 and len(pairs) <= 2000


@pytest.mark.parametrize("n_bytes", [0, 10**9, 10**11, 10**14])
def test_prefilter_bounds_shuffle_bucket_count_and_final_bucket_size(n_bytes):
    bucket_counts = screening.plan_bucket_counts(n_bytes, cores=8, partitions=2000)
    assert 8 <= bucket_counts[0] <= 2000 and n_bytes / bucket_counts[-1] < 2**25
    assert all(
        finer % coarser == 0 and finer <= 256 * coarser
        for coarser, finer in itertools.pairwise(bucket_counts)
    )


def test_empty_table_has_no_groups(spark):
    assert jaccard.find_similar_groups(table(spark, [])).count() == 0


@given(
    st.integers(1, 400),
    st.integers(0, 100),
    st.integers(0, 100),
    st.sampled_from(["0.5", "0.8", "0.95", "1"]),
)
def test_similar_sets_share_a_band_within_both_budgets(
    n_common, n_left_only, n_right_only, threshold
):
    if n_common < Fraction(threshold) * (n_common + n_left_only + n_right_only):
        n_left_only, n_right_only = 0, int(n_common / Fraction(threshold)) - n_common
    texts = [
        " ".join(map(str, words))
        for words in (range(-n_left_only, n_common), range(n_common + n_right_only))
    ]
    hashes, sizes = build_shingle_sets(pa.array(texts), 1)
    segments = SegmentScheme(Fraction(threshold), 1).cut(hashes, sizes, sizes)
    same_band_pairs = [
        np.flatnonzero(segments.band == band)
        for band in set(segments.band)
        if (segments.band == band).sum() == 2
    ]
    left, right = max(same_band_pairs, key=lambda pair: segments.band[pair[0]])
    n_differing = (
        segments.signature[segments.cut == left]
        != segments.signature[segments.cut == right]
    ).sum()
    assert (
        n_differing <= n_left_only + n_right_only <= min(segments.budget[[left, right]])
    )
    assert (segments.budget < segments.n_segments).all()
