"""Tests for the containment search, checked against a brute-force comparison of all documents and benchmark items."""

from __future__ import annotations

import math
import re

import pytest

from scanfold.llm import decontamination, queries
from scanfold.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    plan_size_partitions,
)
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

QUESTION = prose("question", 24)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (None, prose("no id", 40)),
    (3, "Only three words?"),
    (4, None),
    (5, "?!"),
]
DOCS = [
    (1, f"{prose(1, 80_000)} {QUESTION} {prose(2, 500)}"),
    (2, QUESTION.upper().replace(" ", ",\n")),
    (3, " ".join(QUESTION.split()[:14])),
    (4, " ".join(QUESTION.split()[:13])),
    (5, f"{prose('no id', 40)}: only three words"),
    (5, f"{prose('no id', 40)}: only three words"),
    (5, "only three"),
    (None, QUESTION),
    (None, None),
    (8, ""),
]


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_contamination(docs, items):
    doc_shingles = [
        (doc_id, {width: shingles(text, width) for width in (3, 5)})
        for doc_id, text in docs
    ]
    for item_id, item_text in set(items):
        width = 5 if shingles(item_text) else 3
        item_shingles = shingles(item_text, width)
        for doc_id, shingles_by_width in doc_shingles:
            if item_shingles and 2 * (
                n_shared := len(item_shingles & shingles_by_width[width])
            ) >= len(item_shingles):
                yield doc_id, item_id, n_shared, len(item_shingles), n_shared / len(
                    item_shingles
                )


def test_edge_cases_match_brute_force(spark, as_at_scale):
    items = with_conflicting_columns(table(spark, BENCHMARK_ITEMS, "item_id", "text"))
    result = find_contamination(
        with_conflicting_columns(table(spark, DOCS), "item_id"), items
    )
    assert_same_rows(
        to_sorted_tuples(result), brute_force_contamination(DOCS, BENCHMARK_ITEMS)
    )


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    actual = to_sorted_tuples(queries.benchmark_leaks(spark, sample_dir))
    assert actual
    assert_same_rows(actual, brute_force_contamination(docs, items))


def test_short_signatures_find_long_items_in_documents_of_any_size(spark):
    items = [(i, prose(("item", i), 200)) for i in range(40)]
    docs = [(i, f"{prose(i, int(1.25**i))} {item_text}") for i, item_text in items]
    assert (
        plan_size_partitions(196, 0.5, 1e-3)[-1]["length"]
        <= plan_size_partitions(10**6, 0.5, 1e-3)[-1]["length"]
        < 80
    )
    result = find_contamination(
        table(spark, docs), table(spark, items, "item_id", "text")
    )
    assert to_sorted_tuples(result, "doc_id", "item_id") == [(i, i) for i in range(40)]


@pytest.mark.parametrize(
    ("threshold", "miss_rate"),
    [(0.5, 1e-3), (0.8, 1e-3), (0.1, 0.05), (0.5, 0), (1, 1e-3)],
)
def test_miss_rate_is_bounded_for_every_item_size(threshold, miss_rate):
    partitions = plan_size_partitions(600, threshold, miss_rate)
    for size in range(1, 601):
        signature_length, min_hits = next(
            (partition["length"], partition["hits"])
            for partition in partitions
            if partition["most"] >= size
        )
        min_overlap, signature_length = math.ceil(round(threshold * size, 9)), min(
            signature_length, size
        )
        n_misses = sum(
            math.comb(min_overlap, k)
            * math.comb(size - min_overlap, signature_length - k)
            for k in range(min(min_hits, min_overlap))
        )
        assert min_hits >= 1 and n_misses <= miss_rate * math.comb(
            size, signature_length
        )


def test_recall_at_exact_threshold(spark):
    items = [(i, prose(("item", i), 24 + 2 * (i % 90))) for i in range(1000)]
    docs = table(
        spark, [(i, " ".join(text.split()[: 14 + i % 90])) for i, text in items]
    )
    result = find_contamination(docs, table(spark, items, "item_id", "text"))
    assert to_sorted_tuples(result.groupBy("containment").count())[0] >= (0.5, 995)
    assert (
        find_contamination(
            docs, table(spark, items, "item_id", "text"), miss_rate=0
        ).count()
        == 1000
    )


def test_common_phrases_do_not_cause_join_explosion(spark, monkeypatch):
    phrase = "which of the following is"
    preamble = prose("preamble", 12)
    items = [(i, f"{phrase} {prose(('item', i), 20)}") for i in range(300)]
    items += [(i, f"{preamble} {prose(('item', i), 2)}") for i in range(300, 400)]
    docs = [
        (i, f"{prose(i, 30)} {phrase} {' '.join(preamble.split()[:5])}")
        for i in range(500)
    ]
    docs += [(500, items[7][1]), (501, preamble)]
    join_results = []
    original_join = decontamination._meetings
    monkeypatch.setattr(
        decontamination,
        "_meetings",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    result = find_contamination(
        table(spark, docs), table(spark, items, "item_id", "text")
    )
    assert_same_rows(to_sorted_tuples(result), brute_force_contamination(docs, items))
    assert join_results[0].count() < 4 * len(docs)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    clean_docs = drop_contaminated(
        with_conflicting_columns(table(spark, DOCS), "candidates"),
        table(spark, BENCHMARK_ITEMS, "item_id", "text"),
    )
    assert to_sorted_tuples(clean_docs, "doc_id", "text") == sort_rows(
        DOCS[i] for i in (3, 6, 8, 9)
    )
    assert_conflicting_columns_preserved(clean_docs)


def test_empty_tables_produce_no_matches(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK_ITEMS, "item_id", "text")
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            table(spark, DOCS[1:]), table(spark, [], "item_id", "text")
        ).count()
        == len(DOCS) - 1
    )
