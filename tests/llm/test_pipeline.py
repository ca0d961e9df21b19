"""End-to-end pipeline tests on a corpus with one test case per stage."""

from __future__ import annotations

import string
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from scanfold.llm.queries import read_table
from scanfold.session import materialize
from tests.comparing import sort_rows, read_table_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_jaccard import ASCII_LOWERCASE_TABLE, brute_force_groups
from tests.llm.test_packing import expected_pieces

FOOTER = prose("footer", 12)
QUESTION = prose("question", 30)
CLEAN_DOCS = [(i, prose(i, 60)) for i in range(10)] + [
    (None, prose("no id", 60)),
    (10, prose("long", 50_000)),
]
CASES = [
    *((i, f"{prose(i, 60)}\n{FOOTER}") for i in range(20, 25)),
    (19, f"{FOOTER}\n "),
    (30, None),
    (31, ""),
    (32, "12 34"),
    (40, prose(1, 61)),
    CLEAN_DOCS[2],
    (50, f"{prose(50, 200)} {QUESTION}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(1, QUESTION)], "item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def documents(spark, rows):
    is_even = col("doc_id") % 2 == 0
    metadata_cols = {
        "lang": when(is_even, "en"),
        "source": when(~is_even, "web"),
        "n_chars": length("text").cast("bigint"),
    }
    return table(spark, rows).withColumns(metadata_cols)


def test_each_stage_filters_rows_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + CASES),
        "n_lines",
        "n_dropped",
        "language",
        "rest",
        "length",
    )
    row_counts, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        row_counts.append(docs_df.count())
        assert docs_df.dtypes == input_dtypes
    assert row_counts == [21, 20, 18, 17]
    expected = [*CLEAN_DOCS, *((i, prose(i, 60)) for i in range(20, 24)), CASES[4]]
    assert to_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == sort_rows(
        (*row, len(row[1])) for row in expected
    )
    assert_conflicting_columns_preserved(docs_df)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert to_sorted_tuples(
        packed_df.filter("piece = 0"), "doc_id"
    ) == to_sorted_tuples(docs_df, "doc_id")


def remove_repeated_lines(rows):
    def normalize(line):
        return line.strip(string.whitespace).translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    retained_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        if (
            deduped_text := "\n".join(
                line
                for line in text.split("\n")
                if retained_doc_ids.get(normalize(line), doc_id) == doc_id
            )
        ).strip():
            yield doc_id, deduped_text


def test_full_run_matches_python_reference_for_exact_stages(spark, sample_dir):
    known_language_df = corpus_pipeline.keep_known_languages(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    rows = list(
        remove_repeated_lines(to_sorted_tuples(known_language_df, "doc_id", "text"))
    )
    rows = [
        row
        for row, (doc_id, _, canonical_id) in zip(rows, brute_force_groups(rows))
        if doc_id == canonical_id
    ]
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id, *_ in brute_force_contamination(rows, benchmark_items)
    }
    expected = expected_pieces(
        [row for row in rows if row[0] not in contaminated_ids], 4096
    )
    actual = to_sorted_tuples(
        corpus_pipeline.run(spark, sample_dir),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert contaminated_ids and actual == sort_rows(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )


def test_empty_corpus_returns_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
