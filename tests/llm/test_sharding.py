"""Tests for shuffling rows into shards."""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scanfold.llm import queries
from scanfold.llm.sharding import assign_shards, permute_index, write_shards
from tests.comparing import sort_rows, read_table_rows, to_sorted_tuples
from tests.llm import plain_cipher
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)

ROWS = [(i, "a copy") for i in range(200)] + [
    (None, None),
    (None, ""),
    (7, "a copy"),
    (7, prose(0, 100_000)),
]


def test_permute_index_is_bijective_for_any_count(spark):
    counts = (1, 2, 3, 5, 17, 26, 100, 1025)
    permuted_dfs = (
        spark.range(count).select(
            lit(count), permute_index(col("id"), count, 3).alias("to")
        )
        for count in counts
    )
    assert to_sorted_tuples(functools.reduce(DataFrame.union, permuted_dfs)) == [
        (count, i) for count in counts for i in range(count)
    ]


def test_permutation_decorrelates_adjacent_indices(spark):
    positions = np.array(
        to_sorted_tuples(
            spark.range(10_001).select(
                "id", permute_index(col("id"), 10_001, 0).alias("to")
            )
        )
    )[:, 1]
    assert abs(np.corrcoef(positions, np.arange(10_001))[0, 1]) < 0.04
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.04


def test_assigns_unique_slot_to_each_edge_case_row(spark, as_at_scale):
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, ROWS), "shard", "content"), 7
    )
    assert to_sorted_tuples(sharded_df, "doc_id", "text") == sort_rows(ROWS)
    assert to_sorted_tuples(sharded_df, "slot", "shard") == [
        divmod(i, 7) for i in range(len(ROWS))
    ]
    assert_conflicting_columns_preserved(sharded_df)


def test_assignment_depends_on_seed_not_row_order_or_partitioning(spark, as_at_scale):
    baseline = to_sorted_tuples(assign_shards(table(spark, ROWS), 5))
    assert (
        to_sorted_tuples(assign_shards(table(spark, ROWS[::-1]).repartition(9), 5))
        == baseline
    )
    assert to_sorted_tuples(assign_shards(table(spark, ROWS), 5, seed=1)) != baseline


def test_shard_files_are_sorted_by_slot(spark, tmp_path, as_at_scale):
    write_shards(table(spark, ROWS), str(tmp_path / "out"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(68))


def test_query_returns_metadata_and_shard_assignment_for_every_document(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = to_sorted_tuples(queries.shuffled_shards(spark, sample_dir))
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    )
    assert [row[:4] for row in actual] == expected
    assert sorted(row[5] * 24 + row[4] for row in actual) == list(range(len(texts)))
    positions = (
        plain_cipher.permuted(i, len(texts), seed=0) for i in range(len(texts))
    )
    assert [(row[5], row[4]) for row in actual] == [
        divmod(position, 24) for position in positions
    ]


def test_empty_input_returns_empty_output(spark):
    assert assign_shards(table(spark, []), 3).count() == 0
