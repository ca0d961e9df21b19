"""Tests that the index of processed keys is exact and that lookups stay cheap as it grows."""

from __future__ import annotations

import math

from scanfold.sources.key_index import KeyIndex
from tests.comparing import to_sorted_tuples


def make_paths_df(spark, start, end, step=1):
    return spark.range(start, end, step, 1).selectExpr("concat('/é ', id) AS path")


def test_single_key_lookup_reads_one_small_bucket_from_few_segments(spark, workspace):
    index = KeyIndex(spark, workspace.folder("index"), keys_per_bucket=50)
    for batch in range(1, 18):
        index.add(
            make_paths_df(spark, 100 * batch - 100, 100 * batch),
            "path",
            f"batch {batch}",
        )
        if batch in (1, 4, 15, 16, 17):
            scanned_df = index.buckets_of(make_paths_df(spark, 7, 8), "path")
            segments = [file.split("/buckets=")[0] for file in scanned_df.inputFiles()]
            assert (
                len(segments)
                == len(set(segments))
                <= 3 * math.ceil(math.log(batch + 1, 4))
            )
            assert ("/é 7",) in to_sorted_tuples(
                scanned_df
            ) and scanned_df.count() < 75 * len(segments)
            assert batch not in (1, 4, 16) or len(segments) == 1
    assert to_sorted_tuples(
        index.unseen(make_paths_df(spark, 0, 2000, 3), "path")
    ) == to_sorted_tuples(make_paths_df(spark, 1701, 2000, 3))


def test_key_range_pushdown_skips_existing_keys_for_new_folder(
    spark, workspace, capsys
):
    index = KeyIndex(spark, workspace.folder("index"), keys_per_bucket=500)
    index.add(make_paths_df(spark, 0, 2000), "path")
    new_paths_df = spark.range(100).selectExpr("concat('/é 5/', id) AS path")
    scanned_df = index.buckets_of(new_paths_df, "path")
    scanned_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(key,/é 5/0), LessThanOrEqual(key,/é 5/99)"
        in capsys.readouterr().out
    )
    assert scanned_df.isEmpty() and index.unseen(new_paths_df, "path").count() == 100


def test_handles_replays_nulls_duplicates_and_empty_batches(
    spark, workspace, as_at_scale
):
    index = KeyIndex(spark, workspace.folder("index"))
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5)], "path string, key int"
    )
    assert not index.exists() and to_sorted_tuples(
        index.unseen(df, "path")
    ) == to_sorted_tuples(df)
    index.add(df.limit(0), "path", "nothing")
    assert index.exists() and to_sorted_tuples(
        index.unseen(df, "path")
    ) == to_sorted_tuples(df)
    index.add(df.filter("key < 5"), "path", "first")
    index.add(df, "path", "first")
    assert to_sorted_tuples(index.unseen(df, "path")) == [(None, 4), ("b", 5)]
