"""Tests that the skew-handling operators return exact results and spread a hot key across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from scanfold.operators.skew import (
    SLICE_COLUMN,
    skew_lookup_join,
    range_partition_rows,
    with_running_max,
    with_running_sums,
)
from scanfold.session import materialize
from tests.comparing import physical_plan, to_sorted_tuples


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    data = []
    for position in rng.sample(range(3000), 3000):
        key = rng.choice([0, 0, 0, None, rng.randint(1, 30)])
        data.append(
            (key, position, rng.randint(1, 9), rng.choice([None] * 400 + [position]))
        )
    return spark.createDataFrame(data, "key int, place int, amount int, mark int")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join_and_spreads_hot_key(
    spark, as_at_scale, rows, how
):
    lookup_df = spark.createDataFrame(
        [(key, f"n{key}") for key in [*range(20), None]], "key int, name string"
    )
    joined_df = skew_lookup_join(rows, lookup_df, ["key"], "place", how)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        rows.join(lookup_df, "key", how)
    )
    partition_sizes = to_sorted_tuples(
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count(),
        "count",
    )
    assert max(partition_sizes)[0] < 0.5 * rows.filter("key = 0").count()


def test_lookup_join_avoids_shuffle_for_small_table(spark, rows):
    lookup_df = materialize(spark.range(5).select(col("id").cast("int").alias("key")))
    assert "hashpartitioning" not in physical_plan(
        skew_lookup_join(rows, lookup_df, ["key"], "place")
    )


def test_range_partitioning_splits_hot_key(as_at_scale, rows):
    partition_sizes = to_sorted_tuples(
        range_partition_rows(rows, ["key", "place"]).groupBy(SLICE_COLUMN).count(),
        "count",
    )
    assert max(partition_sizes)[0] < 1000


def test_running_aggregates_match_window_functions(as_at_scale, rows):
    order_by = [desc("place")]
    window = Window.partitionBy("key").orderBy(*order_by)
    running_sums_df = with_running_sums(
        rows, ["key"], order_by, total="amount", row_no=lit(1)
    )
    assert to_sorted_tuples(running_sums_df) == to_sorted_tuples(
        rows.select("*", F.sum("amount").over(window), row_number().over(window))
    )
    running_max_df = with_running_max(rows, ["key"], order_by, seen="mark")
    assert to_sorted_tuples(running_max_df) == to_sorted_tuples(
        rows.select("*", F.max("mark").over(window))
    )


def test_running_sums_handle_empty_input(rows):
    assert (
        to_sorted_tuples(
            with_running_sums(
                rows.filter("place < 0"), ["key"], ["place"], total="amount"
            )
        )
        == []
    )
