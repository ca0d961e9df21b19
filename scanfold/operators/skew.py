"""Skew-resistant joins and running aggregates, for data in which one key holds a large share of the rows.

Hot keys are common here: a bulk-scanned result, a job that the service has lost, or a blank page scanned a
million times. Aggregations tolerate skew because they partially aggregate before the shuffle. Joins and
windows don't, so operators use these exact equivalents wherever the number of rows per key is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scanfold.functions.columns import ColumnOrName
from scanfold.operators.bloom import maybe_among, filter_definite_non_matches
from scanfold.session import (
    fits_broadcast,
    materialize,
    estimate_rows_per_task,
    estimate_task_count,
)

SLICE_COLUMN = "_slice"

_SALT_COLUMN = "_salt"
_SALTS_PER_TASK = 4


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    If ``lookup_df`` is small enough for Spark to broadcast, ``df`` is not shuffled. Otherwise ``df`` is salted
    by a hash of ``salt_by``, and each lookup row is replicated only for the salts that occur with its key. A hot
    key is thus spread across all tasks, while a single-row key needs just one copy. The salted join reads the
    keys of ``df`` twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(on), how)
    num_salts = _SALTS_PER_TASK * estimate_task_count(df)
    salted_df = df.withColumn(_SALT_COLUMN, pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = (
        salted_df.select(*on, _SALT_COLUMN).distinct().join(lookup_df, list(on))
    )
    return salted_df.join(replicated_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def skew_anti_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], salt_by: ColumnOrName
) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``other_df``. Both sides may have hot keys."""
    keys_df = other_df.select(*on).distinct().withColumn("_matched", lit(True))
    return (
        skew_lookup_join(df, keys_df, on, salt_by)
        .filter(col("_matched").isNull())
        .select(*df.columns)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, like an unordered window. Rows with null keys get nulls."""
    aggregated_df = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return skew_lookup_join(df, aggregated_df, keys, salt_by)


def range_partition_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into task-sized slices and add the partition ID as ``SLICE_COLUMN``.

    The range boundaries are sampled, so the result is materialized: every reader and retry must see the same ones.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global zero-based row number ordered by ``order_by``, in one shuffle. Ties are ordered arbitrarily."""
    # Break ties by input partition ID, so that equal rows don't all land in one slice.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    id_cols = spark_partition_id().alias(
        SLICE_COLUMN
    ), monotonically_increasing_id().alias("_place")
    sliced_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).select(*df.columns, *id_cols)
    )
    slice_stats_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offsets_df = slice_stats_df.select(
        SLICE_COLUMN,
        (F.sum("_rows").over(Window.orderBy(SLICE_COLUMN)) - 1 - col("_last")).alias(
            "_shift"
        ),
    )
    # The offsets are safe to broadcast: there is one row per slice.
    joined_df = sliced_df.join(broadcast(offsets_df), SLICE_COLUMN)
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    source: DataFrame | None = None,
    **values: ColumnOrName,
) -> DataFrame:
    """Add the running sums of non-null ``values`` within each group.

    ``order_by`` must be unique within a group. A running sum of 1 gives the row number. Groups are counted first
    to detect hot keys; if ``df`` is expensive to compute, pass a ``source`` to count instead, with roughly as many
    rows per key or more.
    """

    def merge(slice_sum: Column, preceding_sum: Column) -> Column:
        return slice_sum + coalesce(preceding_sum, lit(0))

    return _with_running_aggregates(
        df, source or df, keys, order_by, values, F.sum, merge
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    source: DataFrame | None = None,
    **values: ColumnOrName,
) -> DataFrame:
    """Add the running maximum of non-null ``values`` within each group."""
    return _with_running_aggregates(
        df, source or df, keys, order_by, values, F.max, greatest
    )


def _with_running_aggregates(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: dict[str, ColumnOrName],
    aggregate: Callable[[ColumnOrName], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates, using a plain window for most groups and slicing those too large for one task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        aggregate(value).over(running_window).alias(name)
        for name, value in values.items()
    ]
    hot_keys_df = (
        source.groupBy(*keys)
        .count()
        .filter(col("count") > estimate_rows_per_task(df.sparkSession))
    )
    if hot_keys_df.isEmpty():
        return df.select("*", *running_cols)
    hot_keys_df = materialize(hot_keys_df)
    sliced_df = _with_sliced_running_aggregates(
        maybe_among(df, hot_keys_df, keys), keys, order_by, values, aggregate, merge
    )
    return (
        filter_definite_non_matches(df, hot_keys_df, keys)
        .select("*", *running_cols)
        .union(sliced_df)
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: dict[str, ColumnOrName],
    aggregate: Callable[[ColumnOrName], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates within each slice of a group, then merge in those of its preceding slices."""
    sliced_df = range_partition_rows(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sliced_df.groupBy(SLICE_COLUMN, *keys)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            SLICE_COLUMN,
            struct(*keys).alias("_group"),
            count("*").over(preceding_window).alias("_earlier"),
            struct(
                *(aggregate(name).over(preceding_window).alias(name) for name in values)
            ).alias("_carried"),
        )
        .filter(col("_earlier") > 0)
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover = when(struct(*keys) == col("_group"), col("_carried"))
    # Only a slice's first group can continue from a preceding slice, so at most one row per slice is broadcast.
    return sliced_df.join(broadcast(carryover_df), SLICE_COLUMN, "left").select(
        *df.columns,
        *(
            merge(aggregate(value).over(running_window), carryover[name]).alias(name)
            for name, value in values.items()
        ),
    )
