"""Confidence calibration and per-label confidence thresholds, learned from reviews."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from scanfold.operators import archive
from scanfold.operators.skew import (
    SLICE_COLUMN,
    skew_lookup_join,
    range_partition_rows,
    with_running_sums,
)
from scanfold.session import materialize

_POOLED_SCHEMA = "model string, confidence double, n_reviewed bigint, n_correct bigint, pool double, calibrated double"


class _Pool(NamedTuple):
    """A block of adjacent confidence values, starting at row ``start``, that share one calibrated value."""

    start: int
    n_reviewed: int
    n_correct: int


def calibrate_confidence(
    extractions: DataFrame, results: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Estimate the probability of being correct per model and confidence, using exact isotonic regression.

    Adjacent violators can be pooled in any order, so each range partition of a model's confidence values is
    pooled independently and the final pass only merges the resulting pools. That pass is small: pools within
    a partition have distinct accuracies, and ``n`` verdicts can form only about ``n ** (2/3)`` distinct fractions.
    """
    models = results.filter(col("model").isNotNull()).select("result_id", "model")
    reviewed = archive.join_result_columns(
        materialize(_get_reviewed_extractions(extractions, reviews)), models, "inner"
    )
    partitioned = range_partition_rows(
        _count_reviews(reviewed, "model"), ["model", "confidence"]
    )
    points = materialize(
        partitioned.groupBy(SLICE_COLUMN, "model").applyInArrow(
            _pool_adjacent_violators, _POOLED_SCHEMA
        )
    )
    pools = (
        points.groupBy("model", col("pool").alias("confidence"))
        .agg(
            F.sum("n_reviewed").alias("n_reviewed"),
            F.sum("n_correct").alias("n_correct"),
        )
        .groupBy("model")
        .applyInArrow(_pool_adjacent_violators, _POOLED_SCHEMA)
        .select("model", col("confidence").alias("pool"), "calibrated")
    )
    return skew_lookup_join(
        points.drop("calibrated"), pools, ["model", "pool"], "confidence", "inner"
    ).drop("pool")


def learn_label_thresholds(
    extractions: DataFrame,
    reviews: DataFrame,
    accuracy: float = 0.95,
    min_kept: int = 10,
) -> DataFrame:
    """Find each label's lowest threshold that keeps at least ``min_kept`` reviewed fields and meets ``accuracy``."""
    points = _count_reviews(
        _get_reviewed_extractions(
            extractions.filter(col("label").isNotNull()), reviews, "label"
        ),
        "label",
    )
    cumulative = with_running_sums(
        points,
        ["label"],
        [desc("confidence")],
        n_kept="n_reviewed",
        n_right="n_correct",
    )
    # Compare with integer arithmetic so that exactly 19 of 20 meets a 95% target.
    target = Fraction(accuracy).limit_denominator(10**6)
    is_accurate = (
        col("n_right") * target.denominator >= col("n_kept") * target.numerator
    )
    lowest = F.min(
        when(
            is_accurate & (col("n_kept") >= min_kept),
            struct("confidence", "n_kept", "n_right"),
        )
    )
    return cumulative.groupBy("label").agg(
        F.sum("n_reviewed").alias("n_reviewed"),
        lowest["confidence"].alias("threshold"),
        coalesce(lowest["n_kept"], lit(0)).alias("n_kept"),
        (lowest["n_right"] / lowest["n_kept"]).alias("kept_accuracy"),
    )


def _get_reviewed_extractions(
    extractions: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Return the extractions that have a valid ``confidence`` and a review verdict (``is_correct``)."""
    return archive.join_review_verdicts(
        extractions.filter(archive.has_valid_confidence()),
        reviews,
        ["confidence", *columns],
    )


def _count_reviews(reviewed: DataFrame, key: str) -> DataFrame:
    return reviewed.groupBy(key, "confidence").agg(
        count("*").alias("n_reviewed"), count_if("is_correct").alias("n_correct")
    )


def _pool_adjacent_violators(points: pa.Table) -> pa.Table:
    """Merge adjacent points until accuracy is strictly increasing.

    Adds ``pool`` (the lowest confidence in the point's pool) and ``calibrated`` (the pool's accuracy).
    """
    points = points.select(["model", "confidence", "n_reviewed", "n_correct"]).sort_by(
        "confidence"
    )
    pools: list[_Pool] = []
    for pool in map(
        _Pool,
        range(len(points)),
        points["n_reviewed"].to_pylist(),
        points["n_correct"].to_pylist(),
    ):
        while (
            pools
            and pools[-1].n_correct * pool.n_reviewed
            >= pool.n_correct * pools[-1].n_reviewed
        ):
            previous = pools.pop()
            pool = _Pool(
                previous.start,
                previous.n_reviewed + pool.n_reviewed,
                previous.n_correct + pool.n_correct,
            )
        pools.append(pool)
    starts, n_reviewed, n_correct = np.array(pools).T
    sizes = np.diff(starts, append=len(points))
    pooled = points.append_column(
        "pool", points["confidence"].take(starts.repeat(sizes))
    )
    return pooled.append_column(
        "calibrated", pa.array((n_correct / n_reviewed).repeat(sizes))
    )
