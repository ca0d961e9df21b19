"""Approximate aggregations based on mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from scanfold.functions import utc
from scanfold.functions.columns import coalesce_unknown, strip
from scanfold.functions.envelopes import DEFAULT_THRESHOLD
from scanfold.operators import archive

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def confidence_quantiles(
    extractions: DataFrame, results: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the confidence ``QUANTILES`` per model and label, with a relative rank error of ``rank_error``."""
    valid_df = extractions.filter(
        col("label").isNotNull() & archive.has_valid_confidence()
    )
    estimates = percentile_approx(
        "confidence", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        archive.join_result_columns(
            archive.deduplicate_extractions(valid_df, "label", "confidence"),
            results.select("result_id", "model"),
        )
        .groupBy(coalesce_unknown("model"), "label")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "model",
            "label",
            "n",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def distinct_patients(
    extractions: DataFrame,
    results: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    precision: int = 15,
) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct record numbers.

    The HyperLogLog sketches have ``2 ** precision`` buckets. The default gives a standard error of 0.6%.
    """
    record_numbers_df = extractions.filter(
        (col("label") == "record_number")
        & archive.is_confident(threshold)
        & archive.is_identifier()
    )
    result_months_df = results.select(
        "result_id", utc.month("completed_at").alias("month")
    )
    monthly_sketches_df = (
        archive.join_result_columns(
            archive.deduplicate_extractions(record_numbers_df, "field_value"),
            result_months_df,
            "inner",
        )
        .groupBy("month")
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg(strip("field_value"), precision).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here: there is only one sketch per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches_df.select(
        "month",
        "n_readings",
        hll_sketch_estimate("sketch").alias("patients"),
        hll_sketch_estimate(cumulative_sketch).alias("patients_to_date"),
    )


def frequent_values(extractions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values that account for at least ``min_share`` of their label, such as placeholders and pre-printed text.

    All such values are returned, and none with less than half that share. The frequent-items sketch is sized
    to keep its error below a quarter of ``min_share``, and the cutoff is three quarters of ``min_share``.
    """
    non_empty_df = extractions.withColumn("field_value", strip("field_value")).filter(
        col("label").isNotNull() & (col("field_value") != "")
    )
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_k = call_function(
        "approx_top_k", col("field_value"), lit(k), lit(max_items_tracked)
    )
    return (
        archive.deduplicate_extractions(non_empty_df, "label", "field_value")
        .groupBy("label")
        .agg(count("*").alias("n_label"), top_k.alias("top"))
        .select("label", inline("top").alias("field_value", "est_count"), "n_label")
        .filter(col("est_count") >= 0.75 * min_share * col("n_label"))
    )
