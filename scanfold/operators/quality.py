"""Quality metrics for the extraction models, based on confidence scores and reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    stack,
    when,
)

from scanfold.functions import utc
from scanfold.functions.columns import coalesce_unknown, total
from scanfold.functions.envelopes import DEFAULT_THRESHOLD
from scanfold.operators import archive
from scanfold.operators.skew import skew_lookup_join, with_running_sums
from scanfold.session import materialize

SWEEP_THRESHOLDS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.99)


def threshold_sweep(
    extractions: DataFrame,
    results: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count the fields, pages and encounters retained at each confidence threshold, per model.

    A page or encounter is retained if its most confident field is. A single pass therefore finds the highest
    threshold that each field, page and encounter meets, and only per-result counts are joined to their model.
    """
    cutoffs = sorted({float(threshold) for threshold in thresholds})
    max_cutoff = coalesce(
        *(when(archive.is_confident(cutoff), cutoff) for cutoff in reversed(cutoffs))
    )
    grouping_sets = [
        ["result_id", "word", "field_passes"],
        ["result_id", "page"],
        ["result_id", "pid"],
    ]
    per_result = (
        extractions.withColumns(
            {
                "word": archive.position_bitmap_bucket(),
                "field_passes": max_cutoff,
                "passes": max_cutoff,
            }
        )
        .groupingSets(grouping_sets, "result_id", "word", "field_passes", "page", "pid")
        .agg(
            F.max("passes").alias("passes"),
            archive.count_distinct_positions().alias("n"),
        )
        .groupBy("result_id", "passes")
        .agg(
            F.sum(when(col("word").isNotNull(), col("n"))).alias("n_fields"),
            count("page").alias("n_pages"),
            count("pid").alias("n_encounters"),
        )
    )

    def sum_retained(count_col: str) -> Column:
        return total(when(col("passes") >= col("threshold"), col(count_col)))

    return (
        per_result.join(results.select("result_id", "model"), "result_id", "left")
        .withColumn("threshold", explode(lit(cutoffs)))
        .groupBy(coalesce_unknown("model"), "threshold")
        .agg(
            sum_retained("n_fields").alias("n_kept"),
            (sum_retained("n_fields") / F.sum("n_fields")).alias("kept_share"),
            sum_retained("n_pages").alias("n_pages"),
            sum_retained("n_encounters").alias("n_encounters"),
        )
    )


def model_scorecard(
    extractions: DataFrame,
    results: DataFrame,
    reviews: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Summarize extraction confidence and the accuracy of reviewed extractions per model and label."""
    labelled = extractions.filter(col("label").isNotNull())
    with_verdicts = archive.join_review_verdicts(
        labelled, reviews, ["label", "confidence"], "left"
    )
    return (
        archive.join_result_columns(with_verdicts, results.select("result_id", "model"))
        .groupBy(coalesce_unknown("model"), "label")
        .agg(
            count("*").alias("n_extractions"),
            count_if(archive.is_confident(threshold)).alias("n_confident"),
            avg(when(archive.has_valid_confidence(), col("confidence"))).alias(
                "mean_confidence"
            ),
            count("is_correct").alias("n_reviewed"),
            avg(col("is_correct").cast("int")).alias("accuracy"),
        )
    )


def confidence_drift(
    extractions: DataFrame, results: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` of each model's monthly confidences from its previous month."""
    with_model = results.filter(col("model").isNotNull())
    result_months = with_model.select(
        "result_id", "model", utc.month("completed_at").alias("month")
    )
    scored = archive.deduplicate_extractions(
        extractions.filter(archive.has_valid_confidence()), "confidence"
    )
    histogram = materialize(
        archive.join_result_columns(scored, result_months, "inner")
        .groupBy("model", "month", "confidence")
        .count()
    )
    n_confident = total(when(archive.is_confident(threshold), col("count")))
    monthly_stats = histogram.groupBy("model", "month").agg(
        F.sum("count").alias("n"),
        (n_confident / F.sum("count")).alias("confident_share"),
    )
    return monthly_stats.join(
        _compute_ks_distances(histogram, monthly_stats), ["model", "month"], "left"
    )


def _compute_ks_distances(histogram: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    """Align each month's histogram with the previous month's and return the maximum difference between their CDFs."""
    month_window = Window.partitionBy("model").orderBy("month")
    adjacent_months = monthly_stats.select(
        "model",
        "month",
        "n",
        lag("n").over(month_window).alias("previous_n"),
        lead("month").over(month_window).alias("next_month"),
        lead("n").over(month_window).alias("next_n"),
    )
    group_keys = ["model", "month", "n_now", "n_before"]
    current_cols = ["month", "n", "previous_n", "count", lit(0).cast("bigint")]
    baseline_cols = ["next_month", "next_n", "n", lit(0).cast("bigint"), "count"]
    stacked = stack(lit(2), *current_cols, *baseline_cols).alias(
        "month", "n_now", "n_before", "now", "before"
    )
    aligned = (
        skew_lookup_join(
            histogram, adjacent_months, ["model", "month"], "confidence", "inner"
        )
        .select("model", "confidence", stacked)
        .dropna()
        .groupBy(*group_keys, "confidence")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cumulative = with_running_sums(
        aligned, group_keys, ["confidence"], up_to_now="now", up_to_before="before"
    )
    cdf_diff = F.abs(
        col("up_to_now") / col("n_now") - col("up_to_before") / col("n_before")
    )
    return cumulative.groupBy("model", "month").agg(F.max(cdf_diff).alias("distance"))


def review_queue(
    extractions: DataFrame,
    reviews: DataFrame,
    results: DataFrame,
    per_label: int = 100,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the ``per_label`` least confident unreviewed extractions below the threshold for each label."""
    low_confidence = extractions.filter(
        col("label").isNotNull() & (col("confidence") < threshold)
    )
    unreviewed = archive.join_review_verdicts(
        low_confidence, reviews, ["page", "label", "confidence"], "left_anti"
    )
    sort_keys = ["confidence", *archive.EXTRACTION_KEY]
    # Up to this limit, Spark's window group limit optimization keeps only each task's top-k rows before the shuffle.
    if per_label <= int(
        extractions.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    ):
        ranked = unreviewed.withColumn(
            "queue_no",
            row_number().over(Window.partitionBy("label").orderBy(*sort_keys)),
        )
    else:
        ranked = with_running_sums(
            unreviewed, ["label"], sort_keys, source=low_confidence, queue_no=lit(1)
        )
    return (
        ranked.filter(col("queue_no") <= per_label)
        .withColumn("queue_no", col("queue_no").cast("int"))
        .join(results.select("result_id", "document_path"), "result_id", "left")
        .select(
            "label",
            "queue_no",
            *archive.EXTRACTION_KEY,
            "page",
            "confidence",
            "document_path",
        )
    )
