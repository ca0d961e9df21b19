"""Filter, order, validate and compare archived extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    lower,
    row_number,
    shiftright,
    struct,
    when,
)

from scanfold.functions.columns import strip_to_null
from scanfold.functions.envelopes import DEFAULT_THRESHOLD
from scanfold.operators import archive
from scanfold.operators.skew import (
    skew_lookup_join,
    with_group_aggregates,
    with_running_sums,
)


def filter_confidence(
    extractions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the deduplicated extractions whose confidence is at least ``threshold``."""
    confident = extractions.filter(archive.is_confident(threshold))
    return archive.deduplicate_extractions(
        confident, "page", "label", "confidence", "pid", "field_value"
    )


def order_extractions(extractions: DataFrame) -> DataFrame:
    """Assign row numbers within each result, ordered by page, label and descending confidence, nulls last."""
    deduplicated = archive.deduplicate_extractions(
        extractions, "page", "label", "confidence"
    )
    order = [
        asc_nulls_last("page"),
        asc_nulls_last("label"),
        desc_nulls_last("confidence"),
        "pos",
    ]
    numbered = with_running_sums(
        deduplicated, ["result_id"], order, source=extractions, row_no=lit(1)
    )
    return numbered.select(
        *archive.EXTRACTION_KEY, "row_no", "page", "label", "confidence"
    )


def best_extraction_per_page(extractions: DataFrame) -> DataFrame:
    """Return the most confident extraction for each page and label, with the number of candidates."""
    value_columns = ["confidence", "pid", "field_value"]
    candidates = extractions.filter(col("page").isNotNull() & col("label").isNotNull())
    return (
        archive.deduplicate_extractions(candidates, "page", "label", *value_columns)
        .groupBy("result_id", "page", "label")
        .agg(
            F.min(archive.confidence_sort_key(*value_columns)).alias("best"),
            count("*").alias("n_candidates"),
        )
        .select(
            "result_id",
            "page",
            "label",
            *(f"best.{name}" for name in ["pos", *value_columns]),
            "n_candidates",
        )
    )


def check_extractions(extractions: DataFrame, results: DataFrame) -> DataFrame:
    """Deduplicate and validate extractions. ``reasons`` lists the failed checks and is empty for valid rows."""
    page = col("page")
    failure_conditions = {
        "no_result": col("has_result").isNull(),
        "bad_page": page.isNull() | (page < 1) | (page > col("pages_processed")),
        "no_label": strip_to_null("label").isNull(),
        "bad_confidence": ~archive.has_valid_confidence().eqNullSafe(True),
    }
    deduplicated = archive.deduplicate_extractions(
        extractions, *extractions.drop(*archive.EXTRACTION_KEY).columns
    )
    page_limits = results.select(
        "result_id", "pages_processed", lit(True).alias("has_result")
    )
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    return archive.join_result_columns(deduplicated, page_limits).select(
        *deduplicated.columns, reasons.alias("reasons")
    )


def label_variants(extractions: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent label only in case or surrounding whitespace.

    Exact comparisons miss these variants.
    """
    label_counts = (
        archive.partial_counts(extractions, "label")
        .groupBy("label")
        .agg(F.sum("n").alias("n_extractions"))
        .withColumn("folded", lower(strip_to_null("label")))
    )
    most_frequent = F.min(struct(-col("n_extractions"), "label"))["label"]
    return (
        with_group_aggregates(
            label_counts,
            ["folded"],
            "label",
            main_label=most_frequent,
            n_main=F.max("n_extractions"),
        )
        .filter(col("label") != col("main_label"))
        .drop("folded")
    )


def reprocess_diff(results: DataFrame, extractions: DataFrame) -> DataFrame:
    """Diff each document's last two results, returning the best values that were added, removed or changed."""
    best_values = (
        extractions.filter(col("page").isNotNull() & col("label").isNotNull())
        .groupBy("result_id", "page", "label")
        .agg(
            F.min(archive.confidence_sort_key("field_value"))["field_value"].alias(
                "value"
            )
        )
    )
    is_new = col("result_id") == col("new_result_id")
    old_value, new_value = (
        F.max(when(condition, col("value"))) for condition in (~is_new, is_new)
    )
    change = (
        when(bool_and(is_new), "added")
        .when(bool_and(~is_new), "removed")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return (
        skew_lookup_join(
            best_values,
            _last_two_results(results),
            ["result_id"],
            shiftright("page", 6),
            "inner",
        )
        .groupBy("document_path", "page", "label", "old_result_id", "new_result_id")
        .agg(
            change.alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(col("change").isNotNull())
    )


def _last_two_results(results: DataFrame) -> DataFrame:
    """Return the last two results of each document that has at least two, with both result IDs on each row."""
    # The rank filter lets each task keep only two results per document before the shuffle.
    newest_first = Window.partitionBy("document_path").orderBy(
        desc("completed_at"), desc("result_id")
    )
    return (
        results.withColumn("age", row_number().over(newest_first))
        .filter(col("age") <= 2)
        .groupBy("document_path")
        .agg(
            F.max(when(col("age") == 2, col("result_id"))).alias("old_result_id"),
            F.max(when(col("age") == 1, col("result_id"))).alias("new_result_id"),
        )
        .filter(col("old_result_id").isNotNull())
        .withColumn("result_id", explode(array("old_result_id", "new_result_id")))
    )
