"""Validation of stored results against their submission receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, concat_ws, isnan, transform, when

from scanfold.functions import envelopes, paths
from scanfold.operators import logs, planning, results
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize


def join_results_to_receipts(result_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Parse each completed sidecar and add the ``sent_path`` and ``threshold`` from its job's first receipt."""
    sidecars_df = planning.completed_sidecars(result_files).select(
        col("result_path").alias("path"), "body"
    )
    confidences = transform(
        "records", lambda record: envelopes.extraction(record)["confidence"]
    )
    parsed_df = results.parse_results(sidecars_df).select(
        "result_path",
        "parse_status",
        paths.sidecar_job_id("result_path").alias("job_id"),
        "document_name",
        "pages_processed",
        array_min(confidences).alias("least_confidence"),
    )
    accepted_jobs_df = logs.accepted_jobs(
        receipts, "path", "threshold"
    ).withColumnRenamed("path", "sent_path")
    return skew_lookup_join(
        materialize(parsed_df), accepted_jobs_df, ["job_id"], "result_path"
    )


def find_failed_checks(
    results_with_receipts: DataFrame, page_counts: DataFrame
) -> DataFrame:
    """List the failed checks of each result that has a ``RESULT`` array, as comma-separated ``reasons``.

    Expects the output of ``join_results_to_receipts``.
    """
    page_count = col("page_count")
    failure_conditions = {
        "misplaced": paths.sidecar_base("result_path") != paths.base("sent_path"),
        "wrong_name": ~col("document_name").eqNullSafe(paths.name("sent_path")),
        "wrong_pages": page_count.isNotNull()
        & ~page_count.eqNullSafe(col("pages_processed")),
        "below_threshold": ~isnan("threshold")
        & (col("least_confidence") < col("threshold")),
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    reasons = when(col("sent_path").isNull(), "no_receipt").otherwise(failed_checks)
    joined_df = skew_lookup_join(
        results_with_receipts.filter(col("parse_status").isin("ok", "empty")),
        page_counts,
        ["sent_path"],
        "result_path",
    )
    return joined_df.select(
        "result_path", "sent_path", "page_count", reasons.alias("reasons")
    )
