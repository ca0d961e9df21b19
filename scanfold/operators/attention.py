"""Report issues that need manual review after a run: pending jobs, unusable results, and missing or unassigned pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    named_struct,
    transform,
    when,
)

from scanfold.functions import states

FINDING_KINDS = ("pending_job", "unusable_result", "missing_pages", "pages_without_pid")


def findings(pending: DataFrame, audit: DataFrame) -> DataFrame:
    """Return one row (``kind``, ``path``, ``item``, ``n_pages``) per pending ledger entry and per page audit issue."""
    pending_jobs = pending.select(
        lit("pending_job").alias("kind"), "path", col("job_id").alias("item")
    )
    return pending_jobs.unionByName(audit_findings(audit), allowMissingColumns=True)


def audit_findings(audit: DataFrame) -> DataFrame:
    """List each unusable result with its reason, and each range of missing or unassigned pages as ``FIRST..LAST``."""
    status = col("parse_status")
    reason = when(
        (status == "no_result") & (col("state") == states.ERROR), states.ERROR
    ).otherwise(status)
    unusable_findings = array(_build_finding("unusable_result", reason, lit(None)))
    page_findings = concat(
        _page_ranges_to_findings("missing_pages", "missing_runs"),
        _page_ranges_to_findings("pages_without_pid", "runs_without_pid"),
    )
    exploded = audit.select(
        col("result_path").alias("path"),
        inline(coalesce(page_findings, unusable_findings)),
    )
    return exploded.select("kind", "path", "item", "n_pages")


def _page_ranges_to_findings(kind: str, ranges_column: str) -> Column:
    def to_finding(page_range: Column) -> Column:
        first = page_range["first"].cast("bigint")
        last = page_range["last"]
        return _build_finding(kind, concat_ws("..", first, last), last - first + 1)

    return transform(ranges_column, to_finding)


def _build_finding(kind: str, item: Column, n_pages: Column) -> Column:
    return named_struct(
        lit("kind"),
        lit(kind),
        lit("item"),
        item,
        lit("n_pages"),
        n_pages.cast("bigint"),
    )
