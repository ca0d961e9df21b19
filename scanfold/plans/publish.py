"""Publish all outputs for finished extraction jobs in a single restartable job."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    length,
    lit,
    max_by,
    struct,
    when,
)

from scanfold.functions import paths, states
from scanfold.operators import results
from scanfold.operators.skew import skew_lookup_join, with_group_aggregates
from scanfold.plans.collect import PollingConfig, poll_ledger, write_sidecars
from scanfold.plans.embed import write_annotated
from scanfold.service import ExtractionService
from scanfold.session import materialize
from scanfold.sources.corpus import Corpus
from scanfold.sources.versioned import VersionedTable
from scanfold.sources.workspace import Workspace

_MANIFEST = "publish_manifest"
_ENTRY = ["job_id", "path"]


def collect_and_publish(
    corpus: Corpus,
    service: ExtractionService,
    workspace: Workspace,
    polling: PollingConfig = PollingConfig(),
) -> DataFrame:
    """Write sidecars for ledger jobs in a terminal state, plus CSVs, an audit and a PDF for completed jobs.

    A job is removed from the ledger only after all its outputs and its manifest row exist, so a restart writes
    any missing outputs. Returns the cumulative manifest across runs, with one row per completed ledger entry.
    """
    poll_ledger(
        workspace,
        service,
        functools.partial(_publish_results, corpus=corpus, workspace=workspace),
        polling,
    )
    return read_published_manifest(workspace)


def read_published_manifest(workspace: Workspace) -> DataFrame:
    """Read the manifest, marking an embedded job ``superseded`` if a newer job was embedded in the same PDF."""
    manifest = workspace.table(_MANIFEST).latest(_ENTRY)
    was_embedded = col("pdf_status") == "embedded"
    with_latest_job = with_group_aggregates(
        _with_pdf_path(manifest),
        ["pdf_path"],
        "job_id",
        newest=F.max(when(was_embedded, _job_recency_key())),
    )
    status = when(
        was_embedded & (_job_recency_key() < col("newest")), "superseded"
    ).otherwise(col("pdf_status"))
    return with_latest_job.withColumn("pdf_status", status).select(*manifest.columns)


def published_audit(workspace: Workspace) -> DataFrame:
    """Return the latest page audit for each published result."""
    return workspace.table("published_audit").latest(["result_path"])


def _publish_results(
    answers: DataFrame, corpus: Corpus, workspace: Workspace
) -> DataFrame:
    answers = materialize(answers)
    sidecars = write_sidecars(answers, corpus.tree)
    completed = _with_pdf_path(answers.filter(col("state") == states.COMPLETED))
    manifest = workspace.table(_MANIFEST)
    output_stats = _write_csvs_and_audit(completed, corpus, workspace)
    embedded = _embed_latest_results(completed, corpus, manifest)
    pdf_status = (
        when(col("newest").isNull(), "no_pdf")
        .when(col("read_error").isNotNull(), states.UNREADABLE)
        .when(col("pdf_error").isNotNull(), "bad_pdf")
        .when(col("newest") != col("job_id"), "superseded")
        .otherwise("embedded")
    )
    published = manifest.append(
        skew_lookup_join(completed.drop("body"), embedded, ["pdf_path"], "job_id")
        .join(output_stats, "result_path")
        .select(
            *_ENTRY,
            "result_path",
            "csv_rows",
            "pid_files",
            "n_missing_pages",
            pdf_status.alias("pdf_status"),
            coalesce("csv_error", "read_error", "write_error").alias("problem"),
        )
    )
    failures = published.filter(col("problem").isNotNull()).select(*_ENTRY, "problem")
    first_error = coalesce("write_error", "problem")
    return (
        sidecars.join(failures, _ENTRY, "left")
        .withColumn("write_error", first_error)
        .drop("problem")
    )


def _write_csvs_and_audit(
    completed: DataFrame, corpus: Corpus, workspace: Workspace
) -> DataFrame:
    """Write the CSVs and the page audit, and return output counts per ``result_path``."""
    parsed = materialize(
        results.parse_results(
            completed.select(col("result_path").alias("path"), "body")
        )
    )
    files = corpus.tree.write(results.csv_files(parsed, split_on_pid=True), "csv_path")
    audit = workspace.table("published_audit").append(
        results.audit_pages(parsed).distinct()
    )
    counts = files.groupBy("result_path").agg(
        F.max(when(col("pid").isNull(), col("n_rows"))).alias("csv_rows"),
        count_distinct("pid").alias("pid_files"),
        F.max("write_error").alias("csv_error"),
    )
    return counts.join(audit.select("result_path", "n_missing_pages"), "result_path")


def _embed_latest_results(
    completed: DataFrame, corpus: Corpus, manifest: VersionedTable
) -> DataFrame:
    """Annotate each PDF with its ``newest`` job's result. A late-arriving older job never overwrites a newer one."""
    candidates = completed.select("pdf_path", "job_id", "body")
    if manifest.exists():
        already_embedded = manifest.read().filter(
            (col("pdf_status") == "embedded") & col("problem").isNull()
        )
        previous_jobs = _with_pdf_path(already_embedded).select("pdf_path", "job_id")
        candidates = candidates.unionByName(previous_jobs, allowMissingColumns=True)
    is_incoming = col("body").isNotNull()
    latest_job = max_by(
        struct(col("job_id").alias("newest"), "body"),
        struct(_job_recency_key(), is_incoming),
    )
    latest_per_pdf = candidates.groupBy("pdf_path").agg(
        latest_job.alias("chosen"), bool_or(is_incoming).alias("has_news")
    )
    return write_annotated(
        latest_per_pdf.filter("has_news").select("pdf_path", "chosen.*"), corpus
    )


def _job_recency_key() -> Column:
    """Return a sort key of job ID length, then ID, so numeric IDs sort by value and non-numeric IDs still work."""
    return struct(length("job_id").alias("digits"), "job_id")


def _with_pdf_path(entries: DataFrame) -> DataFrame:
    return entries.withColumn("pdf_path", concat(paths.base("path"), lit(".pdf")))
