"""Rebuild the ledger from the logs after a crash or a migration from another tool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, lit, regexp_replace, when

from scanfold.functions import json_text, paths
from scanfold.operators import logs
from scanfold.session import materialize
from scanfold.sources.ledger import Ledger
from scanfold.sources.workspace import Workspace

_QUARANTINE_TABLE = "quarantined_sidecars"
_STATE_SUFFIX_PATTERN = r"\.(completed|error)\.json\z"


def reconcile_ledger(
    ledger: Ledger, receipts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add accepted jobs to the ledger and remove jobs that have reached a terminal state.

    Accepted jobs are appended first so that an interruption loses none of them. Replaying the same logs is
    idempotent. Returns the ledger entries, each with its ``origin``: ``ledger`` or ``receipt``.
    """
    known_jobs = materialize(logs.known_jobs(ledger.entries(), receipts))
    ledger.append(known_jobs.filter(~col("in_ledger")))
    pending = materialize(logs.unfinished_jobs(known_jobs, responses))
    ledger.replace(pending)
    return pending.select(
        "job_id",
        "path",
        when(col("in_ledger"), "ledger").otherwise("receipt").alias("origin"),
    )


def resume_after_stop(
    workspace: Workspace, receipts: DataFrame, result_files: DataFrame
) -> DataFrame:
    """Rebuild the ledger so that every job without a fully written result is polled again.

    Returns each known ``(job_id, path)`` with an ``in_ledger`` flag and its ``status``: ``stored``,
    ``damaged`` (only a partially written sidecar), ``waiting`` or ``lost``. Partially written sidecars are
    copied to the ``quarantined_sidecars`` table; they remain in the file tree, but planning ignores them.
    """
    is_valid = col("whole")
    sidecars = result_files.filter(col("path").rlike(_STATE_SUFFIX_PATTERN))
    checked = materialize(
        sidecars.withColumn("whole", json_text.is_object("body")).withColumn(
            "body", when(~is_valid, col("body"))
        )
    )
    workspace.table(_QUARANTINE_TABLE).replace(checked.filter(~is_valid).drop("whole"))
    job_key = regexp_replace("path", _STATE_SUFFIX_PATTERN, "").alias("name")
    validity_by_job = checked.groupBy(job_key).agg(bool_or(is_valid).alias("whole"))
    status = (
        when(is_valid, "stored")
        .when(~is_valid, "damaged")
        .when(col("in_ledger"), "waiting")
        .otherwise("lost")
    )
    jobs = materialize(
        logs.known_jobs(workspace.ledger.entries(), receipts)
        .withColumn("name", concat(paths.base("path"), lit("_"), "job_id"))
        .join(validity_by_job, "name", "left")
        .select("job_id", "path", "in_ledger", status.alias("status"))
    )
    workspace.ledger.replace(jobs.filter(col("status") != "stored"))
    return jobs


def exclude_quarantined(result_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop quarantined sidecars from a file listing, unless they were rewritten after being quarantined."""
    quarantine = workspace.table(_QUARANTINE_TABLE)
    if not quarantine.exists():
        return result_files
    return result_files.join(quarantine.read(), ["path", "modified_at"], "left_anti")
