"""Queries that update the pending-job ledger and report the status of its jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanfold.operators import logs, monitoring, results
from scanfold.plans import recovery
from scanfold.queries import sql_terms as sql
from scanfold.queries.inputs import (
    read_entries,
    read_logs,
    create_workspace_with_ledger,
)
from scanfold.sources.tables import read_table


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted jobs that are missing from the ledger and return the updated entries."""
    ledger = create_workspace_with_ledger(spark, data_dir, "append").ledger
    known_jobs = logs.known_jobs(
        ledger.entries(), read_table(spark, data_dir, "submit_receipts")
    )
    ledger.append(known_jobs.filter(~col("in_ledger")))
    return ledger.entries()


APPEND_LEDGER_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RECEIPTS_CTE}
SELECT job_id, path FROM entries UNION SELECT job_id, path FROM accepted
"""


def snapshot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger and return its remaining lines.

    Finished jobs are removed, along with blank, truncated and duplicate lines.
    """
    ledger = create_workspace_with_ledger(spark, data_dir, "snapshot").ledger
    ledger.replace(
        logs.unfinished_jobs(
            ledger.entries(), read_table(spark, data_dir, "poll_responses")
        )
    )
    return ledger.lines()


SNAPSHOT_LEDGER_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE}
SELECT job_id || ' ' || path AS line FROM entries ANTI JOIN deciding USING (job_id)
"""


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled ledger: existing entries plus accepted jobs, minus finished jobs."""
    ledger = create_workspace_with_ledger(spark, data_dir, "reconcile").ledger
    return recovery.reconcile_ledger(ledger, *read_logs(spark, data_dir))


RECONCILE_LEDGER_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE},
jobs AS (SELECT job_id, path, 'ledger' AS origin FROM entries UNION SELECT job_id, path, 'receipt' FROM accepted)
SELECT job_id, path, min(origin) AS origin FROM jobs ANTI JOIN deciding USING (job_id) GROUP BY ALL
"""


def collect_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries that a collect run would remove, without writing anything."""
    return logs.collect_finished(
        read_entries(spark, data_dir), read_table(spark, data_dir, "poll_responses")
    )


COLLECT_FINISHED_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE}
SELECT job_id, path, seq, state, ts AS finished_at, {sql.sidecar_path("path", "job_id", "state")} AS result_path
FROM entries JOIN deciding USING (job_id)
"""


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's unfinished jobs with their latest polled state."""
    return monitoring.pending_backlog(
        read_entries(spark, data_dir), read_table(spark, data_dir, "poll_responses")
    )


PENDING_BACKLOG_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE},
backlog AS (SELECT * FROM entries ANTI JOIN deciding USING (job_id))
SELECT job_id, path, count(seq) AS n_polls, max(ts) AS last_polled_at,
       coalesce(last(state ORDER BY ts, seq), 'never_polled') AS last_state,
       (SELECT count(DISTINCT job_id) FROM backlog) AS total_pending
FROM backlog LEFT JOIN responses USING (job_id) GROUP BY job_id, path
"""


def derive_artifact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the paths of all artifacts that each pending job can produce."""
    return results.derive_artifact_paths(read_entries(spark, data_dir))


DERIVE_ARTIFACT_PATHS_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT job_id, path, state, {sql.sidecar_path("path", "job_id", "state")} AS result_path,
       result_path[:-6] || '.csv' AS csv_path, result_path[:-6] AS pid_folder,
       regexp_extract(result_path, '^(.*)_', 1) || '.pdf' AS source_pdf, source_pdf[:-5] || '_dv.pdf' AS annotated_pdf
FROM (SELECT *, unnest(['completed', 'error']) AS state FROM entries)
"""
