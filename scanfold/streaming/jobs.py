"""Track job status from the streaming receipt and response logs.

Both logs feed one streaming aggregation keyed by job. State per job has a fixed size, rows are partially aggregated
before the shuffle however many responses a job has, and arrival order across the logs doesn't matter. There is no
watermark: a job may stay pending across any number of runs, and its response must not be dropped as late data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions import utc
from scanfold.operators import logs
from scanfold.sources.versioned import VersionedTable
from scanfold.sources.workspace import Workspace
from scanfold.streaming import sinks

JOB_TIMEOUT_SECONDS = 240

_FINISHED_SCHEMA = (
    "job_id string, path string, state string, seq bigint, finished_at timestamp"
)
_JOB_STATE_SCHEMA = """struct<
    receipt: struct<attempt_id: bigint, path: string, submitted_at: timestamp>,
    answer: struct<seq: bigint, state: string, ts: timestamp>>"""
_ALERTS_SCHEMA = "job_id string, path string, submitted_at timestamp, due_at timestamp, raised boolean"


def track_jobs(
    receipts: DataFrame,
    responses: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each job to ``finished_jobs`` once, as soon as it has an accepted receipt and a terminal response.

    Every later row for a job updates its aggregate again, so the output is deduplicated in streaming state.
    A micro-batch therefore touches only its own jobs' state and needs no lookup in the output table.
    """
    finished_df = (
        _build_job_events(receipts, responses)
        .groupBy("job_id")
        .agg(F.min("receipt").alias("receipt"), F.min("answer").alias("answer"))
        .filter(col("receipt").isNotNull() & col("answer").isNotNull())
        # Spark 4.1 can't run a second stateful operator in an aggregation's task, so deduplicate on a separate key.
        .withColumn("emitted", col("job_id").cast("binary"))
        .dropDuplicates(["emitted"])
        .select(
            "job_id",
            "receipt.path",
            "answer.state",
            "answer.seq",
            col("answer.ts").alias("finished_at"),
        )
    )
    return sinks.start(
        finished_df,
        workspace,
        "finished_jobs",
        sinks.make_idempotent_writer(_finished_jobs_table(workspace)),
        interval,
    )


def finished_jobs(workspace: Workspace) -> DataFrame:
    """Return the jobs that ``track_jobs`` has emitted."""
    return _finished_jobs_table(workspace).read()


def read_waiting_jobs(workspace: Workspace) -> DataFrame:
    """Read the jobs that ``track_jobs`` hasn't emitted yet from its state store, whether or not it is running.

    If ``waiting_for`` is ``answer``, the job has a ``path`` and ``submitted_at`` but no terminal response. If it is
    ``receipt``, the job has a ``state`` and ``finished_at`` but no receipt linking it to a document.
    """
    state_df = sinks.read_operator_state(workspace, "finished_jobs", "stateStoreSave")
    if state_df is None:
        state_df = workspace.spark.createDataFrame(
            [], f"key struct<job_id: string>, value {_JOB_STATE_SCHEMA}"
        )
    jobs_df = state_df.select(
        "key.job_id", col("value").cast(_JOB_STATE_SCHEMA).alias("job")
    ).select("job_id", "job.*")
    waiting_for = when(col("answer").isNull(), "answer").when(
        col("receipt").isNull(), "receipt"
    )
    return jobs_df.filter(waiting_for.isNotNull()).select(
        "job_id",
        waiting_for.alias("waiting_for"),
        "receipt.path",
        "receipt.submitted_at",
        "answer.state",
        col("answer.ts").alias("finished_at"),
    )


def watch_deadlines(
    receipts: DataFrame,
    responses: DataFrame,
    workspace: Workspace,
    patience_seconds: int = JOB_TIMEOUT_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into ``job_alerts`` each accepted job's deadline and whether it lacks an on-time terminal response.

    Deadlines use event time (when the job was polled), so an on-time response that is logged late clears the alert.
    """
    due_at = utc.add_seconds("receipt.submitted_at", patience_seconds)
    deadlines_df = (
        _build_job_events(receipts, responses)
        .groupBy("job_id")
        .agg(F.min("receipt").alias("receipt"), F.min("answer.ts").alias("answered_at"))
        .filter(col("receipt").isNotNull())
        .select(
            "job_id",
            "receipt.path",
            "receipt.submitted_at",
            due_at.alias("due_at"),
            (col("answered_at").isNull() | (col("answered_at") > due_at)).alias(
                "raised"
            ),
        )
    )
    return sinks.start(
        deadlines_df,
        workspace,
        "job_alerts",
        sinks.make_idempotent_writer(_job_alerts_table(workspace), ["job_id"]),
        interval,
    )


def read_overdue_jobs(workspace: Workspace, as_of: datetime | None = None) -> DataFrame:
    """Return the active alerts. While the logs are still growing, pass ``as_of`` to exclude jobs not yet due."""
    alerts_df = (
        _job_alerts_table(workspace).latest(["job_id"]).filter("raised").drop("raised")
    )
    return alerts_df if as_of is None else alerts_df.filter(col("due_at") < lit(as_of))


def _build_job_events(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Union both logs into rows of ``job_id`` and a ``receipt`` or ``answer`` struct that sorts by log position."""
    accepted_df = logs.accepted_receipts(receipts).select(
        "job_id", struct("attempt_id", "path", "submitted_at").alias("receipt")
    )
    terminal_df = logs.terminal_responses(responses).select(
        "job_id", struct("seq", "state", "ts").alias("answer")
    )
    return accepted_df.unionByName(terminal_df, allowMissingColumns=True)


def _finished_jobs_table(workspace: Workspace) -> VersionedTable:
    return workspace.table("finished_jobs", _FINISHED_SCHEMA)


def _job_alerts_table(workspace: Workspace) -> VersionedTable:
    return workspace.table("job_alerts", _ALERTS_SCHEMA)
