"""Derive job state from the service's two logs: submission receipts and poll responses.

Both logs contain duplicate rows, and a job can receive further, even conflicting, responses after it has
finished. A job's *final* response is its terminal response with the lowest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, min_by, struct

from scanfold.functions import json_text, paths, states
from scanfold.functions.columns import evaluate_once
from scanfold.operators.bloom import prefilter_by_keys
from scanfold.operators.skew import skew_lookup_join, skew_anti_join


def with_outcome(receipts: DataFrame) -> DataFrame:
    """Add the ``job_id`` parsed from each receipt's reply and the ``outcome`` of the attempt."""
    with_job_id = receipts.withColumn(
        "job_id", evaluate_once(json_text.get_member_text("reply", "id"))
    )
    return with_job_id.withColumn("outcome", states.submission_outcome())


def classify_submissions(receipts: DataFrame) -> DataFrame:
    """Return the deduplicated submission attempts with their job ID and outcome."""
    return (
        with_outcome(receipts)
        .select("attempt_id", "path", "job_id", "outcome")
        .distinct()
    )


def accepted_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts of attempts that created a tracked job, with their ``job_id``."""
    # The outcome filter implies the status filter, but only the status filter can be pushed down to the scan.
    return with_outcome(receipts.filter(col("submit_status") == 200)).filter(
        col("outcome") == states.ACCEPTED
    )


def accepted_jobs(receipts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per accepted ``job_id``, with the given columns from its first accepted receipt."""
    first = min_by(struct(*columns), "attempt_id")
    return (
        accepted_receipts(receipts)
        .groupBy("job_id")
        .agg(first.alias("first"))
        .select("job_id", "first.*")
    )


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest receipt for each ``path``."""
    latest = max_by(struct(*receipts.drop("path").columns), "attempt_id")
    return (
        receipts.groupBy("path").agg(latest.alias("latest")).select("path", "latest.*")
    )


def with_state(responses: DataFrame) -> DataFrame:
    """Add the job ``state`` derived from each response."""
    return responses.withColumn("state", evaluate_once(states.classify_response()))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return the deduplicated responses with their ``state`` and an ``is_terminal`` flag."""
    classified = with_state(responses).select("seq", "job_id", "state").distinct()
    return classified.withColumn("is_terminal", states.is_terminal())


def terminal_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that report a terminal state, with their ``state``."""
    return with_state(responses.filter(~col("http_status").eqNullSafe(404))).filter(
        states.is_terminal()
    )


def get_final_responses(responses: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``seq``, ``state``, ``finished_at`` and ``extra_columns`` from each finished job's final response.

    The extra columns are computed before the shuffle, so the response body is only shuffled if requested.
    """
    response_struct = struct(
        "seq",
        "state",
        col("ts").alias("finished_at"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    return (
        terminal_responses(responses)
        .select("job_id", "seq", evaluate_once(response_struct).alias("answer"))
        .groupBy("job_id")
        .agg(min_by("answer", "seq").alias("answer"))
        .select("job_id", "answer.*")
    )


def collect_finished(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ledger entries of finished jobs, with their final state and sidecar ``result_path``."""
    final_responses = get_final_responses(
        prefilter_by_keys(responses, entries, ["job_id"])
    )
    finished = skew_lookup_join(entries, final_responses, ["job_id"], "path", "inner")
    return finished.withColumn("result_path", paths.sidecar("path", "job_id", "state"))


def known_jobs(entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the distinct ``(job_id, path)`` pairs in the ledger or accepted receipts, with an ``in_ledger`` flag."""
    tracked = entries.select("job_id", "path", lit(True).alias("in_ledger"))
    accepted = accepted_receipts(receipts).select(
        "job_id", "path", lit(False).alias("in_ledger")
    )
    return (
        tracked.unionByName(accepted)
        .groupBy("job_id", "path")
        .agg(bool_or("in_ledger").alias("in_ledger"))
    )


def unfinished_jobs(jobs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``(job_id, path)`` rows whose job has no terminal response."""
    return skew_anti_join(jobs, terminal_responses(responses), ["job_id"], "path")
