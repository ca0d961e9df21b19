"""Map the service's HTTP responses to job states and submission outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from scanfold.functions import json_text
from scanfold.functions.columns import ColumnOrName, column, let

COMPLETED = "completed"
ERROR = "error"
IN_PROGRESS = "inprogress"
NOT_FOUND = "404error"
PENDING = "pending"

UNREADABLE = "unreadable"

ACCEPTED = "accepted"
OUTCOMES = ("no_location", "upload_failed", "submit_failed", "untracked", ACCEPTED)


def classify_response(
    http_status: ColumnOrName = "http_status", body: ColumnOrName = "body"
) -> Column:
    """Classify a poll response.

    Status 404 overrides the body. Otherwise the body's ``state`` is matched case-insensitively. Anything other
    than a terminal state counts as in progress, so that a malformed response never ends a job.
    """

    def classify(reported_state: Column) -> Column:
        terminal_matches = (
            when(reported_state.rlike(rf"(?i)^{state}\z"), state)
            for state in (COMPLETED, ERROR)
        )
        return coalesce(*terminal_matches, lit(IN_PROGRESS))

    reported_state = json_text.parse_object(body, "state: string")["state"]
    return when(column(http_status) == 404, NOT_FOUND).otherwise(
        let(reported_state, classify)
    )


def is_terminal(state: ColumnOrName = "state") -> Column:
    """Return whether a job state is terminal. A job that the service can't find is still polled."""
    return column(state).isin(COMPLETED, ERROR)


def is_service_failure(http_status: ColumnOrName = "http_status") -> Column:
    """Return whether a call timed out or failed with a server error."""
    return column(http_status).isNull() | (column(http_status) >= 500)


def submission_outcome(job_id: ColumnOrName = "job_id") -> Column:
    """Classify a submission receipt as one of ``OUTCOMES``: the step that failed, or ``accepted``.

    A job id returned with any status other than 200 is ``untracked``: the job may exist, but isn't polled.
    """
    return (
        when(col("upload_location").isNull(), "no_location")
        .when(
            col("upload_status").isNull() | (col("upload_status") >= 300),
            "upload_failed",
        )
        .when(column(job_id).isNull(), "submit_failed")
        .when(col("submit_status") == 200, ACCEPTED)
        .otherwise("untracked")
    )
