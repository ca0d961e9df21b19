"""Streaming aggregations of service traffic.

The logs contain duplicate rows, so their ids are kept in the state store for deduplication. By default the state
never expires and no late rows are dropped. Set ``max_lateness``, such as ``"3 days"``, to bound the state with a
watermark; rows that arrive later than that are then ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions import states, utc
from scanfold.functions.columns import coalesce_unknown
from scanfold.operators import logs
from scanfold.sources.versioned import VersionedTable
from scanfold.sources.workspace import Workspace
from scanfold.streaming import sinks

RUN_GAP_SECONDS = 30 * 60

_COUNTED_STATES = {
    "n_not_found": states.NOT_FOUND,
    "n_completed": states.COMPLETED,
    "n_error": states.ERROR,
    "n_inprogress": states.IN_PROGRESS,
}
_SLOT_KEY_COLUMNS = ["service", "slot_start"]


def count_responses(
    responses: DataFrame,
    workspace: Workspace,
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes response counts per UTC hour and state to the ``poll_health`` table."""
    response_states = logs.with_state(responses).select(
        "seq", "ts", "state", states.is_service_failure().alias("failed")
    )
    hourly_counts = (
        _deduplicate_stream(response_states, "ts", max_lateness)
        .groupBy(window("ts", "1 hour"))
        .agg(
            count("*").alias("n_responses"),
            *(
                count_if(col("state") == state).alias(name)
                for name, state in _COUNTED_STATES.items()
            ),
            count_if("failed").alias("n_failed"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "n_responses",
            *_COUNTED_STATES,
            "n_failed",
        )
    )
    return sinks.start(
        hourly_counts,
        workspace,
        "poll_health",
        sinks.make_idempotent_writer(_poll_health_table(workspace), ["hour_start"]),
        interval,
    )


def poll_health(workspace: Workspace) -> DataFrame:
    """Return the latest response counts for each hour."""
    return _poll_health_table(workspace).latest(["hour_start"])


def count_submissions(
    receipts: DataFrame,
    workspace: Workspace,
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes attempt counts per service and time slot to ``submission_slots``.

    Slots are tumbling windows of ``RUN_GAP_SECONDS``. A session window would send all attempts of a busy service
    to a single task. A slot is too short to contain a gap between runs, so every run consists of whole slots,
    which can be aggregated in parallel across the cluster.
    """
    attempts = logs.with_outcome(receipts).select(
        "attempt_id", "submitted_at", coalesce_unknown("service"), "outcome"
    )
    slot_counts = (
        _deduplicate_stream(attempts, "submitted_at", max_lateness)
        .groupBy("service", window("submitted_at", f"{RUN_GAP_SECONDS} seconds"))
        .agg(
            F.min(unix_micros("submitted_at")).alias("first"),
            F.max(unix_micros("submitted_at")).alias("last"),
            count("*").alias("n_attempts"),
            count_if(col("outcome") == states.ACCEPTED).alias("n_accepted"),
        )
        .select(
            "service",
            col("window.start").alias("slot_start"),
            timestamp_micros("first").alias("started_at"),
            timestamp_micros("last").alias("ended_at"),
            "n_attempts",
            "n_accepted",
        )
    )
    return sinks.start(
        slot_counts,
        workspace,
        "submission_slots",
        sinks.make_idempotent_writer(
            _submission_slots_table(workspace), _SLOT_KEY_COLUMNS
        ),
        interval,
    )


def read_submission_runs(workspace: Workspace) -> DataFrame:
    """Sessionize each service's attempts into runs. A late attempt that closes a gap merges two runs."""
    # Window partitions stay small: at most 48 rows per service per day.
    service_window = Window.partitionBy("service").orderBy("slot_start")
    is_new_run = (
        utc.seconds_between(lag("ended_at").over(service_window), "started_at")
        > RUN_GAP_SECONDS
    )
    return (
        _submission_slots_table(workspace)
        .latest(_SLOT_KEY_COLUMNS)
        .withColumn("after_gap", is_new_run)
        .withColumn("run", count_if("after_gap").over(service_window))
        .groupBy("service", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_accepted").alias("n_accepted"),
        )
        .drop("run")
    )


def _deduplicate_stream(
    df: DataFrame, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    # Deduplicate map-side first: in a stream, Spark shuffles all duplicates of a row to one task before dropping any.
    locally_deduplicated = df.mapInArrow(_deduplicate_within_batches, df.schema)
    return (
        locally_deduplicated.withWatermark(event_time_col, max_lateness)
        if max_lateness
        else locally_deduplicated
    ).distinct()


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _poll_health_table(workspace: Workspace) -> VersionedTable:
    count_columns_ddl = ", ".join(
        f"{name} bigint" for name in ("n_responses", *_COUNTED_STATES, "n_failed")
    )
    return workspace.table("poll_health", f"hour_start timestamp, {count_columns_ddl}")


def _submission_slots_table(workspace: Workspace) -> VersionedTable:
    return workspace.table(
        "submission_slots",
        "service string, slot_start timestamp, started_at timestamp, ended_at timestamp, "
        "n_attempts bigint, n_accepted bigint",
    )
