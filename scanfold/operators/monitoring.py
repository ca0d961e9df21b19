"""Job and service monitoring reports built from the receipt and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    when,
)

from scanfold.functions import envelopes, states, utc
from scanfold.functions.columns import coalesce_unknown, total
from scanfold.operators import logs
from scanfold.operators.bloom import prefilter_by_keys
from scanfold.operators.skew import skew_lookup_join, with_group_aggregates
from scanfold.session import materialize


def pending_backlog(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ledger entries of unfinished jobs, with their latest polled state and the total pending job count."""
    poll_stats = (
        logs.with_state(prefilter_by_keys(responses, entries, ["job_id"]))
        .select("seq", "job_id", "ts", "state")
        .distinct()
        .groupBy("job_id")
        .agg(
            count("*").alias("n_polls"),
            F.max(struct("ts", "seq", "state")).alias("last"),
            bool_or(states.is_terminal()).alias("ended"),
        )
    )
    backlog = materialize(
        skew_lookup_join(entries, poll_stats, ["job_id"], "path").filter(
            ~col("ended").eqNullSafe(True)
        )
    )
    return backlog.select(
        "job_id",
        "path",
        coalesce("n_polls", lit(0)).alias("n_polls"),
        col("last.ts").alias("last_polled_at"),
        coalesce("last.state", lit("never_polled")).alias("last_state"),
        backlog.agg(count_distinct("job_id")).scalar().alias("total_pending"),
    )


def submission_funnel(receipts: DataFrame) -> DataFrame:
    """Count submission attempts by outcome for each day and service."""
    attempts = logs.with_outcome(receipts).select(
        "attempt_id",
        utc.day("submitted_at").alias("day"),
        coalesce_unknown("service"),
        "path",
        "outcome",
    )
    return (
        attempts.distinct()
        .groupBy("day", "service")
        .agg(
            count("*").alias("n_attempts"),
            count_distinct("path").alias("n_documents"),
            *(
                count_if(col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in states.OUTCOMES
            ),
        )
    )


def job_turnaround(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the elapsed time and poll count from submission to result for each accepted job."""
    accepted = logs.accepted_jobs(receipts, "submitted_at")
    jobs = materialize(
        accepted.join(logs.get_final_responses(responses), "job_id", "left")
    )
    polls = responses.select("seq", "job_id", "ts").distinct()
    poll_counts = (
        skew_lookup_join(
            polls, jobs.select("job_id", "finished_at"), ["job_id"], "seq", "inner"
        )
        .filter(col("finished_at").isNull() | (col("ts") <= col("finished_at")))
        .groupBy("job_id")
        .agg(count("*").alias("n_polls"))
    )
    return jobs.join(poll_counts, "job_id", "left").select(
        "job_id",
        "submitted_at",
        coalesce("state", lit(states.PENDING)).alias("state"),
        "finished_at",
        utc.seconds_between("submitted_at", "finished_at").alias("seconds"),
        coalesce("n_polls", lit(0)).alias("n_polls"),
    )


def backlog_by_day(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the jobs opened, closed and still open on each day from the first submission to the last change."""
    opened = (
        logs.accepted_receipts(receipts)
        .groupBy("job_id")
        .agg(F.min(utc.day("submitted_at")).alias("opened"))
    )
    closed_day = when(
        col("finished_at").isNotNull(), greatest("opened", utc.day("finished_at"))
    )
    daily_counts = (
        opened.join(logs.get_final_responses(responses), "job_id", "left")
        .select(posexplode(array("opened", closed_day)).alias("is_closing", "busy_day"))
        .filter(col("busy_day").isNotNull())
        .groupBy("busy_day")
        .agg(
            F.sum(1 - col("is_closing")).alias("n_opened"),
            F.sum("is_closing").alias("n_closed"),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per day, regardless of job volume.
    day_window = Window.orderBy("busy_day")
    running_totals = daily_counts.withColumns(
        {
            "n_open": F.sum(col("n_opened") - col("n_closed")).over(day_window),
            "until": coalesce(
                date_sub(lead("busy_day").over(day_window), 1), "busy_day"
            ),
        }
    )
    is_active = col("day") == col("busy_day")
    return running_totals.withColumn(
        "day", explode(sequence("busy_day", "until"))
    ).select(
        "day",
        *(
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("n_opened", "n_closed")
        ),
        "n_open",
    )


def page_usage(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Count jobs and billable pages per service and model, with service subtotals and a grand total."""
    by_model = materialize(
        logs.accepted_jobs(receipts, "service", "model")
        .join(_get_final_responses_with_pages(responses), "job_id", "left")
        .groupBy(coalesce_unknown("service"), coalesce_unknown("model"))
        .agg(
            count("*").alias("n_jobs"),
            count_if(col("state") == states.COMPLETED).alias("n_completed"),
            count_if(col("state") == states.ERROR).alias("n_error"),
            total("pages").alias("n_pages"),
        )
    )
    # Unlike a rollup, this still returns a grand total row of zeros for a period with no jobs.
    sum_exprs = [
        total(name).alias(name) for name in by_model.drop("service", "model").columns
    ]
    by_service = by_model.groupBy("service").agg(
        lit("service").alias("level"), *sum_exprs
    )
    grand_total = by_model.agg(lit("total").alias("level"), *sum_exprs)
    return (
        by_model.select(lit("model").alias("level"), "*")
        .unionByName(by_service, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .fillna("*", ["service", "model"])
    )


def service_outages(responses: DataFrame) -> DataFrame:
    """Find periods of consecutive hours in which most calls failed, and count the jobs with a failure in each."""
    calls = responses.select(
        "seq",
        "job_id",
        utc.slot("ts", utc.SECONDS_PER_HOUR).alias("hour"),
        states.is_service_failure().alias("failed"),
    )
    outage_hours = (
        calls.drop("job_id")
        .distinct()
        .groupBy("hour")
        .agg(count("*").alias("n_responses"), count_if("failed").alias("n_failed"))
        .filter(2 * col("n_failed") > col("n_responses"))
    )
    # These windows stay small: there is at most one row per calendar hour.
    outage_window = Window.partitionBy("outage")
    outages = outage_hours.withColumn(
        "outage", col("hour") - row_number().over(Window.orderBy("hour"))
    ).select(
        "hour",
        timestamp_seconds(
            F.min("hour").over(outage_window) * utc.SECONDS_PER_HOUR
        ).alias("started_at"),
        timestamp_seconds(
            (F.max("hour").over(outage_window) + 1) * utc.SECONDS_PER_HOUR
        ).alias("ended_at"),
        F.sum("n_responses").over(outage_window).alias("n_responses"),
        F.sum("n_failed").over(outage_window).alias("n_failed"),
    )
    failures = calls.filter("failed").select("hour", "job_id").distinct()
    return (
        skew_lookup_join(failures, outages, ["hour"], "job_id", "inner")
        .groupBy("started_at", "ended_at", "n_responses", "n_failed")
        .agg(count_distinct("job_id").alias("n_jobs"))
    )


def job_state_conflicts(responses: DataFrame) -> DataFrame:
    """Find jobs that reported a different state after their first terminal response. Failed calls are ignored."""
    is_failed_call = ~states.is_terminal() & (
        states.is_service_failure() | (col("http_status") == 429)
    )
    valid_responses = materialize(
        logs.with_state(responses)
        .filter(~is_failed_call)
        .select("seq", "job_id", "ts", "state")
        .distinct()
    )
    first_response = F.min(struct("seq", "state", "ts")).alias("first")
    first_terminal = (
        valid_responses.filter(states.is_terminal())
        .groupBy("job_id")
        .agg(first_response)
    )
    return (
        skew_lookup_join(valid_responses, first_terminal, ["job_id"], "seq", "inner")
        .filter((col("ts") > col("first.ts")) & (col("state") != col("first.state")))
        .groupBy(
            "job_id",
            col("first.seq").alias("first_seq"),
            col("first.state").alias("first_state"),
        )
        .agg(
            count("*").alias("n_contradictions"),
            max_by("state", struct("ts", "seq")).alias("later_state"),
        )
    )


def fit_turnaround(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Fit ``ln(turnaround) = intercept + slope * ln(pages)`` to each model's completed jobs by least squares."""
    turnaround = utc.seconds_between("submitted_at", "finished_at")
    jobs = materialize(
        logs.accepted_jobs(receipts, "model", "submitted_at")
        .join(_get_final_responses_with_pages(responses), "job_id")
        .filter(col("model").isNotNull() & (turnaround > 0) & (col("pages") >= 1))
        .select("job_id", "model", log(turnaround).alias("y"), log("pages").alias("x"))
    )
    has_x_variance = F.min("x") < F.max("x")
    coefficients = {
        "intercept": when(has_x_variance, regr_intercept("y", "x")),
        "slope": when(has_x_variance, regr_slope("y", "x")),
    }
    # Compute residuals in a second pass; deriving them from sums would lose half the significant digits on a good fit.
    residual = col("y") - col("intercept") - col("slope") * col("x")
    return (
        with_group_aggregates(jobs, ["model"], "job_id", **coefficients)
        .groupBy("model")
        .agg(
            count("*").alias("n_jobs"),
            *(F.max(name).alias(name) for name in coefficients),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )


def duplicate_submissions(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Find documents completed more than once with the same model and threshold, and count the extra billed pages.

    Duplicates come from resubmitting pending documents or losing the ledger. Reprocessing with different settings
    is intentional and isn't counted.
    """
    group_keys = ["path", "model", "threshold"]
    first_job = F.min(struct("submitted_at", "job_id", "pages"))
    return (
        logs.accepted_jobs(receipts, *group_keys, "submitted_at")
        .join(
            _get_final_responses_with_pages(responses).filter(
                col("state") == states.COMPLETED
            ),
            "job_id",
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_completed"),
            first_job["job_id"].alias("first_job_id"),
            (total("pages") - coalesce(first_job["pages"], lit(0))).alias(
                "n_extra_pages"
            ),
        )
        .filter(col("n_completed") > 1)
    )


def untracked_jobs(
    entries: DataFrame, receipts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find finished jobs that have no ledger entry or accepted receipt, and so are never collected.

    ``path`` identifies the document if an apparently failed submission recorded the job ID.
    """
    with_job_id = logs.with_outcome(receipts).filter(col("job_id").isNotNull())
    attempts = with_job_id.select(
        "job_id",
        "path",
        "attempt_id",
        (col("outcome") == states.ACCEPTED).alias("tracked"),
    )
    per_job = (
        attempts.unionByName(
            entries.select("job_id", lit(True).alias("tracked")),
            allowMissingColumns=True,
        )
        .groupBy("job_id")
        .agg(
            min_by("path", "attempt_id").alias("path"),
            bool_or("tracked").alias("tracked"),
        )
    )
    finished = logs.get_final_responses(responses).join(per_job, "job_id", "left")
    return finished.filter(~col("tracked").eqNullSafe(True)).select(
        "job_id", "path", "state", "seq", "finished_at"
    )


def _get_final_responses_with_pages(responses: DataFrame) -> DataFrame:
    """Return each job's final response, with the number of ``pages`` processed for completed jobs."""
    pages = when(col("state") == states.COMPLETED, envelopes.pages_processed("body"))
    return logs.get_final_responses(responses, pages=pages)
