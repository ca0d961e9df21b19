"""Job and service monitoring queries over the receipt and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import logs, monitoring
from scanfold.queries import sql_terms as sql
from scanfold.queries.inputs import read_entries, read_logs
from scanfold.sources.tables import read_table


def classify_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each submission attempt as accepted or by the step at which it failed."""
    return logs.classify_submissions(read_table(spark, data_dir, "submit_receipts"))


CLASSIFY_SUBMISSIONS_SQL = (
    f"WITH {sql.RECEIPTS_CTE} SELECT attempt_id, path, job_id, outcome FROM receipts"
)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each poll response to a job state."""
    return logs.classify_responses(read_table(spark, data_dir, "poll_responses"))


CLASSIFY_RESPONSES_SQL = (
    f"WITH {sql.RESPONSES_CTE} SELECT seq, job_id, state, is_terminal FROM responses"
)


def submission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts that failed at each submission step, per day and service."""
    return monitoring.submission_funnel(read_table(spark, data_dir, "submit_receipts"))


SUBMISSION_FUNNEL_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT timezone('UTC', submitted_at)::DATE AS day, coalesce(service, 'unknown') AS service,
       count(*) AS n_attempts, count(DISTINCT path) AS n_documents,
       count(*) FILTER (outcome = 'no_location') AS n_no_location,
       count(*) FILTER (outcome = 'upload_failed') AS n_upload_failed,
       count(*) FILTER (outcome = 'submit_failed') AS n_submit_failed,
       count(*) FILTER (outcome = 'untracked') AS n_untracked, count(*) FILTER (outcome = 'accepted') AS n_accepted
FROM receipts GROUP BY 1, 2
"""


def job_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnaround time and poll count of each accepted job."""
    return monitoring.job_turnaround(*read_logs(spark, data_dir))


JOB_TURNAROUND_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE}
SELECT job_id, submitted_at, coalesce(state, 'pending') AS state, ts AS finished_at,
       (epoch_us(ts) - epoch_us(submitted_at)) / 1e6 AS seconds,
       (SELECT count(*) FROM responses
        WHERE responses.job_id = first_accepted.job_id AND (responses.ts > deciding.ts) IS NOT TRUE) AS n_polls
FROM first_accepted LEFT JOIN deciding USING (job_id)
"""


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs still open at the end of each day."""
    return monitoring.backlog_by_day(*read_logs(spark, data_dir))


BACKLOG_BY_DAY_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE},
jobs AS (
    SELECT min(timezone('UTC', submitted_at))::DATE AS opened, min(timezone('UTC', ts))::DATE AS answered,
           CASE WHEN answered IS NOT NULL THEN greatest(opened, answered) END AS closed
    FROM accepted LEFT JOIN deciding USING (job_id) GROUP BY job_id),
days AS (
    SELECT unnest(generate_series(min(opened), max(greatest(opened, closed)), INTERVAL 1 DAY))::DATE AS day FROM jobs)
SELECT day, count(*) FILTER (opened = day) AS n_opened, count(*) FILTER (closed = day) AS n_closed,
       count(*) FILTER (closed IS NULL OR closed > day) AS n_open
FROM days JOIN jobs ON opened <= day GROUP BY day
"""


def page_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up job and page counts by service and model, for reconciliation with the provider's bill."""
    return monitoring.page_usage(*read_logs(spark, data_dir))


PAGE_USAGE_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE},
jobs AS (
    SELECT coalesce(service, 'unknown') AS job_service, coalesce(model, 'unknown') AS job_model, state,
           {sql.page_count("envelope")} AS pages
    FROM first_accepted LEFT JOIN deciding USING (job_id))
SELECT CASE grouping(job_service, job_model) WHEN 0 THEN 'model' WHEN 1 THEN 'service' ELSE 'total' END AS level,
       coalesce(job_service, '*') AS service, coalesce(job_model, '*') AS model, count(*) AS n_jobs,
       count(*) FILTER (state = 'completed') AS n_completed, count(*) FILTER (state = 'error') AS n_error,
       coalesce(sum(pages) FILTER (state = 'completed'), 0)::BIGINT AS n_pages
FROM jobs GROUP BY ROLLUP (job_service, job_model)
"""


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which most polls failed, and count the affected jobs."""
    return monitoring.service_outages(read_table(spark, data_dir, "poll_responses"))


SERVICE_OUTAGES_SQL = f"""
WITH {sql.RESPONSES_CTE},
calls AS (SELECT *, floor(epoch(ts) / 3600) AS hour FROM responses),
bad AS (
    SELECT hour, hour - row_number() OVER (ORDER BY hour) AS outage
    FROM calls GROUP BY hour HAVING avg(failed::INT) > 0.5)
SELECT to_timestamp(min(hour) * 3600) AS started_at, to_timestamp(max(hour + 1) * 3600) AS ended_at,
       count(*) AS n_responses, count(*) FILTER (failed) AS n_failed, count(DISTINCT job_id) FILTER (failed) AS n_jobs
FROM calls JOIN bad USING (hour) GROUP BY outage
"""


def job_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose stored terminal state conflicts with a later poll response."""
    return monitoring.job_state_conflicts(read_table(spark, data_dir, "poll_responses"))


JOB_STATE_CONFLICTS_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT job_id, deciding.seq AS first_seq, deciding.state AS first_state, count(*) AS n_contradictions,
       last(later.state ORDER BY later.ts, later.seq) AS later_state
FROM deciding JOIN responses AS later USING (job_id)
WHERE later.ts > deciding.ts AND later.state <> deciding.state
  AND (later.is_terminal OR NOT (later.failed OR later.http_status = 429))
GROUP BY 1, 2, 3
"""


def fit_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of turnaround time on page count per model, to help schedule polls."""
    return monitoring.fit_turnaround(*read_logs(spark, data_dir))


FIT_TURNAROUND_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE},
jobs AS (
    SELECT model, (epoch_us(ts) - epoch_us(submitted_at)) / 1e6 AS wait, {sql.page_count("envelope")} AS pages
    FROM first_accepted JOIN deciding USING (job_id)
    WHERE state = 'completed' AND model IS NOT NULL AND wait > 0 AND pages >= 1),
fits AS (
    SELECT model, regr_intercept(ln(wait), ln(pages)) AS intercept, regr_slope(ln(wait), ln(pages)) AS slope
    FROM jobs GROUP BY model HAVING count(DISTINCT pages) > 1)
SELECT model, count(*) AS n_jobs, intercept, slope, sqrt(avg(pow(ln(wait) - intercept - slope * ln(pages), 2))) AS rmse
FROM jobs LEFT JOIN fits USING (model) GROUP BY model, intercept, slope
"""


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that were processed and billed more than once with the same settings."""
    return monitoring.duplicate_submissions(*read_logs(spark, data_dir))


DUPLICATE_SUBMISSIONS_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE},
jobs AS (
    SELECT path, model, threshold, job_id, coalesce({sql.page_count("envelope")}, 0) AS pages,
           row_number() OVER (PARTITION BY path, model, threshold ORDER BY submitted_at, job_id) AS place
    FROM first_accepted JOIN deciding USING (job_id) WHERE state = 'completed')
SELECT path, model, threshold, count(*) AS n_completed, arg_min(job_id, place) AS first_job_id,
       (sum(pages) FILTER (place > 1))::BIGINT AS n_extra_pages
FROM jobs GROUP BY path, model, threshold HAVING n_completed > 1
"""


def untracked_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished jobs that have neither a ledger entry nor an accepted receipt."""
    return monitoring.untracked_jobs(
        read_entries(spark, data_dir), *read_logs(spark, data_dir)
    )


UNTRACKED_JOBS_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE}
SELECT job_id, (SELECT arg_min(path, attempt_id) FROM receipts WHERE job_id = deciding.job_id) AS path,
       state, seq, ts AS finished_at
FROM deciding ANTI JOIN accepted USING (job_id) ANTI JOIN entries USING (job_id)
"""
