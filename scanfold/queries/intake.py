"""Intake jobs that run on the packed corpus, with service responses replayed from the logs."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from scanfold.functions import states
from scanfold.operators import logs
from scanfold.operators.results import parse_envelopes
from scanfold.plans import collect, extract, inspection, intake, publish, recovery
from scanfold.queries import sql_terms as sql
from scanfold.queries.documents import SETTINGS
from scanfold.queries.inputs import (
    read_logs,
    build_recorded_service,
    create_workspace_with_ledger,
)
from scanfold.service.recorded import SequentialReplayService
from scanfold.sources.corpus import PackedCorpus
from scanfold.sources.ledger import ledger_line
from scanfold.sources.tables import read_table, read_tables
from scanfold.sources.workspace import Workspace

# The logs contain every job's final response and are free to replay, so one batch and one poll are enough.
OPTIONS = intake.IntakeOptions(SETTINGS, batch_size=None, polling=collect.POLL_ONCE)


def intake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect pending jobs, submit documents still needing a result, collect again and return per-document outcomes."""
    workspace = create_workspace_with_ledger(spark, data_dir, "intake")
    corpus = PackedCorpus.open(data_dir, workspace)
    return intake.run_intake(
        corpus, build_recorded_service(spark, data_dir), workspace, OPTIONS
    ).documents()


INTAKE_RUN_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE}, {sql.ENTRIES_CTE}, {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE},
done AS (
    SELECT base FROM sidecars WHERE state = 'completed'
    UNION SELECT {sql.base("path")} FROM entries JOIN deciding USING (job_id)
    WHERE state = 'completed' AND regexp_full_match(job_id, '[0-9]{{1,18}}')),
planned AS (
    SELECT path, CASE WHEN base IN (FROM done) THEN 'skip_completed'
                      WHEN path IN (SELECT path FROM entries ANTI JOIN deciding USING (job_id)) THEN 'skip_pending'
                      ELSE 'submit' END AS action
    FROM documents),
sent AS (SELECT path, 'submit' AS action, job_id FROM last_receipts WHERE outcome = 'accepted')
SELECT path, action, job_id,
       CASE WHEN job_id IS NOT NULL THEN coalesce(deciding.state, 'pending')
            WHEN action = 'submit' THEN 'not_accepted' END AS state,
       {sql.sidecar_path("path", "job_id", "deciding.state")} AS result_path
FROM planned LEFT JOIN sent USING (path, action) LEFT JOIN deciding USING (job_id)
"""


def submit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit every document without a completed result, including pending ones, and return each outcome."""
    workspace = Workspace.in_scratch(spark, "submit")
    corpus = PackedCorpus.open(data_dir, workspace)
    options = dataclasses.replace(OPTIONS, resend_pending=True)
    report = intake.run_intake(
        corpus,
        build_recorded_service(spark, data_dir),
        workspace,
        options,
        mode="submit",
    )
    accepted_line = when(col("outcome") == states.ACCEPTED, ledger_line())
    return report.receipts.select(
        "path", "md5", "size_bytes", "outcome", accepted_line.alias("ledger_line")
    )


SUBMIT_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE}, {sql.RECEIPTS_CTE}
SELECT path, md5(content) AS md5, octet_length(content) AS size_bytes, coalesce(outcome, 'no_location') AS outcome,
       CASE WHEN outcome = 'accepted' THEN job_id || ' ' || path END AS ledger_line
FROM documents LEFT JOIN last_receipts USING (path)
WHERE base NOT IN (SELECT base FROM sidecars WHERE state = 'completed')
"""


def collect_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the result of every finished ledger job and return each entry with a summary of its sidecar."""
    workspace = create_workspace_with_ledger(spark, data_dir, "collect")
    polls = collect.collect_results(
        workspace,
        build_recorded_service(spark, data_dir),
        workspace.files,
        collect.POLL_ONCE,
    )
    sidecars = workspace.files.load(polls, "result_path").withColumn(
        "body", col("content").cast("string")
    )
    return parse_envelopes(sidecars).select(
        "job_id",
        "path",
        coalesce("state", lit(states.PENDING)).alias("state"),
        "seq",
        "result_path",
        "envelope.api_key",
        array_size("envelope.records").cast("bigint").alias("n_extractions"),
    )


COLLECT_RESULTS_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE}
SELECT job_id, path, coalesce(deciding.state, 'pending') AS state, seq,
       {sql.sidecar_path("path", "job_id", "deciding.state")} AS result_path,
       {sql.mask_api_key("(envelope ->> '$.metadata.apiKey')")} AS api_key,
       len({sql.records("envelope")}) AS n_extractions
FROM entries LEFT JOIN deciding USING (job_id)
"""


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore sidecars for all accepted, finished jobs using only the logs, and return each file's write status."""
    receipts, responses = read_logs(spark, data_dir)
    finished_jobs = logs.accepted_jobs(receipts, "path").join(
        logs.get_final_responses(responses, body=col("body")), "job_id"
    )
    written = collect.write_sidecars(
        collect.with_sidecar_columns(finished_jobs),
        Workspace.in_scratch(spark, "restore").files,
    )
    return written.select(
        "job_id",
        "path",
        "state",
        "result_path",
        col("write_error").isNull().alias("written"),
    )


WRITE_RESULTS_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.RESPONSES_CTE}
SELECT job_id, path, state, {sql.sidecar_path("path", "job_id", "state")} AS result_path, true AS written
FROM first_accepted JOIN deciding USING (job_id)
"""


def poll_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll ledger jobs up to six times, replaying their logged responses in order, and return counts per round."""
    workspace = create_workspace_with_ledger(spark, data_dir, "poll")
    polling = collect.PollingConfig(wait_seconds=0)
    service = SequentialReplayService(
        *read_logs(spark, data_dir), workspace.ledger.entries(), polling.rounds
    )
    return collect.summarize_polls(
        collect.collect_results(workspace, service, workspace.files, polling)
    )


POLL_ROUNDS_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE},
turns AS (
    SELECT job_id, state, is_terminal, row_number() OVER (PARTITION BY job_id ORDER BY seq) AS round_no
    FROM responses),
last_turns AS (
    SELECT job_id, least(6, min(round_no) FILTER (is_terminal)) AS last_turn
    FROM entries LEFT JOIN turns USING (job_id) GROUP BY job_id),
polls AS (SELECT job_id, unnest(generate_series(1, last_turn)) AS round_no FROM last_turns)
SELECT round_no::INT AS round_no, count(*) AS n_polled, count(*) FILTER (state = 'completed') AS n_completed,
       count(*) FILTER (state = 'error') AS n_error, count(*) FILTER (state = '404error') AS n_not_found,
       count(*) FILTER (is_terminal IS NOT TRUE) AS n_pending
FROM polls LEFT JOIN turns USING (job_id, round_no) GROUP BY 1
"""


def collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sidecars, CSVs, an audit and annotated PDFs for finished ledger jobs, and return the manifest."""
    workspace = create_workspace_with_ledger(spark, data_dir, "publish")
    corpus = PackedCorpus.open(data_dir, workspace)
    manifest = publish.collect_and_publish(
        corpus, build_recorded_service(spark, data_dir), workspace, collect.POLL_ONCE
    )
    return manifest.drop("problem")


COLLECT_AND_PUBLISH_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE}, {sql.PDFS_CTE},
completed AS (
    SELECT job_id, path, {sql.base("path")} || '.pdf' AS pdf_path, {sql.page_count("envelope")} AS n_pages,
           {sql.records("envelope")} AS records,
           [{sql.page("record")} FOR record IN records] AS pages
    FROM entries JOIN deciding USING (job_id) WHERE state = 'completed')
SELECT job_id, completed.path, {sql.sidecar_path("completed.path", "job_id", "'completed'")} AS result_path,
       coalesce(len(records), 0) AS csv_rows,
       coalesce(len(list_distinct([record ->> 'pid' FOR record IN records])), 0) AS pid_files,
       coalesce(len([page FOR page IN range(1, n_pages) IF NOT list_contains(pages, page)]), 0) AS n_missing_pages,
       CASE WHEN is_good IS NULL THEN 'no_pdf' WHEN NOT is_good THEN 'bad_pdf'
            WHEN rank() OVER (PARTITION BY pdf_path ORDER BY length(job_id) DESC, job_id DESC) > 1 THEN 'superseded'
            ELSE 'embedded' END AS pdf_status
FROM completed LEFT JOIN pdfs ON pdfs.path = pdf_path
"""


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger after a crash and return each known job's status: stored, damaged, waiting or lost."""
    workspace = create_workspace_with_ledger(spark, data_dir, "resume")
    return recovery.resume_after_stop(
        workspace, *read_tables(spark, data_dir, "submit_receipts", "result_files")
    )


RESUME_AFTER_STOP_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RECEIPTS_CTE}, {sql.RESULTS_CTE},
jobs AS (SELECT job_id, path, true AS in_ledger FROM entries UNION SELECT job_id, path, false FROM accepted),
endings AS (SELECT *, unnest(['completed', 'error']) AS state FROM jobs)
SELECT job_id, path, bool_or(endings.in_ledger) AS in_ledger,
       CASE WHEN count(envelope) > 0 THEN 'stored' WHEN count(result_path) > 0 THEN 'damaged'
            WHEN bool_or(endings.in_ledger) THEN 'waiting' ELSE 'lost' END AS status
FROM endings LEFT JOIN results ON result_path = {sql.sidecar_path("path", "job_id", "state")}
GROUP BY job_id, path
"""


def apply_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the format detector on all documents and return the detected format or error for each."""
    workspace = Workspace.in_scratch(spark, "extract")
    corpus = PackedCorpus.open(data_dir, workspace)
    responses = extract.apply_extractor(
        corpus, extract.detect_format, workspace.table("responses")
    )
    return responses.select(
        "path", "status", col("response").alias("format"), "error", "request_key"
    )


def attention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect ledger jobs, then report pending jobs, unusable results and page ranges that are missing or lack a pid."""
    workspace = create_workspace_with_ledger(spark, data_dir, "attention")
    corpus = PackedCorpus.open(data_dir, workspace)
    collect.collect_results(
        workspace,
        build_recorded_service(spark, data_dir),
        corpus.tree,
        collect.POLL_ONCE,
    )
    return inspection.report_attention(corpus, workspace).findings


ATTENTION_REPORT_SQL = f"""
WITH {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE},
collected AS (
    SELECT DISTINCT {sql.sidecar_path("path", "job_id", "state")} AS path, body
    FROM entries JOIN deciding USING (job_id)),
stored AS (FROM collected UNION ALL SELECT path, body FROM result_files ANTI JOIN collected USING (path))
FROM (
    WITH result_files AS (FROM stored), {sql.FIELDS_CTE},
    faulty AS (
        SELECT 'missing_pages' AS kind, result_path, page
        FROM (SELECT result_path, unnest(range(1, pages_processed)) AS page FROM results WHERE records IS NOT NULL)
        ANTI JOIN fields USING (result_path, page)
        UNION SELECT 'pages_without_pid', result_path, page FROM fields WHERE pid IS NULL AND page IS NOT NULL),
    runs AS (SELECT *, page - row_number() OVER (PARTITION BY kind, result_path ORDER BY page) AS run FROM faulty)
    SELECT kind, result_path AS path, min(page) || '..' || max(page) AS item, count(*) AS n_pages
    FROM runs GROUP BY kind, result_path, run
    UNION ALL SELECT 'pending_job', path, job_id, NULL FROM entries ANTI JOIN deciding USING (job_id)
    UNION ALL SELECT 'unusable_result', result_path,
        CASE WHEN lower(envelope ->> 'state') = 'error' THEN 'error' ELSE parse_status END, NULL
    FROM results WHERE records IS NULL)
"""


def verify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each completed result against its receipt and the submitted document, listing any failed checks."""
    workspace = Workspace.in_scratch(spark, "verify")
    receipts = read_table(spark, data_dir, "submit_receipts")
    return inspection.verify_results(
        PackedCorpus.open(data_dir, workspace), receipts, workspace
    )


VERIFY_RESULTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.PDFS_CTE}, {sql.SIDECARS_CTE}, {sql.FIELDS_CTE}, {sql.RECEIPTS_CTE},
counted AS (
    SELECT path, CASE WHEN is_good IS NULL THEN 1 WHEN is_good THEN page_count END AS page_count
    FROM documents LEFT JOIN pdfs USING (path)),
least AS (SELECT result_path, min(confidence) AS confidence FROM fields GROUP BY result_path)
SELECT result_path, path AS sent_path, page_count,
       CASE WHEN path IS NULL THEN 'no_receipt' ELSE concat_ws(',',
           CASE WHEN base <> {sql.base("path")} THEN 'misplaced' END,
           CASE WHEN document_name IS DISTINCT FROM {sql.name("path")} THEN 'wrong_name' END,
           CASE WHEN page_count IS NOT NULL AND page_count IS DISTINCT FROM pages_processed THEN 'wrong_pages' END,
           CASE WHEN confidence < threshold AND NOT isnan(threshold) THEN 'below_threshold' END) END AS reasons
FROM sidecars JOIN results USING (result_path) LEFT JOIN least USING (result_path)
LEFT JOIN first_accepted USING (job_id) LEFT JOIN counted USING (path)
WHERE state = 'completed' AND records IS NOT NULL
"""
