"""File tree maintenance: compaction and detection of orphans, duplicates, stale results and repeated failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from scanfold.operators import housekeeping
from scanfold.plans import packing
from scanfold.plans.current import DOCUMENT_KEY, CurrentResultsTable
from scanfold.queries import sql_terms as sql
from scanfold.queries.inputs import read_documents, read_entries
from scanfold.sources.tables import read_table, read_tables
from scanfold.sources.workspace import Workspace


def compact_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact documents and their preferred sidecars into one table and return checksums of the stored content."""
    result_files = read_table(spark, data_dir, "result_files")
    workspace = Workspace.in_scratch(spark, "corpus")
    compacted = packing.compact_corpus(
        read_documents(spark, data_dir), result_files, workspace
    )
    return compacted.select(
        "path",
        md5("content").alias("md5"),
        "state",
        "result_path",
        md5("body").alias("body_md5"),
    )


COMPACT_CORPUS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE},
best AS (
    SELECT * FROM sidecars WHERE envelope IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY state, job_number DESC, result_path DESC) = 1)
SELECT path, md5(content) AS md5, coalesce(state, 'none') AS state, result_path, md5(body) AS body_md5
FROM documents LEFT JOIN best USING (base)
"""


def merge_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the current results table from the sidecars and upsert the ledger's completed jobs into it."""
    current_table = CurrentResultsTable(
        Workspace.in_scratch(spark, "merge").table("current_results")
    )
    current_table.start_from(read_table(spark, data_dir, "result_files"))
    changes = current_table.merge(
        read_entries(spark, data_dir), read_table(spark, data_dir, "poll_responses")
    )
    merged = (
        current_table.documents()
        .join(changes, DOCUMENT_KEY, "left")
        .fillna("kept", ["change"])
    )
    return merged.select(
        *DOCUMENT_KEY, "change", "job_id", "n_extractions", "n_encounters"
    )


MERGE_CURRENT_RESULTS_SQL = f"""
WITH {sql.SIDECARS_CTE}, {sql.ENTRIES_CTE}, {sql.RESPONSES_CTE},
candidates AS (
    SELECT base, job_id, {sql.records("envelope")} AS records, true AS was_stored, result_path, NULL AS seq
    FROM sidecars WHERE state = 'completed'
    UNION ALL
    SELECT {sql.base("path")}, job_id, {sql.records("envelope")}, false, NULL, seq
    FROM entries JOIN deciding USING (job_id) WHERE state = 'completed' AND regexp_full_match(job_id, '[0-9]{{1,18}}'))
SELECT {sql.folder("base")} AS folder, {sql.name("base")} AS stem,
       CASE WHEN was_stored THEN 'kept' WHEN bool_or(was_stored) OVER (PARTITION BY base) THEN 'updated'
            ELSE 'inserted' END AS change,
       job_id, len(records) AS n_extractions,
       len(list_distinct([record ->> 'pid' FOR record IN records])) AS n_encounters
FROM candidates WHERE records IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY base ORDER BY job_id::BIGINT DESC, was_stored DESC, result_path DESC, seq DESC) = 1
"""


def orphan_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sidecars and pending jobs whose document has been moved or deleted."""
    result_files = read_table(spark, data_dir, "result_files")
    return housekeeping.orphan_artifacts(
        read_documents(spark, data_dir), result_files, read_entries(spark, data_dir)
    )


ORPHAN_ARTIFACTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE}, {sql.ENTRIES_CTE}
SELECT 'sidecar' AS kind, result_path AS path, job_id FROM sidecars ANTI JOIN documents USING (base)
UNION ALL SELECT 'ledger', path, job_id FROM entries ANTI JOIN documents USING (path)
"""


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents, so that an existing result can be reused instead of paying for another extraction."""
    result_files = read_table(spark, data_dir, "result_files")
    return housekeeping.identical_documents(
        read_documents(spark, data_dir), result_files
    )


IDENTICAL_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE},
copies AS (
    SELECT content, count(DISTINCT path) AS n_copies, first(path ORDER BY documents.modified_at, path) AS first_path,
           last(result_path ORDER BY job_number, result_path) FILTER (state = 'completed') AS reusable_result
    FROM documents LEFT JOIN sidecars USING (base)
    WHERE octet_length(content) > 0 GROUP BY content HAVING n_copies > 1)
SELECT path, md5(content) AS md5, n_copies, first_path, reusable_result FROM documents JOIN copies USING (content)
"""


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each document's lineage through duplicates and annotated copies back to the original scan."""
    return housekeeping.group_document_families(read_documents(spark, data_dir))


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed documents that were modified after submission."""
    result_files, receipts = read_tables(
        spark, data_dir, "result_files", "submit_receipts"
    )
    return housekeeping.stale_results(
        read_documents(spark, data_dir), result_files, receipts
    )


STALE_RESULTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE}, {sql.RECEIPTS_CTE},
latest AS (
    SELECT base, result_path,
           coalesce((SELECT min(submitted_at) FROM accepted WHERE job_id = sidecars.job_id), modified_at) AS sent_at
    FROM sidecars WHERE state = 'completed'
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY job_number DESC, result_path DESC) = 1)
SELECT path, result_path, sent_at, modified_at FROM documents JOIN latest USING (base) WHERE modified_at > sent_at
"""


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose jobs fail repeatedly."""
    return housekeeping.repeated_failures(read_table(spark, data_dir, "result_files"))


REPEATED_FAILURES_SQL = f"""
WITH {sql.SIDECARS_CTE},
history AS (
    SELECT *, max(job_number) FILTER (state = 'completed') OVER (PARTITION BY base) AS last_completed FROM sidecars)
SELECT {sql.folder("base")} AS folder, {sql.name("base")} AS stem, count(*) AS n_errors,
       last(result_path ORDER BY job_number, result_path) AS last_result_path,
       last(envelope ->> 'message' ORDER BY job_number, result_path) AS last_message,
       count(last_completed) > 0 AS ever_completed
FROM history WHERE state = 'error' AND job_number > coalesce(last_completed, -1)
GROUP BY base HAVING n_errors >= 2
"""
