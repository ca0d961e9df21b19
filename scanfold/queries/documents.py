"""Queries over the documents in a file tree: inventory, upload requests and remaining work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.functions.requests import RequestSettings
from scanfold.operators import documents, planning
from scanfold.queries import sql_terms as sql
from scanfold.queries.inputs import read_documents, read_entries
from scanfold.sources.tables import read_table

SETTINGS = RequestSettings(service="records")


def count_documents_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PDF, PNG, JPG and BMP files before any skip rules are applied."""
    return documents.count_by_type(
        read_table(spark, data_dir, "scan_files"), [*documents.DEFAULT_TYPES, "bmp"]
    )


COUNT_DOCUMENTS_BY_TYPE_SQL = """
SELECT ext, count(path) AS n_files, coalesce(sum(listed_size), 0)::BIGINT AS listed_bytes
FROM (VALUES ('pdf'), ('png'), ('jpg'), ('bmp')) AS wanted(ext)
LEFT JOIN scan_files ON ends_with(path, '.' || ext)
GROUP BY ext
"""


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's checksum, size and base64 payload."""
    return documents.fingerprint(
        read_documents(spark, data_dir).select("path", "content")
    )


FINGERPRINT_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}
SELECT path, md5(content) AS md5, octet_length(content) AS size_bytes, to_base64(content) AS payload_b64
FROM documents
"""


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extraction request that a full reprocessing run would send for each document."""
    receipts = read_table(spark, data_dir, "submit_receipts")
    return documents.build_requests(read_documents(spark, data_dir), receipts, SETTINGS)


BUILD_REQUESTS_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.RECEIPTS_CTE}
SELECT path, {sql.name("path")} AS doc_name, right(path, 3) AS mime_type, octet_length(content) AS size_bytes,
       md5(content) AS md5, upload_location.fields.key AS data_key,
       to_json({{name: 'customername_job_x', request: {{service: 'records', document: {{
           name: doc_name, dataType: 'blob', encodingType: 'base64/utf-8', mimeType: mime_type,
           model: 'base-medrec-anesthesia', confidenceInterval: 0.9, isPerformOCR: true,
           sizeBytes: size_bytes, md5Sum: md5, dataKey: data_key}}}}}})::VARCHAR AS request_json
FROM documents LEFT JOIN last_receipts USING (path)
"""


def skip_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document already has a completed result, by exact match and by prefix match."""
    result_files = read_table(spark, data_dir, "result_files")
    prefix_flagged = planning.with_prefix_flag(
        read_documents(spark, data_dir), result_files
    )
    return planning.with_sidecar_flags(prefix_flagged, result_files).select(
        "path", "done_exact", "done_prefix"
    )


SKIP_COMPLETED_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE},
named AS (SELECT path, base, {sql.folder("path")} || '/' AS folder, {sql.name("base")} AS stem FROM documents),
done AS (SELECT path, {sql.name(sql.base("path"))} AS stem FROM result_files WHERE ends_with(path, '.completed.json'))
SELECT path, base IN (SELECT base FROM sidecars WHERE state = 'completed') AS done_exact,
       EXISTS (FROM done WHERE starts_with(done.path, named.folder) AND starts_with(done.stem, named.stem))
           AS done_prefix
FROM named
"""


def skip_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that have no pending job in the ledger."""
    return planning.skip_pending(
        read_documents(spark, data_dir), read_entries(spark, data_dir)
    ).drop("content")


SKIP_PENDING_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.ENTRIES_CTE}
SELECT path, modified_at, listed_size FROM documents ANTI JOIN entries USING (path)
"""


def plan_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents an intake run would submit now, with the reason for each."""
    result_files = read_table(spark, data_dir, "result_files")
    to_submit = planning.plan_work(
        read_documents(spark, data_dir), result_files, read_entries(spark, data_dir)
    )
    return to_submit.select("path", "reason", "listed_size")


_STATUSES = f"""{sql.DOCUMENTS_CTE}, {sql.SIDECARS_CTE}, {sql.ENTRIES_CTE},
statuses AS (
    SELECT path, listed_size,
           CASE WHEN base IN (SELECT base FROM sidecars WHERE state = 'completed') THEN 'completed'
                WHEN path IN (SELECT path FROM entries) THEN 'pending'
                WHEN base IN (SELECT base FROM sidecars) THEN 'failed' ELSE 'new' END AS status
    FROM documents)"""

PLAN_WORK_SQL = f"""
WITH {_STATUSES}
SELECT path, if(status = 'new', 'new', 'retry') AS reason, listed_size FROM statuses WHERE status IN ('new', 'failed')
"""


def folder_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing progress per folder, including all subfolders."""
    result_files = read_table(spark, data_dir, "result_files")
    return planning.folder_progress(
        read_documents(spark, data_dir), result_files, read_entries(spark, data_dir)
    )


FOLDER_PROGRESS_SQL = f"""
WITH {_STATUSES},
below AS (SELECT *, string_split(path, '/') AS parts, unnest(range(2, len(parts))) AS depth FROM statuses)
SELECT array_to_string(parts[:depth], '/') AS folder, count(*) AS n_documents,
       count(*) FILTER (status = 'completed') AS n_completed, count(*) FILTER (status = 'pending') AS n_pending,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'new') AS n_new,
       sum(if(status IN ('failed', 'new'), listed_size, 0))::BIGINT AS bytes_to_send
FROM below GROUP BY 1
"""
