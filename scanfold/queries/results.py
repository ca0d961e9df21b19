"""Queries that convert JSON results into tables, CSV files and a page audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanfold.functions import paths
from scanfold.operators import results
from scanfold.plans import tabulate
from scanfold.queries import sql_terms as sql
from scanfold.sources.csv_files import read_csv_rows
from scanfold.sources.tables import read_table
from scanfold.sources.workspace import Workspace


def parse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each result file and store its envelope metadata."""
    return tabulate.load_results(
        read_table(spark, data_dir, "result_files"),
        Workspace.in_scratch(spark, "results"),
    )


PARSE_RESULTS_SQL = f"""
WITH {sql.RESULTS_CTE}
SELECT result_path, parse_status, envelope ->> 'id' AS job_id, lower(envelope ->> 'state') AS state, document_name,
       pages_processed, coalesce(len(records), 0) AS n_extractions
FROM results
"""


def flatten_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all results and store them as a table with one row per extraction."""
    result_files = read_table(spark, data_dir, "result_files")
    return tabulate.load_extractions(
        result_files, Workspace.in_scratch(spark, "extractions")
    )


FLATTEN_EXTRACTIONS_SQL = f"""
WITH {sql.FIELDS_CTE}
SELECT result_path, pos, page, label, confidence, pid, document_name,
       coalesce(array_to_string(json_keys(record), ','), '') AS member_names, record::VARCHAR AS record
FROM fields
"""


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each result's pages that have no extractions or have an extraction without a ``pid``."""
    audit = tabulate.audit_results(
        read_table(spark, data_dir, "result_files"),
        Workspace.in_scratch(spark, "audit"),
    )
    return results.expand_audit_page_ranges(audit)


AUDIT_PAGES_SQL = f"""
WITH {sql.FIELDS_CTE},
expected AS (
    SELECT result_path, pages_processed AS n, unnest(generate_series(1, pages_processed)) AS page FROM results),
missing AS (
    SELECT result_path, string_agg(page, ',' ORDER BY page) FILTER (page < n) AS pages, bool_or(page = n) AS has_last
    FROM expected ANTI JOIN fields USING (result_path, page) GROUP BY result_path),
unassigned AS (
    SELECT result_path, string_agg(page, ',' ORDER BY page) AS pages
    FROM (SELECT DISTINCT result_path, page FROM fields WHERE pid IS NULL) GROUP BY result_path)
SELECT result_path, pages_processed, coalesce(missing.pages, '') AS missing_pages,
       has_last IS TRUE AS last_page_missing, coalesce(unassigned.pages, '') AS pages_without_pid,
       missing_pages <> '' OR last_page_missing OR pages_without_pid <> '' AS flagged
FROM results LEFT JOIN missing USING (result_path) LEFT JOIN unassigned USING (result_path)
WHERE records IS NOT NULL
"""


def extraction_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types found in extraction records."""
    return results.extraction_key_profile(
        results.parse_results(read_table(spark, data_dir, "result_files"))
    )


EXTRACTION_KEY_PROFILE_SQL = f"""
WITH {sql.FIELDS_CTE}
SELECT key AS member,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_extractions, count(DISTINCT result_path) AS n_results, min(result_path) AS example_path
FROM (FROM fields WHERE json_type(record) = 'OBJECT'), LATERAL json_each(record) GROUP BY 1, 2
"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per result and return a manifest of each result file's output or reason for being skipped."""
    manifest = _run_csv_export(
        Workspace.in_scratch(spark, "csv"), data_dir, split_on_pid=False
    )
    return manifest.select("result_path", "parse_status", "csv_path", "n_rows")


EXPORT_CSV_SQL = f"""
WITH {sql.RESULTS_CTE}
SELECT result_path, parse_status, CASE WHEN parse_status = 'ok' THEN result_path[:-6] || '.csv' END AS csv_path,
       coalesce(len(records), 0) AS n_rows
FROM results
"""


def export_csv_by_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSVs per result and per encounter, and return the row count and pages of each encounter file."""
    manifest = _run_csv_export(
        Workspace.in_scratch(spark, "csv"), data_dir, split_on_pid=True
    )
    return manifest.filter(col("pid").isNotNull()).select(
        "result_path", "pid", "n_rows", "pages"
    )


EXPORT_CSV_BY_PID_SQL = f"""
WITH {sql.FIELDS_CTE}
SELECT result_path, pid, count(*) AS n_rows,
       coalesce(array_to_string(list_sort(list_distinct(list(page))), ','), '') AS pages
FROM fields WHERE pid IS NOT NULL GROUP BY result_path, pid
"""


def results_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sorted CSV per result and read the rows back."""
    workspace = Workspace.in_scratch(spark, "csv")
    csv_files = (
        _run_csv_export(workspace, data_dir, split_on_pid=False)
        .select("csv_path")
        .dropna()
    )
    return read_csv_rows(workspace.files, csv_files)


RESULTS_TO_CSV_SQL = f"""
WITH {sql.FIELDS_CTE},
members AS (
    SELECT result_path, member, min((pos, place)) AS first_seen
    FROM (SELECT result_path, pos, unnest(json_keys(record)) AS member,
                 generate_subscripts(json_keys(record), 1) AS place
          FROM fields)
    GROUP BY ALL),
headers AS (SELECT result_path, string_agg(member, ',' ORDER BY first_seen) AS names FROM members GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY result_path ORDER BY {sql.READING_ORDER}) AS row_no FROM fields)
SELECT result_path[:-6] || '.csv' AS csv_path, row_no, concat_ws(',', names, 'OriginDocumentName') AS header, page,
       nullif(label, '') AS label, confidence, nullif(pid, '') AS pid, nullif(record ->> 'value', '') AS field_value,
       nullif(document_name, '') AS document_name
FROM numbered LEFT JOIN headers USING (result_path)
"""


def results_to_csv_by_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sorted CSVs per result and per encounter, and read back the rows of the encounter files."""
    workspace = Workspace.in_scratch(spark, "csv")
    csv_files = _run_csv_export(workspace, data_dir, split_on_pid=True).filter(
        col("pid").isNotNull()
    )
    # Empty and null pids are indistinguishable in a CSV cell, so take the pid from the manifest.
    rows = read_csv_rows(
        workspace.files,
        csv_files.select("result_path", col("pid").alias("file_pid"), "csv_path"),
    )
    return rows.select(
        "result_path",
        col("file_pid").alias("pid"),
        "row_no",
        "page",
        "label",
        "confidence",
        paths.folder("csv_path").alias("csv_folder"),
        paths.name("csv_path").alias("csv_name"),
    )


def _run_csv_export(
    workspace: Workspace, data_dir: str, split_on_pid: bool
) -> DataFrame:
    result_files = read_table(workspace.spark, data_dir, "result_files")
    return tabulate.export_csv(result_files, workspace.files, workspace, split_on_pid)
