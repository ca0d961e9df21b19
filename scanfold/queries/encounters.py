"""Queries over patient encounters in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import encounters
from scanfold.queries import sql_terms as sql
from scanfold.sources.tables import read_table
from scanfold.sources.workspace import Workspace


def pages_by_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages on which each encounter appears."""
    return encounters.pages_by_pid(read_table(spark, data_dir, "past_extractions"))


PAGES_BY_PID_SQL = f"""
WITH {sql.EXTRACTIONS_CTE}
SELECT result_id, pid, coalesce(array_to_string(list_sort(list_distinct(list(page))), ','), '') AS pages,
       count(DISTINCT page) AS n_pages, count(*) AS n_extractions
FROM extractions WHERE pid IS NOT NULL GROUP BY result_id, pid
"""


def encounter_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive pages for each encounter."""
    return encounters.encounter_page_runs(
        read_table(spark, data_dir, "past_extractions")
    )


ENCOUNTER_PAGE_RUNS_SQL = """
WITH islands AS (
    SELECT result_id, pid, page, page - dense_rank() OVER (PARTITION BY result_id, pid ORDER BY page) AS island
    FROM past_extractions WHERE pid IS NOT NULL AND page IS NOT NULL)
SELECT result_id, pid, row_number() OVER (PARTITION BY result_id, pid ORDER BY min(page)) AS run_no,
       min(page) AS first_page, max(page) AS last_page, count(*) OVER (PARTITION BY result_id, pid) AS n_runs
FROM islands GROUP BY result_id, pid, island
"""


def encounter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per encounter, using each main field's top value that meets the confidence threshold."""
    records = encounters.build_encounter_records(
        read_table(spark, data_dir, "past_extractions")
    )
    return (
        Workspace.in_scratch(spark, "encounters").table("encounters").replace(records)
    )


ENCOUNTER_RECORDS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE},
readings AS (
    SELECT *, {sql.strip("field_value")} AS value, CASE WHEN confidence >= 0.9 AND value <> '' THEN label END AS field,
           row_number() OVER (PARTITION BY result_id, pid, field ORDER BY confidence DESC, pos) = 1 AS is_best
    FROM extractions WHERE pid IS NOT NULL)
SELECT result_id, pid, min(page) AS first_page, max(page) AS last_page,
       max(value) FILTER (is_best AND field = 'patient_name') AS patient_name,
       max(value) FILTER (is_best AND field = 'birth_date') AS birth_date,
       max(value) FILTER (is_best AND field = 'record_number') AS record_number,
       max(value) FILTER (is_best AND field = 'service_date') AS service_date,
       max(value) FILTER (is_best AND field = 'procedure') AS procedure_name,
       (5 - list_count([patient_name, birth_date, record_number, service_date, procedure_name]))::INT AS n_missing
FROM readings GROUP BY result_id, pid
"""


def encounter_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters with conflicting high-confidence values in the patient identity fields."""
    return encounters.encounter_field_conflicts(
        read_table(spark, data_dir, "past_extractions")
    )


ENCOUNTER_FIELD_CONFLICTS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE},
readings AS (
    SELECT result_id, pid, label, lower({sql.strip("field_value")}) AS value, count(*) AS n
    FROM extractions
    WHERE pid IS NOT NULL AND label IN ('patient_name', 'birth_date', 'record_number') AND confidence >= 0.9
    GROUP BY ALL)
SELECT result_id, pid, label, count(*) AS n_values, sum(n)::BIGINT AS n_readings,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM readings WHERE value <> '' GROUP BY result_id, pid, label HAVING n_values > 1
"""


def link_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group encounters into patients by transitively linking shared record and account numbers."""
    return encounters.link_encounters(read_table(spark, data_dir, "past_extractions"))
