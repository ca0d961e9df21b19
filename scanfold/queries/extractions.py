"""Queries that filter, sort, validate and compare archived extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import extractions
from scanfold.plans import validate
from scanfold.queries import sql_terms as sql
from scanfold.sources.tables import read_table, read_tables
from scanfold.sources.workspace import Workspace

_BEST = f"""{sql.EXTRACTIONS_CTE},
best AS (
    SELECT result_id, page, label, pos, confidence, pid, field_value, count(*) OVER field AS n_candidates
    FROM extractions WHERE page IS NOT NULL AND label IS NOT NULL
    WINDOW field AS (PARTITION BY result_id, page, label)
    QUALIFY row_number() OVER (field ORDER BY confidence DESC NULLS LAST, pos) = 1)"""


def filter_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extractions with a confidence of at least 0.9."""
    return extractions.filter_confidence(
        read_table(spark, data_dir, "past_extractions")
    )


FILTER_CONFIDENCE_SQL = f"WITH {sql.EXTRACTIONS_CTE} SELECT * EXCLUDE (box) FROM extractions WHERE confidence >= 0.9"


def order_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each result's extractions in reading order."""
    return extractions.order_extractions(
        read_table(spark, data_dir, "past_extractions")
    )


ORDER_EXTRACTIONS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE}
SELECT result_id, pos, row_number() OVER (PARTITION BY result_id ORDER BY {sql.READING_ORDER}) AS row_no,
       page, label, confidence
FROM extractions
"""


def best_extraction_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-confidence extraction for each label on each page."""
    return extractions.best_extraction_per_page(
        read_table(spark, data_dir, "past_extractions")
    )


BEST_EXTRACTION_PER_PAGE_SQL = f"WITH {_BEST} SELECT * FROM best"


def validate_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid extractions, quarantine the rest and return the quarantined rows with their failure reasons."""
    tables = read_tables(spark, data_dir, "past_extractions", "past_results")
    validation = validate.validate_extractions(
        *tables, Workspace.in_scratch(spark, "validate")
    )
    return validation.quarantine.select("result_id", "pos", "reasons")


VALIDATE_EXTRACTIONS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE}
SELECT result_id, pos,
       concat_ws(',', CASE WHEN completed_at IS NULL THEN 'no_result' END,
                      CASE WHEN page IS NULL OR page < 1 OR page > pages_processed THEN 'bad_page' END,
                      CASE WHEN label IS NULL OR {sql.strip("label")} = '' THEN 'no_label' END,
                      CASE WHEN (confidence BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_confidence' END) AS reasons
FROM extractions LEFT JOIN past_results USING (result_id) WHERE reasons <> ''
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of each label to its most frequent spelling."""
    return extractions.label_variants(read_table(spark, data_dir, "past_extractions"))


LABEL_VARIANTS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE},
labels AS (SELECT label, lower({sql.strip("label")}) AS folded, count(*) AS n FROM extractions GROUP BY label)
SELECT label, n AS n_extractions, first(label) OVER spellings AS main_label, first(n) OVER spellings AS n_main
FROM labels WHERE folded <> ''
WINDOW spellings AS (PARTITION BY folded ORDER BY n DESC, label) QUALIFY label <> main_label
"""


def reprocess_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between the two latest results of each reprocessed document."""
    return extractions.reprocess_diff(
        *read_tables(spark, data_dir, "past_results", "past_extractions")
    )


REPROCESS_DIFF_SQL = f"""
WITH {_BEST},
pairs AS (
    SELECT document_path, ids[-2] AS old_result_id, ids[-1] AS new_result_id
    FROM (SELECT document_path, list(result_id ORDER BY completed_at, result_id) AS ids FROM past_results GROUP BY 1)
    WHERE len(ids) > 1),
earlier AS (SELECT * FROM pairs JOIN best ON result_id = old_result_id),
later AS (SELECT * FROM pairs JOIN best ON result_id = new_result_id)
SELECT document_path, page, label, old_result_id, new_result_id,
       CASE WHEN earlier.pos IS NULL THEN 'added' WHEN later.pos IS NULL THEN 'removed'
            WHEN earlier.field_value IS DISTINCT FROM later.field_value THEN 'changed' END AS change,
       earlier.field_value AS old_value, later.field_value AS new_value
FROM earlier FULL JOIN later USING (document_path, page, label, old_result_id, new_result_id)
WHERE change IS NOT NULL
"""
