"""Page-level queries over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import pages
from scanfold.queries import sql_terms as sql
from scanfold.sources.tables import read_table, read_tables
from scanfold.sources.workspace import Workspace

_OWNERS = f"""{sql.EXTRACTIONS_CTE},
owners AS (
    SELECT result_id, page, count(*) AS n_pids, first(pid ORDER BY n DESC, pid) AS main_pid,
           (sum(n) - max(n))::BIGINT AS n_stray
    FROM (SELECT result_id, page, pid, count(*) AS n FROM extractions GROUP BY ALL)
    WHERE page IS NOT NULL AND pid IS NOT NULL GROUP BY result_id, page)"""


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed pages with no extractions, so they can be reviewed or rescanned."""
    return pages.missing_pages(
        *read_tables(spark, data_dir, "past_results", "past_extractions")
    )


MISSING_PAGES_SQL = """
SELECT result_id, page::INT AS page, page = pages_processed AS is_last
FROM (SELECT *, unnest(generate_series(1, pages_processed)) AS page FROM past_results)
ANTI JOIN past_extractions USING (result_id, page)
"""


def pages_without_pid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least one extraction that has no encounter ID (``pid``)."""
    return pages.pages_without_pid(read_table(spark, data_dir, "past_extractions"))


PAGES_WITHOUT_PID_SQL = f"""
WITH {sql.EXTRACTIONS_CTE}
SELECT result_id, page, count(*) - count(pid) AS n_without_pid, count(*) AS n_extractions
FROM extractions WHERE page IS NOT NULL GROUP BY result_id, page HAVING n_without_pid > 0
"""


def mixed_encounter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose extractions are assigned to more than one encounter."""
    return pages.mixed_encounter_pages(read_table(spark, data_dir, "past_extractions"))


MIXED_ENCOUNTER_PAGES_SQL = f"WITH {_OWNERS} SELECT * FROM owners WHERE n_pids > 1"


def fill_missing_pids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a ``pid`` for each extraction without one by forward-filling each page's most frequent ``pid``."""
    return pages.fill_missing_pids(read_table(spark, data_dir, "past_extractions"))


FILL_MISSING_PIDS_SQL = f"""
WITH {_OWNERS}
SELECT extractions.result_id, pos, extractions.page, owners.page AS source_page, main_pid AS suggested_pid
FROM extractions ASOF LEFT JOIN owners ON extractions.result_id = owners.result_id AND extractions.page >= owners.page
WHERE pid IS NULL
"""


def page_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct and store each page's text from the extracted values and their bounding boxes.

    The transcripts make the archive readable and searchable without the scans.
    """
    transcripts = pages.page_transcripts(
        read_table(spark, data_dir, "past_extractions")
    )
    return (
        Workspace.in_scratch(spark, "transcripts")
        .table("page_transcripts")
        .replace(transcripts)
    )


PAGE_TRANSCRIPTS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE},
readings AS (
    SELECT result_id, page, pos, box, {sql.strip("field_value")} AS text,
           coalesce(len(box) = 4 AND list_count(box) = 4 AND box[2] < box[4], false) AS is_placed
    FROM extractions WHERE page IS NOT NULL AND text <> ''),
reached AS (
    SELECT *, NOT is_placed OR coalesce(box[2] >= max(box[4]) OVER above, true) AS opens FROM readings
    WINDOW above AS (
        PARTITION BY result_id, page, is_placed ORDER BY box[2], pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY result_id, page ORDER BY NOT is_placed, if(is_placed, box[2], 0), pos) AS line_no
    FROM reached),
lines AS (
    SELECT result_id, page, line_no, is_placed, count(*) AS n, string_agg(text, ' ' ORDER BY box[1], pos) AS line
    FROM numbered GROUP BY ALL)
SELECT result_id, page, sum(n)::BIGINT AS n_values, count(*) FILTER (NOT is_placed) AS n_unplaced,
       count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS transcript
FROM lines GROUP BY result_id, page
"""
