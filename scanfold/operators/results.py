"""Parse result files into tables.

Each result file is a single row, so it is parsed, flattened and audited map-side, without a shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    named_struct,
    posexplode,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from scanfold.functions import csv_text, envelopes, json_text, paths, states
from scanfold.functions.columns import (
    ColumnOrName,
    column,
    join_sorted_numbers,
    let,
    evaluate_once,
)
from scanfold.operators.bloom import bloom_semi_join
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import repartition_if_small

AUDIT_COUNTS = ("n_encounters", "n_without_pid", "n_missing_pages")

# A page number takes at most ten digits plus a comma, and Spark strings must be smaller than 2 GiB.
_MAX_PAGES_PER_STRING = 2**31 // 11
_PAGES_PER_CHUNK = 100_000


def parse_envelopes(df: DataFrame) -> DataFrame:
    """Parse ``body`` into an ``envelope`` column and add its ``parse_status``."""
    parsed = df.withColumn("envelope", _parsed_body())
    return parsed.withColumn("parse_status", envelopes.parse_status("envelope"))


def parse_results(result_files: DataFrame) -> DataFrame:
    """Return one row per result file, valid or not, with its envelope fields and ``records``.

    These rows are the input to the other operators in this module. If the body is null because the file or its
    folder couldn't be opened, ``parse_status`` is ``unreadable``.
    """
    return parse_envelopes(repartition_if_small(result_files, "path")).select(
        col("path").alias("result_path"),
        _file_parse_status(),
        "envelope.job_id",
        lower("envelope.state").alias("state"),
        "envelope.document_name",
        "envelope.pages_processed",
        _array_size_or_zero("envelope.records").alias("n_extractions"),
        "envelope.records",
    )


def malformed_files(result_files: DataFrame, results: DataFrame) -> DataFrame:
    """Return the raw result files that the materialized ``results`` mark as malformed (not one valid JSON object)."""
    malformed_paths = results.filter(col("parse_status") == "malformed").select(
        col("result_path").alias("path")
    )
    return bloom_semi_join(result_files, malformed_paths, ["path"])


def flatten_extractions(results: DataFrame) -> DataFrame:
    """Return one row per extraction, with its typed fields and the raw ``record`` so that no JSON member is lost."""
    return (
        results.select(
            "result_path", "document_name", posexplode("records").alias("pos", "record")
        )
        .withColumn("fields", evaluate_once(envelopes.extraction("record")))
        .select(
            "result_path",
            col("pos").cast("bigint"),
            "fields.*",
            "document_name",
            array_join(json_text.member_names("record"), ",").alias("member_names"),
            "record",
        )
    )


def audit_pages(results: DataFrame) -> DataFrame:
    """Find each result's pages that have no extractions, and those with a field not assigned to an encounter.

    Both are reported as inclusive page ranges (``first``, ``last``), so even a corrupt page count adds no cost.
    The last page is reported separately, since a blank back or closing sheet is common. A file without a
    ``RESULT`` array can't be audited; its row is kept, with null ranges and zero counts.
    """
    return _add_audit_columns(
        results.withColumn(
            "fields", evaluate_once(transform("records", envelopes.extraction))
        )
    )


def audit_files(result_files: DataFrame) -> DataFrame:
    """Compute the ``audit_pages`` output directly from result files, for jobs that only need the audit.

    Only the page and pid of each extraction are parsed, in a single pass over each body.
    """
    parsed = repartition_if_small(result_files, "path").withColumn(
        "envelope", _parsed_body_outline()
    )
    return _add_audit_columns(
        parsed.select(
            col("path").alias("result_path"),
            _file_parse_status(),
            lower("envelope.state").alias("state"),
            "envelope.pages_processed",
            col("envelope.records").alias("fields"),
        )
    )


def _file_parse_status() -> Column:
    status = when(col("body").isNull(), states.UNREADABLE).otherwise(
        envelopes.parse_status("envelope")
    )
    return status.alias("parse_status")


def _add_audit_columns(results: DataFrame) -> DataFrame:
    last_page = greatest("pages_processed", lit(0))
    covered = sort_array(
        F.filter(
            _distinct_pages("fields"), lambda page: (page >= 1) & (page < last_page)
        )
    )
    is_last_page_missing = (last_page >= 1) & ~array_contains(
        _distinct_pages("fields"), last_page
    )
    unassigned = F.filter("fields", lambda field: field["pid"].isNull())
    audit = results.select(
        "result_path",
        "parse_status",
        "state",
        "pages_processed",
        _find_missing_ranges(covered, last_page).alias("missing_runs"),
        coalesce(is_last_page_missing, lit(False)).alias("last_page_missing"),
        let(sort_array(_distinct_pages(unassigned)), _pages_to_ranges).alias(
            "runs_without_pid"
        ),
        _array_size_or_zero(array_distinct(array_compact("fields.pid"))).alias(
            "n_encounters"
        ),
        _array_size_or_zero(unassigned).alias("n_without_pid"),
        greatest(last_page - 1 - array_size(covered), lit(0))
        .cast("bigint")
        .alias("n_missing_pages"),
    )
    n_ranges = array_size("missing_runs") + array_size("runs_without_pid")
    return audit.withColumn("flagged", (n_ranges > 0) | col("last_page_missing"))


def expand_audit_page_ranges(audit: DataFrame) -> DataFrame:
    """Expand audited page ranges into comma-separated lists. Fails if a list could exceed Spark's string size limit."""
    error_msg = format_string(
        "%s lacks %d pages, too many to list; see its runs",
        "result_path",
        "n_missing_pages",
    )
    size_guard = when(
        col("n_missing_pages") > _MAX_PAGES_PER_STRING, raise_error(error_msg)
    )
    return audit.filter(col("missing_runs").isNotNull()).select(
        "result_path",
        "pages_processed",
        size_guard.otherwise(_expand_page_ranges("missing_runs")).alias(
            "missing_pages"
        ),
        "last_page_missing",
        _expand_page_ranges("runs_without_pid").alias("pages_without_pid"),
        "flagged",
    )


def csv_files(results: DataFrame, split_on_pid: bool = False) -> DataFrame:
    """Render one CSV file per result and, with ``split_on_pid``, an additional one per encounter.

    Returns ``result_path``, ``parse_status``, ``pid`` (null for a whole result), ``csv_path``, ``n_rows``,
    ``pages`` and ``content``, plus a ``renamed`` flag for pids that aren't safe to use as file names. A result
    without extractions produces one row with a null path and content.
    """
    lines = col("lines")
    rendered = (
        results.withColumn("header", evaluate_once(csv_text.header("records")))
        .withColumn(
            "lines",
            evaluate_once(
                csv_text.build_sorted_lines("records", "header", "document_name")
            ),
        )
        .select("result_path", "parse_status", "header", "lines")
    )
    line_groups = array(struct(lit(None).cast("string").alias("pid"), lines))
    if split_on_pid:
        line_groups = concat(
            line_groups, coalesce(csv_text.group_lines_by_pid(lines), array())
        )
    encounter_path = concat(
        paths.encounter_folder("result_path"), lit("/"), paths.encounter_csv_name("pid")
    )
    has_rows = col("parse_status") == "ok"
    return rendered.select(
        "result_path", "parse_status", "header", inline(line_groups)
    ).select(
        "result_path",
        "parse_status",
        "pid",
        when(
            has_rows, coalesce(encounter_path, paths.result_csv_path("result_path"))
        ).alias("csv_path"),
        (col("pid").isNotNull() & ~paths.is_filename_safe_pid("pid")).alias("renamed"),
        _array_size_or_zero(lines).alias("n_rows"),
        join_sorted_numbers(_distinct_pages(lines)).alias("pages"),
        when(has_rows, csv_text.build_file_content("header", lines)).alias("content"),
    )


def extraction_key_profile(results: DataFrame) -> DataFrame:
    """Profile the JSON keys and value types found in extractions, which determine the CSV columns."""
    return (
        results.select("result_path", explode("records").alias("record"))
        .filter(col("record").startswith("{"))
        .select("result_path", inline(json_text.member_types("record")))
        .groupBy("member", "json_type")
        .agg(
            count("*").alias("n_extractions"),
            count_distinct("result_path").alias("n_results"),
            F.min("result_path").alias("example_path"),
        )
    )


def derive_artifact_paths(entries: DataFrame) -> DataFrame:
    """Derive the artifact paths of each pending job for both terminal states, completed and error."""
    job_suffix_pattern = r"_[^_]*\z"
    return (
        entries.withColumn("state", explode(lit([states.COMPLETED, states.ERROR])))
        .withColumn("result_path", paths.sidecar("path", "job_id", "state"))
        .withColumns(
            {
                "csv_path": paths.result_csv_path("result_path"),
                "pid_folder": paths.encounter_folder("result_path"),
                "source_pdf": regexp_replace("result_path", job_suffix_pattern, ".pdf"),
                "annotated_pdf": regexp_replace(
                    "result_path", job_suffix_pattern, paths.ANNOTATED_SUFFIX
                ),
            }
        )
    )


def match_results_to_pdfs(result_files: DataFrame, scan_files: DataFrame) -> DataFrame:
    """Match each result file to its source PDF by name, and count the results that share that PDF."""
    expected_pdfs = result_files.select(
        col("path").alias("result_path"), paths.source_pdf("path").alias("pdf_path")
    )
    existing_pdfs = scan_files.filter(col("path").endswith(".pdf")).select(
        col("path").alias("pdf_path")
    )
    per_pdf = (
        expected_pdfs.unionByName(existing_pdfs, allowMissingColumns=True)
        .groupBy("pdf_path")
        .agg(
            count("result_path").alias("n_results"),
            bool_or(col("result_path").isNull()).alias("found"),
        )
    )
    status = (
        when(col("pdf_path").isNull(), "no_underscore")
        .when(col("found"), "matched")
        .otherwise("no_pdf")
    )
    return skew_lookup_join(expected_pdfs, per_pdf, ["pdf_path"], "result_path").select(
        "result_path",
        "pdf_path",
        status.alias("status"),
        coalesce("n_results", lit(0)).alias("n_results"),
    )


@functools.cache
def _parsed_body() -> Column:
    """Return the expression that parses ``body``.

    Building it takes over a thousand JVM calls, so it is cached and reused across plans and micro-batches.
    """
    return evaluate_once(envelopes.envelope("body"))


@functools.cache
def _parsed_body_outline() -> Column:
    return evaluate_once(envelopes.parse_summary("body"))


def _build_page_range(first: Column, last: Column) -> Column:
    return named_struct(lit("first"), first, lit("last"), last)


def _find_missing_ranges(covered: Column, last_page: Column) -> Column:
    """Return the page ranges before ``last_page`` that are missing from ``covered``, which must be sorted ascending."""
    lower_bounds = concat(array(lit(0)), covered)
    upper_bounds = concat(covered, array(last_page))
    gaps = zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: _build_page_range(low + 1, high - 1),
    )
    return F.filter(gaps, lambda gap: gap["first"] <= gap["last"])


def _pages_to_ranges(pages: Column) -> Column:
    """Collapse distinct, ascending page numbers into ranges of consecutive pages."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            pages,
            lambda page, i: ~get(pages, i + offset).eqNullSafe(
                page.cast("bigint") + offset
            ),
        )

    return zip_with(find_boundaries(-1), find_boundaries(1), _build_page_range)


def _expand_page_ranges(ranges: ColumnOrName) -> Column:
    """Expand page ranges into a comma-separated string.

    Long ranges are expanded in chunks, because an array of pages takes far more memory than the joined string.
    """

    def expand_range(page_range: Column) -> Column:
        first, last = (page_range[bound].cast("bigint") for bound in ("first", "last"))
        chunk_starts = sequence(first, last, lit(_PAGES_PER_CHUNK))
        return transform(
            chunk_starts,
            lambda x: join_sorted_numbers(
                sequence(x, least(x + _PAGES_PER_CHUNK - 1, last))
            ),
        )

    return array_join(flatten(transform(ranges, expand_range)), ",")


def _distinct_pages(fields: ColumnOrName) -> Column:
    return array_compact(array_distinct(column(fields)["page"]))


def _array_size_or_zero(items: ColumnOrName) -> Column:
    return coalesce(array_size(items), lit(0)).cast("bigint")
