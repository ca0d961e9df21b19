"""Page-level operators for archived results: missing pages, encounter assignment and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from scanfold.functions.columns import let, evaluate_once, running, strip_to_null
from scanfold.operators import archive
from scanfold.operators.skew import skew_lookup_join, with_running_max

_PAGES_PER_BLOCK = 1024


def missing_pages(
    results: DataFrame, extractions: DataFrame, include_last_page: bool = True
) -> DataFrame:
    """Return the processed pages that have no extractions, with ``is_last`` marking a document's last page.

    Expected and covered pages are joined in fixed-size blocks, so a typical result takes one row and a very large
    one is split across many.
    """
    last_page = col("pages_processed")
    block = col("block")
    block_ids = sequence(lit(0), floor((last_page - 1) / _PAGES_PER_BLOCK))
    expected = results.filter(last_page >= 1).select(
        "result_id", last_page, explode(block_ids).alias("block")
    )
    covered = (
        extractions.filter(col("page") >= 1)
        .groupBy(
            "result_id", floor((col("page") - 1) / _PAGES_PER_BLOCK).alias("block")
        )
        .agg(collect_set("page").alias("covered"))
    )
    pages = sequence(
        block * _PAGES_PER_BLOCK + 1, least((block + 1) * _PAGES_PER_BLOCK, last_page)
    )
    missing = (
        expected.join(covered, ["result_id", "block"], "left")
        .withColumn(
            "page",
            explode(
                array_except(pages.cast("array<int>"), coalesce("covered", array()))
            ),
        )
        .select("result_id", "page", (col("page") == last_page).alias("is_last"))
    )
    return missing if include_last_page else missing.filter(~col("is_last"))


def pages_without_pid(extractions: DataFrame) -> DataFrame:
    """Return the pages with at least one extraction that is not assigned to an encounter."""
    return (
        archive.partial_counts(
            extractions.filter(col("page").isNotNull()), "page", "pid"
        )
        .groupBy("result_id", "page")
        .agg(
            F.sum(when(col("pid").isNull(), col("n"))).alias("n_without_pid"),
            F.sum("n").alias("n_extractions"),
        )
        .filter(col("n_without_pid") > 0)
    )


def assign_page_pids(extractions: DataFrame) -> DataFrame:
    """Return each page's most frequent pid as ``main_pid``, along with its distinct pid count, ``n_pids``.

    ``n_stray`` counts the extractions with other pids. Ties go to the smallest pid. ``main_pid`` is null if no
    extraction on the page has a pid.
    """
    assigned_count = when(col("pid").isNotNull(), col("n"))
    sort_key = when(col("pid").isNotNull(), struct(-col("n"), "pid"))
    return (
        archive.partial_counts(
            extractions.filter(col("page").isNotNull()), "page", "pid"
        )
        .groupBy("result_id", "page", "pid")
        .agg(F.sum("n").alias("n"))
        .groupBy("result_id", "page")
        .agg(
            count("pid").alias("n_pids"),
            F.min(sort_key)["pid"].alias("main_pid"),
            (F.sum(assigned_count) - F.max(assigned_count)).alias("n_stray"),
        )
    )


def mixed_encounter_pages(extractions: DataFrame) -> DataFrame:
    """Return the pages with fields assigned to multiple encounters, which risks mixing up patients."""
    return assign_page_pids(extractions.filter(col("pid").isNotNull())).filter(
        col("n_pids") > 1
    )


def fill_missing_pids(extractions: DataFrame) -> DataFrame:
    """Suggest a pid for each extraction without one: its page's main pid, forward-filled from earlier pages if null."""
    suggestion = struct(
        col("page").alias("source_page"), col("main_pid").alias("suggested_pid")
    )
    page_pids = assign_page_pids(extractions).select("result_id", "page", "main_pid")
    valid_suggestion = when(col("main_pid").isNotNull(), suggestion)
    forward_filled = with_running_max(
        page_pids, ["result_id"], ["page"], source=extractions, owner=valid_suggestion
    )
    unassigned = archive.deduplicate_extractions(
        extractions.filter(col("pid").isNull()), "page"
    )
    suggested = skew_lookup_join(
        unassigned, forward_filled, ["result_id", "page"], archive.position_salt()
    )
    return suggested.select(*archive.EXTRACTION_KEY, "page", "owner.*")


def page_transcripts(extractions: DataFrame) -> DataFrame:
    """Build a ``transcript`` of each page's extracted text, using bounding boxes to determine reading order.

    Boxes that overlap vertically, directly or transitively, share a line. Lines are ordered top to bottom, and their
    stripped values left to right, then by position. A value without a complete box of positive height is *unplaced*
    and is appended on its own line. Blank values and values without a page are dropped, and rows are deduplicated.

    This needs a single shuffle keyed by page, so a bulk scan is distributed like any other result. Duplicates are
    removed map-side before the shuffle.
    """
    left, top, _, bottom = (get("box", index) for index in range(4))
    is_placed = (array_size("box") == 4) & ~exists("box", isnull) & (top < bottom)
    text_values = extractions.withColumn("text", strip_to_null("field_value")).dropna(
        subset=["page", "text"]
    )
    text_box = struct(
        top.alias("top"), bottom.alias("bottom"), left.alias("left"), "pos", "text"
    )
    pages = text_values.groupBy("result_id", "page").agg(
        sort_array(collect_set(when(is_placed, text_box))).alias("placed"),
        sort_array(
            collect_set(when(~is_placed.eqNullSafe(True), struct("pos", "text")))
        ).alias("unplaced"),
    )
    placed = col("placed")
    unplaced = col("unplaced")
    ordered = col("in_lines")

    def prepend_separator(value: Column, index: Column) -> Column:
        separator = when(
            get(ordered, index - 1)["line"] == value["line"], " "
        ).otherwise("\n")
        return concat(separator, value["text"])

    parts = transform(ordered, prepend_separator), transform(
        unplaced["text"], lambda x: concat(lit("\n"), x)
    )
    return pages.withColumn(
        "in_lines", evaluate_once(_sort_in_reading_order(placed))
    ).select(
        "result_id",
        "page",
        (size(placed) + size(unplaced)).cast("bigint").alias("n_values"),
        size(unplaced).cast("bigint").alias("n_unplaced"),
        (size(array_distinct(ordered["line"])) + size(unplaced))
        .cast("bigint")
        .alias("n_lines"),
        substr(concat_ws("", *parts), lit(2)).alias("transcript"),
    )


def _sort_in_reading_order(boxes: Column) -> Column:
    """Sort boxes into reading order, tagging each with the top coordinate of its ``line``.

    The input must already be sorted by top coordinate.
    """

    def find_line_starts(max_bottoms: Column) -> Column:
        return transform(
            boxes,
            lambda box, i: when(
                (i == 0) | (box["top"] >= get(max_bottoms, i - 1)), box["top"]
            ),
        )

    def tag_with_line(box: Column, line_top: Column) -> Column:
        return struct(line_top, box["left"], box["pos"], box["text"])

    line_tops = running(
        let(running(boxes["bottom"], greatest), find_line_starts), greatest
    )
    result_type = "array<struct<line: int, left: int, pos: bigint, text: string>>"
    return sort_array(zip_with(boxes, line_tops, tag_with_line)).cast(result_type)
