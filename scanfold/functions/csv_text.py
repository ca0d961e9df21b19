"""Column expressions that serialize a result's extractions as CSV.

Each result has its own columns and file name, which Spark's CSV writer doesn't support. Since a result
is a single row, its file content is built with array functions and requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from scanfold.functions import envelopes, json_text
from scanfold.functions.columns import ColumnOrName, column, let

DOCUMENT_COLUMN = "OriginDocumentName"


def header(records: ColumnOrName) -> Column:
    """Return the column names: all record members in first-seen order, then the document name column."""
    member_names = flatten(transform(records, json_text.member_names))
    return array_union(member_names, array(lit(DOCUMENT_COLUMN)))


def build_sorted_lines(
    records: ColumnOrName, columns: ColumnOrName, document_name: ColumnOrName
) -> Column:
    """Build the CSV data lines in reading order, as an array of structs with ``page``, ``pid`` and ``line``."""

    def render_record(record: Column, position: Column) -> Column:
        parsed = struct(
            envelopes.extraction(record).alias("fields"),
            json_text.members(record).alias("members"),
        )
        return let(
            parsed,
            lambda row: struct(
                envelopes.reading_order_key(row["fields"], position).alias("order"),
                row["fields"]["page"].alias("page"),
                row["fields"]["pid"].alias("pid"),
                _format_line(
                    transform(
                        columns,
                        lambda name: _format_cell(record, row, name, document_name),
                    )
                ).alias("line"),
            ),
        )

    return sort_array(transform(records, render_record))


def group_lines_by_pid(lines: ColumnOrName) -> Column:
    """Group ``build_sorted_lines`` output into an array of ``(pid, lines)``, preserving order and dropping null pids.

    Sorting and slicing keeps this cheap for a bulk scan with thousands of encounters.
    """
    lines_with_pid = F.filter(lines, lambda row: row["pid"].isNotNull())
    keyed_lines = transform(
        lines_with_pid, lambda row, i: struct(row["pid"], i, row.alias("row"))
    )
    return let(sort_array(keyed_lines)["row"], _split_on_pid_change)


def build_file_content(columns: ColumnOrName, lines: ColumnOrName) -> Column:
    """Build the UTF-8 bytes of a CSV file from its column names and ``build_sorted_lines`` output."""
    header_line = _format_line(transform(columns, _quote_if_needed))
    return concat(header_line, array_join(column(lines)["line"], "")).cast("binary")


def _format_line(cells: Column) -> Column:
    """Format cells as one RFC 4180 line ending in a line feed. Null cells are written as empty."""
    # Quote a single empty cell, since CSV readers skip blank lines.
    return let(
        array_join(cells, ",", ""),
        lambda text: concat(when(text == "", '""').otherwise(text), lit("\n")),
    )


def _quote(cell: Column) -> Column:
    return concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))


def _quote_if_needed(cell: Column) -> Column:
    return when(cell.rlike('[",\r\n]'), _quote(cell)).otherwise(cell)


def _split_on_pid_change(rows: Column) -> Column:
    def get_group_end(row: Column, i: Column) -> Column:
        return when(~row["pid"].eqNullSafe(get(rows, i + 1)["pid"]), i + 1)

    def slice_group(ends: Column, i: Column) -> Column:
        start = coalesce(get(ends, i - 1), lit(0))
        return struct(
            rows[start]["pid"].alias("pid"),
            F.slice(rows, start + 1, ends[i] - start).alias("lines"),
        )

    group_ends = array_compact(transform(rows, get_group_end))
    return let(
        group_ends, lambda ends: transform(ends, lambda _, i: slice_group(ends, i))
    )


def _format_cell(
    record: Column, row: Column, name: Column, document_name: ColumnOrName
) -> Column:
    text = row["members"][name]
    # Reparse only in the rare case of a non-integer page, to distinguish 2.5 from "3".
    page = coalesce(row["fields"]["page"], envelopes.raw_page_number(record))
    is_non_numeric = ((name == envelopes.PAGE_FIELD) & page.isNull()) | (
        (name == "confidence") & row["fields"]["confidence"].isNull()
    )
    # CSV is untyped, so quoting distinguishes a string page or confidence, which sorts as null, from a number.
    return (
        when(name == DOCUMENT_COLUMN, _quote_if_needed(column(document_name)))
        .when(is_non_numeric, _quote(text))
        .otherwise(_quote_if_needed(text))
    )
