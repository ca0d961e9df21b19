"""Comparing DataFrames with DuckDB results and with plain Python rows."""

from __future__ import annotations

import contextlib
import io
import json
import math
import threading
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scanfold.sources.tables import SCHEMAS

_STDOUT_LOCK = threading.Lock()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, "scan_files")
        if row["path"].endswith((".pdf", ".png", ".jpg"))
    ]


def read_archived_extractions(data_dir: str) -> list[dict]:
    """Each extraction once, with its result's columns, its ``verdict`` and whether it is validly ``rated``."""
    results = {
        row["result_id"]: row for row in read_table_rows(data_dir, "past_results")
    }
    reviews = sorted(
        read_table_rows(data_dir, "field_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    verdicts = {
        (row["result_id"], row["pos"]): row["is_correct"]
        for row in reviews
        if row["is_correct"] is not None
    }
    distinct = {
        (row["result_id"], row["pos"]): row
        for row in read_table_rows(data_dir, "past_extractions")
    }
    for key, row in distinct.items():
        rated = row["confidence"] is not None and 0 <= row["confidence"] <= 1
        row.update(
            results.get(row["result_id"], {}), verdict=verdicts.get(key), rated=rated
        )
    return list(distinct.values())


def parse_strict_json_object(text: str | None) -> dict | None:
    """The text as a dictionary if it is exactly one valid JSON object."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def physical_plan(rows: DataFrame) -> str:
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, in a canonical order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def rank(value: object) -> tuple:
        return (
            (0,)
            if value is None
            else (1, round(value, 7) if isinstance(value, float) else value)
        )

    return sorted(rows, key=lambda row: [rank(value) for value in row])


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(rows: DataFrame, data_dir: str, sql: str) -> None:
    """Same column names, same types and same rows, in any order."""
    actual = rows.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        to_sorted_tuples(_normalize_json_records(actual)),
        to_sorted_tuples(_normalize_json_records(expected)),
    )


def _normalize_json_records(table: pa.Table) -> pa.Table:
    """A record is a JSON value, and the two engines escape the same characters differently."""
    if "record" not in table.column_names:
        return table
    records = pa.array(
        [json.dumps(json.loads(text)) for text in table["record"].to_pylist()],
        pa.string(),
    )
    return table.set_column(table.column_names.index("record"), "record", records)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, datetime) and isinstance(wanted, datetime):
        return got.timestamp() == wanted.timestamp()
    return got == wanted
