"""Tests for converting JSON results to CSV files, tables and the page audit. All results, complete or truncated, are synthetic."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from scanfold.operators import archive, encounters, pages, results
from scanfold.plans import tabulate
from scanfold.queries import sql_terms as sql
from scanfold.queries.results import results_to_csv_by_pid
from scanfold.sources.csv_files import read_csv_rows
from scanfold.sources.tables import read_tables
from tests.builders import envelope, field, read_files, write_files
from tests.comparing import assert_matches_sql, to_sorted_tuples

RECORDS = [
    field(3, "name", 0.91, "007", value='a,"b"'),
    field(1, "name", 0.9, "007", value=" pad "),
    field(1, "name", 0.99, "008", value="é\nè"),
    field(1, None, 0.95, "008"),
    field(4, "date", 0.5, None, box=[1, 2]),
]
RESULT = {
    "/scan_a_7.completed.json": envelope(7, RECORDS, pages=5, name="uploads/scan_a.pdf")
}
HEADER = "OriginDocumentPage,label,confidence,pid,value,box,OriginDocumentName\n"
CSV_LINES = [
    '1,name,0.99,008,"é\nè",,scan_a.pdf\n',
    "1,name,0.9,007, pad ,,scan_a.pdf\n",
    "1,,0.95,008,,,scan_a.pdf\n",
    '3,name,0.91,007,"a,""b""",,scan_a.pdf\n',
    '4,date,0.5,,,"[1,2]",scan_a.pdf\n',
]


def test_csv_export_matches_expected_bytes(corpus, root, workspace):
    unusable_files = {
        "/cut.json": "{",
        "/none.json": envelope(records=[]),
        "/failed.json": "{}",
    }
    write_files(
        root,
        RESULT | unusable_files | {"/scan_a_7.completed.csv": "from an earlier run"},
    )
    manifest = tabulate.export_csv(
        corpus.results(), corpus.tree, workspace, split_on_pid=True
    )
    assert {
        path: content.decode() for path, content in read_files(root).items()
    } == RESULT | unusable_files | {
        "/scan_a_7.completed.csv": HEADER + "".join(CSV_LINES),
        "/scan_a_7.completed/007.csv": HEADER + CSV_LINES[1] + CSV_LINES[3],
        "/scan_a_7.completed/008.csv": HEADER + CSV_LINES[0] + CSV_LINES[2],
    }
    assert to_sorted_tuples(
        manifest.where("csv_path IS NULL"), "result_path", "parse_status"
    ) == [
        ("/cut.json", "malformed"),
        ("/failed.json", "no_result"),
        ("/none.json", "empty"),
    ]


def test_bulk_scan_round_trips_through_pandas_in_order(corpus, root, workspace):
    records = [
        field(
            n % 97, f"label {n % 5}", (n % 13) / 16, f"p{n % 400}", value=f'{n},"\r\n'
        )
        for n in range(5000)
    ]
    write_files(root, {"/bulk.json": envelope(records=records)})
    tabulate.export_csv(corpus.results(), corpus.tree, workspace, split_on_pid=True)
    records.sort(
        key=lambda record: (
            record["OriginDocumentPage"],
            record["label"],
            -record["confidence"],
        )
    )
    expected = [record | {"OriginDocumentName": "scan.pdf"} for record in records]
    assert pd.read_csv(root / "bulk.csv").to_dict("records") == expected
    assert pd.read_csv(root / "bulk/p7.csv").to_dict("records") == [
        row for row in expected if row["pid"] == "p7"
    ]
    assert len(read_files(root / "bulk")) == 400


def test_each_encounter_gets_unique_path_safe_file_name(spark, data_dir):
    df = results_to_csv_by_pid(spark, data_dir)
    expected_sql = f"""
        WITH {sql.FIELDS_CTE}
        SELECT result_path, pid,
               row_number() OVER (PARTITION BY result_path, pid ORDER BY {sql.READING_ORDER}) AS row_no,
               page, nullif(label, '') AS label, confidence, result_path[:-6] AS csv_folder
        FROM fields WHERE pid IS NOT NULL"""
    assert_matches_sql(df.drop("csv_name"), data_dir, expected_sql)
    pid_name_pairs = set(to_sorted_tuples(df, "pid", "csv_name"))
    assert (
        len(pid_name_pairs)
        == len({pid for pid, _ in pid_name_pairs})
        == len({name for _, name in pid_name_pairs})
    )
    for pid, name in pid_name_pairs:
        assert re.fullmatch(r"[\w.%+-]+\.csv", name)
        assert name == f"{pid}.csv" or not re.fullmatch("[A-Za-z0-9-]{1,251}", pid)


def test_audit_and_tables_report_unusable_files(corpus, root, workspace):
    write_files(
        root,
        RESULT
        | {
            "/cut.json": '{"id"',
            "/garbled.json": envelope(records=[field(3)], pages=2**31 - 1),
        },
    )
    result_files = corpus.results()
    audit = tabulate.audit_results(result_files, workspace)
    assert sorted(audit.drop("state").collect()) == [
        ("/cut.json", "malformed", None, None, False, None, 0, 0, 0, None),
        (
            "/garbled.json",
            "ok",
            2**31 - 1,
            [(1, 2), (4, 2**31 - 2)],
            True,
            [],
            1,
            0,
            2**31 - 3,
            True,
        ),
        ("/scan_a_7.completed.json", "ok", 5, [(2, 2)], True, [(4, 4)], 2, 1, 1, True),
    ]
    with pytest.raises(
        SparkRuntimeException, match="/garbled.json lacks 2147483645 pages"
    ):
        results.expand_audit_page_ranges(audit).collect()
    tabulate.load_results(result_files, workspace)
    assert to_sorted_tuples(
        workspace.table("malformed_results").read(), "path", "body"
    ) == [("/cut.json", '{"id"')]


def test_audit_expands_range_of_six_million_missing_pages(corpus, root, workspace):
    write_files(root, {"/a.json": envelope(records=[field(2)], pages=6_000_003)})
    expanded_df = results.expand_audit_page_ranges(
        tabulate.audit_results(corpus.results(), workspace)
    )
    assert expanded_df.first().missing_pages == ",".join(
        map(str, [1, *range(3, 6_000_003)])
    )


def test_mistyped_cells_are_preserved_in_csv_and_read_back_as_null(
    corpus, root, workspace
):
    write_files(
        root,
        {
            "/a.json": envelope(
                records=[
                    field("3", "a", "0.95"),
                    field(2.5, "b", True),
                    field(1, "c", 1),
                ]
            )
        },
    )
    manifest = tabulate.export_csv(corpus.results(), corpus.tree, workspace)
    cells = [
        line.removesuffix(",001,scan.pdf")
        for line in (root / "a.csv").read_text().splitlines()[1:]
    ]
    assert cells == ["1,c,1", '"3",a,"0.95"', '2.5,b,"true"']
    parsed_rows = to_sorted_tuples(
        read_csv_rows(corpus.tree, manifest.select("csv_path")),
        "row_no",
        "page",
        "confidence",
    )
    assert parsed_rows == [(1, 1, 1.0), (2, None, None), (3, None, None)]


def test_manifest_flags_pids_that_are_invalid_file_names(corpus, root, workspace):
    renamed_by_pid = {"a" * 251: False, "a" * 252: True, "a/b": True, "": True}
    write_files(
        root, {"/a.json": envelope(records=[field(pid=pid) for pid in renamed_by_pid])}
    )
    manifest = tabulate.export_csv(
        corpus.results(), corpus.tree, workspace, split_on_pid=True
    )
    assert dict(to_sorted_tuples(manifest, "pid", "renamed")) == renamed_by_pid | {
        None: False
    }
    assert {
        "/a.json",
        *(path for (path,) in to_sorted_tuples(manifest, "csv_path")),
    } == set(read_files(root))


def test_archive_operators_accept_newly_parsed_results(corpus, root):
    write_files(root, RESULT)
    extractions = archive.extractions_from_results(
        results.parse_results(corpus.results())
    )
    assert to_sorted_tuples(encounters.pages_by_pid(extractions), "pid", "pages") == [
        ("007", "1,3"),
        ("008", "1"),
    ]
    records = encounters.build_encounter_records(extractions, {"name": "name"})
    assert to_sorted_tuples(records, "pid", "name") == [
        ("007", 'a,"b"'),
        ("008", "é\nè"),
    ]


def test_missing_pages_can_exclude_last_page(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "past_results", "past_extractions")
    all_missing = to_sorted_tuples(pages.missing_pages(*tables))
    assert to_sorted_tuples(pages.missing_pages(*tables, include_last_page=False)) == [
        row for row in all_missing if not row[2]
    ]
    assert any(is_last for *_, is_last in all_missing)
