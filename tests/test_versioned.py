"""Tests that output tables and the ledger stay consistent across crashes and replays."""

from __future__ import annotations

from collections import Counter

import pytest

from scanfold.sources import storage
from scanfold.sources.ledger import parse_lines, read_lines
from scanfold.sources.versioned import VersionedTable
from tests.comparing import to_sorted_tuples


def make_job_paths_df(spark, *rows):
    return spark.createDataFrame(list(rows), "job_id string, path string")


def test_failed_write_preserves_existing_rows(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('executor lost')) AS id"
            )
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    table.replace(table.read().filter("id > 1"))
    assert to_sorted_tuples(table.read()) == [(2,)]
    assert [folder.rsplit("/", 1)[1] for folder in table.obsolete()] == [
        "commit=1",
        "commit=2",
    ]


def test_appends_act_as_upserts_and_survive_compaction(spark, workspace):
    table = workspace.table("jobs")
    table.replace(make_job_paths_df(spark, ("1", "a"), ("2", "a"), ("3", "a")))
    table.append(make_job_paths_df(spark, ("2", "b"), ("3", "b")), "first/batch")
    assert to_sorted_tuples(table.latest(["job_id"])) == [
        ("1", "a"),
        ("2", "b"),
        ("3", "b"),
    ]
    table.append(make_job_paths_df(spark, ("3", "c"), ("4", "c")))
    expected = [("1", "a"), ("2", "b"), ("3", "c"), ("4", "c")]
    assert to_sorted_tuples(table.latest(["job_id"])) == expected
    table.compact(["job_id"])
    table.append(make_job_paths_df(spark, ("3", "replayed")), "first/batch")
    assert to_sorted_tuples(table.read()) == expected


def test_reading_unwritten_table_requires_schema(workspace):
    assert workspace.table("known", "id bigint").read().dtypes == [("id", "bigint")]
    with pytest.raises(FileNotFoundError):
        workspace.table("unknown").read()


def test_replayed_batch_does_not_restore_removed_jobs(spark, workspace):
    ledger = workspace.ledger
    assert to_sorted_tuples(ledger.entries()) == []
    for _ in range(2):
        ledger.append(make_job_paths_df(spark, ("7", "/a b/é.pdf")), "monday")
    assert to_sorted_tuples(ledger.lines()) == [("7 /a b/é.pdf",)]
    ledger.replace(make_job_paths_df(spark))
    ledger.append(make_job_paths_df(spark, ("7", "/a b/é.pdf")), "monday")
    assert to_sorted_tuples(ledger.lines()) == []


def test_storage_calls_per_append_do_not_grow_with_commit_count(
    spark, workspace, monkeypatch
):
    def with_call_count(name, func):
        return lambda *args: calls.update([name]) or func(*args)

    # Only commit metadata handling is under test, so no rows are written or read.
    empty_df = make_job_paths_df(spark)
    calls = Counter()
    calls_by_batch = {}
    monkeypatch.setattr(VersionedTable, "_save", lambda *_: None)
    monkeypatch.setattr(VersionedTable, "_scan", lambda *_: empty_df)
    for name in ("entries", "exists", "read_file", "write_file"):
        monkeypatch.setattr(
            storage, name, with_call_count(name, getattr(storage, name))
        )
    for batch_number in range(1, 10_002):
        calls.clear()
        workspace.table("jobs").append(empty_df, f"batch {batch_number}")
        calls_by_batch[batch_number] = dict(calls)
        workspace.table("jobs").fold()
    assert (
        calls_by_batch[10_000] == calls_by_batch[10]
        and "entries" not in calls_by_batch[10]
        and "entries" not in calls
    )
    assert len(workspace.table("jobs").folders()) == sum(
        int(digit, 16) for digit in f"{10_001:x}"
    )
    calls.clear()
    workspace.table("jobs").append(empty_df, "batch 10")
    assert set(calls) == {"exists", "read_file"}


def test_ledger_compacts_small_appends(spark, workspace):
    for job_id in [*range(18), 3]:
        workspace.ledger.append(
            spark.sql(f"SELECT '{job_id}' AS job_id, '/a.pdf' AS path"),
            f"batch {job_id}",
        )
    lines = workspace.ledger.lines()
    assert to_sorted_tuples(lines) == sorted(
        (f"{job_id} /a.pdf",) for job_id in range(18)
    )
    assert len({file.rpartition("/")[0] for file in lines.inputFiles()}) == 3


def test_incremental_compaction_keeps_latest_upserts_after_failed_write(
    spark, workspace
):
    table, expected = workspace.table("jobs"), {}
    for value in range(9):
        expected[value % 4] = value
        table.append(spark.sql(f"SELECT {value % 4} AS key, {value} AS value"))
        if value == 4:
            with pytest.raises(Exception, match="lost"):
                table.append(
                    spark.sql("SELECT 0 AS key, int(raise_error('lost')) AS value"),
                    "failed",
                )
        table.fold(["key"], at_once=3)
    assert (
        dict(to_sorted_tuples(table.latest(["key"]))) == expected
        and len(table.folders()) == 1
    )
    assert not table.has_batch("failed") and not set(table.obsolete()) & set(
        table.folders()
    )


def test_table_recovers_from_commit_markers_alone(spark, workspace, tmp_path):
    table = workspace.table("jobs")
    table.append(make_job_paths_df(spark, ("1", "a")), "monday")
    table_dir = tmp_path / "work space/jobs"
    for metadata_file in [table_dir / "checkpoint.json", *table_dir.glob("batches/*")]:
        metadata_file.unlink()
    for batch_id in ("monday", "tuesday", "monday"):
        table.append(make_job_paths_df(spark, ("2", batch_id)), batch_id)
    assert (
        to_sorted_tuples(table.read()) == [("1", "a"), ("2", "tuesday")]
        and table.last_batch() == "tuesday"
    )


def test_text_ledger_parsing_flags_malformed_lines(spark, tmp_path):
    # The truncated and whitespace-padded lines are synthetic.
    (tmp_path / "pending.txt").write_bytes(
        b"7 /a b/c.pdf\r\n\n \t\n8\n9 \n 10 /x.pdf\n11   /y.pdf \t"
    )
    assert to_sorted_tuples(
        parse_lines(read_lines(spark, str(tmp_path / "pending.txt")))
    ) == [
        ("10 /x.pdf", None, None, True),
        ("11   /y.pdf", "11", "/y.pdf", False),
        ("7 /a b/c.pdf", "7", "/a b/c.pdf", False),
        ("8", None, None, True),
        ("9", None, None, True),
    ]
    assert (
        to_sorted_tuples(parse_lines(read_lines(spark, str(tmp_path / "missing.txt"))))
        == []
    )
