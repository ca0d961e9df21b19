"""End-to-end CLI tests, from input documents to CSV files and annotated PDFs."""

from __future__ import annotations

import dataclasses

import pyarrow.parquet as pq
import pytest

from scanfold import cli
from scanfold.queries.documents import plan_work
from scanfold.queries.ledger import pending_backlog
from scanfold.queries.monitoring import page_usage
from scanfold.service.http import HttpService
from scanfold.streaming.documents import new_documents
from scanfold.streaming.results import read_tabulated_files
from tests.builders import FAKE_API_KEY, envelope, field, read_files, write_files, pdf
from tests.comparing import to_sorted_tuples
from tests.scripted_http import SERVICE_URL, ScriptedHttp

SERVICE_ARGS = ["--address", SERVICE_URL, "--polls-per-second", "1000", "--polls", "1"]


@pytest.fixture
def http(tmp_path, monkeypatch):
    transport = ScriptedHttp(tmp_path / "calls")

    def make_scripted_service(endpoint, store):
        return HttpService(dataclasses.replace(endpoint, transport=transport), store)

    monkeypatch.setenv(cli.API_KEY_VARIABLE, FAKE_API_KEY)
    monkeypatch.setattr(cli, "HttpService", make_scripted_service)
    return transport


@pytest.fixture
def run(root, workspace):
    return lambda *args: cli.main(
        [*args, "--root", str(root), "--workspace", workspace.location]
    )


def test_intake_tabulate_and_embed_end_to_end(run, http, root, tmp_path, capsys):
    write_files(root, {"/in/1.pdf": pdf(), "/in/old.png": "x"})
    (tmp_path / "pending.txt").write_text(f"200 {root}/in/old.png\n")
    assert (
        run(
            "intake",
            *SERVICE_ARGS,
            "--service",
            "records",
            "--adopt-ledger",
            str(tmp_path / "pending.txt"),
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "1 jobs are still pending" in stdout
        and "/in/old.png" in stdout
        and http.submitted() == ["1.pdf"]
    )
    assert run("inspect") == 0
    stdout = capsys.readouterr().out
    assert "1 pending_job, 0 unusable_result" in stdout and "wrong_name" in stdout
    assert run("tabulate", "--recursive", "--split-on-pid") == 0
    assert run("embed", "--file", "/in/1_1.completed.json") == 0
    assert sorted(read_files(root / "in")) == [
        "/1.pdf",
        "/1_1.completed.csv",
        "/1_1.completed.json",
        "/1_1.completed/001.csv",
        "/1_dv.pdf",
        "/old.png",
    ]


def test_recovers_and_publishes_emptied_result_file(run, http, root):
    write_files(root, {"/1.pdf": pdf()})
    run("intake", *SERVICE_ARGS, "--service", "records")
    write_files(root, {"/1_1.completed.json": ""})
    assert run("recover") == run("publish", *SERVICE_ARGS) == 0
    assert (
        len(read_files(root)) == 5
        and all(read_files(root).values())
        and http.submitted() == ["1.pdf"]
    )


def test_write_failure_returns_nonzero_exit_code(run, root):
    write_files(root, {"/a.json": envelope(records=[field()]), "/a.csv/in the way": ""})
    assert run("tabulate") == 1


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "count_documents_by_type",
                sample_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["ext"].to_pylist() == [
        "pdf",
        "png",
        "jpg",
        "bmp",
    ]


def test_pack_command_writes_queryable_tables(spark, run, http, root, tmp_path):
    write_files(root, {"/1.pdf": pdf(), "/in/100.png": "x", "/in/200.jpg": "x"})
    run("intake", *SERVICE_ARGS, "--service", "records")
    tables_dir = str(tmp_path / "tables")
    assert run("pack", tables_dir) == 0
    assert to_sorted_tuples(plan_work(spark, tables_dir)) == [
        ("/in/100.png", "retry", 1)
    ]
    assert to_sorted_tuples(
        pending_backlog(spark, tables_dir), "job_id", "n_polls"
    ) == [("200", 1)]
    assert ("total", "*", "*", 3, 1, 1, 1) in to_sorted_tuples(
        page_usage(spark, tables_dir)
    )


def test_watch_command_picks_up_new_files_across_restarts(run, root, workspace):
    initial_files = {
        "/a.pdf": "x",
        "/a_1.completed.json": envelope(records=[field(), field()]),
        "/b +%41é.pdf": "x",
    }
    for files in (initial_files, {"/_in/.c.png": "", "/d.json": ""}):
        write_files(root, files)
        assert run("watch", "documents") == run("watch", "results") == 0
    assert to_sorted_tuples(new_documents(workspace), "path") == [
        ("/_in/.c.png",),
        ("/b +%41é.pdf",),
    ]
    assert to_sorted_tuples(
        read_tabulated_files(workspace), "result_path", "n_rows"
    ) == [("/a_1.completed.json", 2), ("/d.json", 0)]
