"""Jobs report unreadable documents instead of silently dropping them, and access only the paths they need."""

from __future__ import annotations

import functools

import pytest

from scanfold import cli
from scanfold.functions.requests import RequestSettings
from scanfold.plans import embed, extract
from scanfold.plans.intake import IntakeOptions, run_intake
from scanfold.service.http import HttpService
from scanfold.sources.corpus import FolderCorpus
from scanfold.sources.tree import FileTree
from scanfold.streaming.documents import new_documents, watch_documents
from tests.builders import envelope, field, read_files, write_files, pdf
from tests.comparing import to_sorted_tuples
from tests.locks import RestrictedTreeOpener
from tests.scripted_http import ScriptedHttp


@pytest.fixture
def locks(root, tmp_path):
    write_files(
        root,
        dict.fromkeys(["/in/1.pdf", "/in/2.pdf", "/in/4.pdf", "/held/3.pdf"], pdf()),
    )
    write_files(root, {"/in/4_4.completed.json": envelope(4, [field()])})
    return RestrictedTreeOpener(tmp_path / "opened", ("held", "2.pdf"))


@pytest.fixture
def locked(spark, root, locks):
    return FolderCorpus(FileTree(spark, str(root), locks))


def test_intake_reports_unreadable_paths_and_submits_them_on_rerun(
    corpus, locked, locks, workspace, tmp_path
):
    http = ScriptedHttp(tmp_path / "calls")
    intake_args = (
        HttpService(http.endpoint()),
        workspace,
        IntakeOptions(RequestSettings("records")),
        "submit",
    )
    report = run_intake(locked, *intake_args)
    assert to_sorted_tuples(report.submissions()) == [
        ("/held", "folder_unreadable", None, "EACCES"),
        ("/in/1.pdf", "accepted", "1", None),
        ("/in/2.pdf", "file_unreadable", None, "EACCES"),
        ("/in/4.pdf", "skip_completed", None, None),
    ]
    assert to_sorted_tuples(report.failures()) == [
        ("/held", "EACCES"),
        ("/in/2.pdf", "unreadable"),
    ]
    assert "/in/4.pdf" not in locks.opened() and len(http.calls()) == 3
    assert to_sorted_tuples(run_intake(corpus, *intake_args).failures()) == []
    assert http.submitted() == ["1.pdf", "2.pdf", "3.pdf"]


@pytest.mark.parametrize("batch_size", [None, 1])
def test_extraction_returns_error_rows_for_unreadable_paths(
    corpus, locked, workspace, batch_size
):
    def get_errors_by_path(source):
        responses_df = extract.apply_extractor(
            source, extract.detect_format, workspace.table("out"), batch_size=batch_size
        )
        return dict(to_sorted_tuples(responses_df, "path", "error"))

    readable = dict.fromkeys(["/in/1.pdf", "/in/4.pdf"])
    assert get_errors_by_path(locked) == readable | dict.fromkeys(
        ["/held", "/in/2.pdf"], "unreadable: EACCES"
    )
    assert get_errors_by_path(corpus) == readable | dict.fromkeys(
        ["/held/3.pdf", "/in/2.pdf"]
    )


def test_embed_distinguishes_unreadable_from_missing_pdf(locked, root, workspace):
    write_files(
        root,
        dict.fromkeys(["/in/2_2.completed.json", "/in/5_5.completed.json"], envelope()),
    )
    assert dict(
        to_sorted_tuples(
            embed.embed_results(locked.results(), locked, workspace),
            "result_path",
            "status",
        )
    ) == {
        "/held/": "unreadable",
        "/in/2_2.completed.json": "unreadable",
        "/in/4_4.completed.json": "embedded",
        "/in/5_5.completed.json": "no_pdf",
    }


def test_cli_continues_after_unreadable_folder_and_exits_with_1(
    locks, root, workspace, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "FileTree", functools.partial(FileTree, locate=locks))
    assert (
        cli.main(
            [
                "tabulate",
                "--recursive",
                "--root",
                str(root),
                "--workspace",
                workspace.location,
            ]
        )
        == 1
    )
    assert (
        "/held/" in capsys.readouterr().out
        and "/in/4_4.completed.csv" in read_files(root)
    )


def test_micro_batch_lists_only_its_folder_and_skips_completed_documents(
    spark, locked, locks, workspace, tmp_path
):
    arrivals_df = spark.createDataFrame(
        [("/in/1.pdf",), ("/in/2.pdf",), ("/in/4.pdf",)], "path string"
    )
    arrivals_df.write.parquet(f"{tmp_path}/arrivals")
    arrivals_stream = spark.readStream.schema(arrivals_df.schema).parquet(
        f"{tmp_path}/arrivals"
    )
    watch_documents(arrivals_stream, locked, workspace).awaitTermination()
    assert to_sorted_tuples(new_documents(workspace), "path", "read_error") == [
        ("/in/1.pdf", None),
        ("/in/2.pdf", "EACCES"),
    ]
    assert locks.opened() == {"/in", "/in/1.pdf"}
