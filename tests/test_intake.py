"""End-to-end intake tests on a real directory tree, including restarts and crash recovery."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from scanfold.functions.requests import RequestSettings
from scanfold.operators import monitoring, planning
from scanfold.plans import recovery
from scanfold.plans.collect import PollingConfig, summarize_polls
from scanfold.plans.intake import IntakeOptions, run_intake, submit_batch
from scanfold.service.http import HttpService
from scanfold.sources.ledger import Ledger
from tests.builders import (
    FAKE_API_KEY,
    envelope,
    field,
    read_files,
    write_files,
    receipt,
    response,
    table,
)
from tests.comparing import to_sorted_tuples
from tests.scripted_http import ScriptedHttp

SETTINGS = RequestSettings("records")


@pytest.fixture
def http(tmp_path):
    return ScriptedHttp(tmp_path / "calls")


@pytest.fixture
def run(corpus, workspace, http):
    def run_pipeline(mode="both", rounds=1, **options):
        service = HttpService(
            http.endpoint(), store=workspace.table("poll_responses").append
        )
        intake_options = IntakeOptions(
            SETTINGS, polling=PollingConfig(rounds, wait_seconds=0), **options
        )
        return run_intake(corpus, service, workspace, intake_options, mode)

    return run_pipeline


def adopt(workspace, *lines):
    workspace.ledger.adopt(
        workspace.spark.createDataFrame([(line,) for line in lines], "line string")
    )


def crash(*_):
    raise InterruptedError


def test_full_run_and_restart(run, root, workspace, http):
    write_files(
        root,
        dict.fromkeys(
            [
                "/1.pdf",
                "/2.pdf",
                "/in/3.png",
                "/4.pdf",
                "/5.pdf",
                "/200.jpg",
                "/bad.pdf",
            ],
            "x",
        ),
    )
    write_files(root, {"/2_9.completed.json": "{}"})
    adopt(workspace, "50 /4.pdf", "150 /5.pdf", "torn")
    report = run()
    assert to_sorted_tuples(report.documents()) == [
        ("/1.pdf", "submit", "1", "completed", "/1_1.completed.json"),
        ("/2.pdf", "skip_completed", None, None, None),
        ("/200.jpg", "submit", "200", "pending", None),
        ("/4.pdf", "skip_completed", None, None, None),
        ("/5.pdf", "submit", "5", "completed", "/5_5.completed.json"),
        ("/bad.pdf", "submit", None, "not_accepted", None),
        ("/in/3.png", "submit", "3", "completed", "/in/3_3.completed.json"),
    ]
    assert to_sorted_tuples(report.pending) == [("200", "/200.jpg")]
    assert to_sorted_tuples(report.failures()) == [("/bad.pdf", "submit_failed")]
    assert to_sorted_tuples(report.files_by_type, "ext", "n_files") == [
        ("jpg", 1),
        ("pdf", 5),
        ("png", 1),
    ]
    assert to_sorted_tuples(workspace.table("rejected_ledger_lines").read()) == [
        ("torn",)
    ]
    masked_envelope = envelope(150, [field()], state="error", key="made-up-0123456...")
    assert read_files(root)["/5_150.error.json"].decode() == masked_envelope

    receipts, responses = (
        workspace.table(name).read() for name in ("submit_receipts", "poll_responses")
    )
    assert (
        FAKE_API_KEY
        not in f"{receipts.collect()}{responses.collect()}{read_files(root)}"
    )
    assert (
        dict(
            to_sorted_tuples(
                monitoring.job_turnaround(receipts, responses), "job_id", "state"
            )
        )["200"]
        == "pending"
    )

    submitted_before_restart = http.submitted()
    assert ("/200.jpg", "skip_pending") in to_sorted_tuples(run().plan)
    assert http.submitted() == sorted([*submitted_before_restart, "bad.pdf"])


def test_submit_and_collect_can_run_separately(run, root, http):
    write_files(root, {"/1.pdf": "x", "/200.pdf": "x"})
    assert (
        len(to_sorted_tuples(run("submit").pending)) == 2 and len(read_files(root)) == 2
    )
    report = run("collect", rounds=3)
    poll_counts = to_sorted_tuples(
        summarize_polls(report.polls), "round_no", "n_polled", "n_pending"
    )
    assert poll_counts == [(1, 2, 1), (2, 1, 1), (3, 1, 1)]
    assert http.submitted() == ["1.pdf", "200.pdf"] and len(http.calls("/tasks/1")) == 1


def test_polling_stops_when_no_jobs_are_pending(run, workspace):
    adopt(workspace, "1 /1.pdf")
    assert to_sorted_tuples(run("collect", rounds=6).polls, "round_no") == [(1,)]


@pytest.mark.parametrize(
    ("options", "sent"),
    [
        ({}, ["1.pdf", "3.png", "4.pdf"]),
        ({"rule": "prefix"}, ["3.png"]),
        (
            {"resend_pending": True, "types": "pdf", "exclude": "4"},
            ["1.pdf", "200.pdf"],
        ),
        ({"reprocess": True}, ["1.pdf", "10.pdf", "200.pdf", "3.png", "4.pdf"]),
    ],
)
def test_options_control_which_documents_are_submitted(
    run, root, workspace, http, options, sent
):
    names = [
        "1.pdf",
        "10.pdf",
        "10_5.completed.json",
        "200.pdf",
        "3.png",
        "4.pdf",
        "moved/4_6.completed.json",
    ]
    write_files(root, {f"/in/{name}": "x" for name in names} | {"/outside/9.pdf": "x"})
    adopt(workspace, "200 /in/200.pdf")
    run("submit", folder="/in", **options)
    assert http.submitted() == sent


def test_rejects_blank_service_name_and_unknown_mode(run):
    with pytest.raises(ValueError, match="service name"):
        RequestSettings(" ")
    with pytest.raises(ValueError, match="mode"):
        run("post")


def test_crash_before_ledger_write_does_not_lose_jobs(run, root, http, monkeypatch):
    write_files(root, {"/1.pdf": "x"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "append", crash)
        run("submit")
    assert to_sorted_tuples(run().plan) == [("/1.pdf", "skip_completed")]
    assert http.submitted() == ["1.pdf"]


def make_crashing_service(http, n_documents, attempts):
    """Return a single-connection service whose worker process exits after ``n_documents`` submissions.

    Only the first ``attempts`` task attempts crash.
    """

    def transport(request):
        if (
            len(http.submitted()) == n_documents
            and TaskContext.get().attemptNumber() < attempts
        ):
            os._exit(1)
        return http(request)

    return HttpService(http.endpoint(connections=1, transport=transport))


def test_crash_between_batches_does_not_duplicate_submissions(
    run, corpus, root, workspace, http, tmp_path
):
    names = [f"{number}.pdf" for number in range(1, 9)]
    write_files(root, dict.fromkeys(names, "x"))
    options = IntakeOptions(
        RequestSettings("records", model="before the crash"), batch_size=2
    )
    with pytest.raises(Exception, match="crashed"):
        run_intake(
            corpus,
            make_crashing_service(http, 4, attempts=9),
            workspace,
            options,
            "submit",
        )
    checkpoints = [
        pq.read_table(part).to_pylist()
        for part in tmp_path.glob("work space/*/progress/*/*/*.parquet")
    ]
    assert (
        len(http.submitted()) == 4
        and list(map(len, checkpoints)) == [2, 2]
        and FAKE_API_KEY not in str(checkpoints)
    )
    assert (
        len(to_sorted_tuples(run("submit", batch_size=2).pending)) == len(names)
        and http.submitted() == names
    )
    receipts = workspace.table("submit_receipts").read()
    assert (
        receipts.count() == 8
        and receipts.filter("model = 'before the crash'").count() == 4
    )


def test_retried_task_resumes_from_checkpointed_receipts(corpus, root, workspace, http):
    names = [f"{number}.pdf" for number in range(1, 9)]
    write_files(root, dict.fromkeys(names, "x"))
    options = IntakeOptions(SETTINGS, batch_size=3)
    report = run_intake(
        corpus, make_crashing_service(http, 6, attempts=1), workspace, options, "submit"
    )
    assert http.submitted() == names and to_sorted_tuples(report.receipts, "path") == [
        (f"/{name}",) for name in names
    ]


def test_job_is_removed_from_ledger_only_after_result_is_stored(
    run, root, workspace, monkeypatch
):
    adopt(workspace, "1 /a.pdf", "2 /../b.pdf")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "replace", crash)
        run("collect")
    assert len(to_sorted_tuples(workspace.ledger.entries())) == 2
    assert to_sorted_tuples(run("collect").pending) == [("2", "/../b.pdf")]
    assert list(read_files(root)) == ["/a_1.completed.json"]


def test_submit_batch_is_idempotent(spark, corpus, root, workspace, http):
    write_files(root, {"/1.pdf": "x"})
    for _ in range(2):
        submit_batch(
            corpus.tree.list(),
            corpus,
            HttpService(http.endpoint()),
            workspace,
            SETTINGS,
            batch="monday",
        )
    assert http.submitted() == ["1.pdf"] and to_sorted_tuples(
        workspace.ledger.lines()
    ) == [("1 /1.pdf",)]


def test_replaying_interrupted_batch_submits_only_remaining_documents(
    corpus, root, workspace, http
):
    write_files(root, dict.fromkeys(["/1.pdf", "/2.pdf", "/3.pdf"], "x"))
    work_df = corpus.tree.list()
    common_args = (workspace, SETTINGS, "monday", 1)
    with pytest.raises(Exception, match="crashed"):
        submit_batch(
            work_df, corpus, make_crashing_service(http, 2, attempts=9), *common_args
        )
    submit_batch(work_df, corpus, HttpService(http.endpoint()), *common_args)
    assert (
        http.submitted() == ["1.pdf", "2.pdf", "3.pdf"]
        and len(to_sorted_tuples(workspace.ledger.lines())) == 3
    )


def test_recovery_repolls_lost_and_damaged_jobs(spark, run, corpus, root, workspace):
    # The truncated sidecar file is synthetic.
    write_files(
        root,
        {
            "/a.pdf": "x",
            "/a_1.completed.json": '{"id": 1, "sta',
            "/b.pdf": "x",
            "/b_2.completed.json": "{}",
        },
    )
    adopt(workspace, "2 /b.pdf", "200 /d.pdf")
    receipts = table(
        spark, "submit_receipts", [receipt(1, "/a.pdf", 1), receipt(2, "/c.pdf", 3)]
    )
    jobs = recovery.resume_after_stop(workspace, receipts, corpus.results())
    assert dict(to_sorted_tuples(jobs, "job_id", "status")) == {
        "1": "damaged",
        "2": "stored",
        "200": "waiting",
        "3": "lost",
    }
    recovery.resume_after_stop(workspace, receipts, corpus.results())
    assert to_sorted_tuples(workspace.ledger.lines()) == [
        ("1 /a.pdf",),
        ("200 /d.pdf",),
        ("3 /c.pdf",),
    ]
    assert ("/a.pdf", "skip_pending") in to_sorted_tuples(run("submit").plan)
    assert ("/a.pdf", "skip_completed") in to_sorted_tuples(run().plan)
    assert json.loads(read_files(root)["/a_1.completed.json"])["id"] == 1


def test_reconcile_ledger_is_idempotent(spark, workspace):
    adopt(workspace, "1 /a.pdf", "2 /b.pdf", "3 /c.pdf")
    receipts = table(
        spark,
        "submit_receipts",
        [receipt(1, "/d.pdf", 4), receipt(2, "/e.pdf", 5, submit_status=202)],
    )
    response_rows = [
        response(1, 1),
        response(2, 2, "error"),
        response(3, 3, http_status=404),
    ]
    responses = table(spark, "poll_responses", response_rows)
    for _ in range(2):
        recovery.reconcile_ledger(workspace.ledger, receipts, responses)
        assert to_sorted_tuples(workspace.ledger.lines()) == [
            ("3 /c.pdf",),
            ("4 /d.pdf",),
        ]


def test_plan_work_with_reprocess_includes_completed_documents(corpus, root, workspace):
    write_files(
        root,
        dict.fromkeys(
            ["/a.pdf", "/a_1.completed.json", "/b.pdf", "/b_2.error.json", "/c.pdf"], ""
        ),
    )
    work_df = planning.plan_work(
        *corpus.listing()[:2], workspace.ledger.entries(), reprocess=True
    )
    assert to_sorted_tuples(work_df, "path", "reason") == [
        ("/a.pdf", "reprocess"),
        ("/b.pdf", "retry"),
        ("/c.pdf", "new"),
    ]
