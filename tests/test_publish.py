"""Tests that publishing writes all of a job's outputs before removing it from the ledger."""

from __future__ import annotations

import json

import pytest
from scanfold.operators.results import expand_audit_page_ranges
from scanfold.plans import publish
from scanfold.plans.collect import POLL_ONCE, PollingConfig
from scanfold.service.recorded import RecordedService, SequentialReplayService
from tests.builders import (
    FAKE_API_KEY,
    envelope,
    field,
    read_files,
    write_files,
    pdf,
    response,
    table,
)
from tests.comparing import to_sorted_tuples

RESPONSES = [
    response(
        1,
        10,
        body=envelope(10, [field(1), field(4, pid="002"), field(4, pid=None)], pages=5),
    ),
    response(2, 9),
    response(3, 11, "error"),
]


@pytest.fixture
def run(spark, corpus, root, workspace):
    write_files(root, {"/a.pdf": pdf()})
    service = RecordedService(
        table(spark, "submit_receipts", []), table(spark, "poll_responses", RESPONSES)
    )

    def run_publish(*lines):
        workspace.ledger.adopt(
            spark.createDataFrame([(line,) for line in lines], "line string"),
            batch=str(lines),
        )
        return to_sorted_tuples(
            publish.collect_and_publish(corpus, service, workspace, POLL_ONCE).drop(
                "path", "result_path"
            )
        )

    return run_publish


def test_restart_completes_outputs_without_duplicates(
    run, root, workspace, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "write_annotated", crash)
        run("10 /a.pdf", "11 /b.pdf", "12 /c.pdf")
    assert (
        "/a_dv.pdf" not in read_files(root)
        and len(to_sorted_tuples(workspace.ledger.entries())) == 3
    )
    assert run() == [("10", 3, 2, 2, "embedded", None)]
    assert sorted(read_files(root)) == [
        "/a.pdf",
        "/a_10.completed.csv",
        "/a_10.completed.json",
        "/a_10.completed/001.csv",
        "/a_10.completed/002.csv",
        "/a_dv.pdf",
        "/b_11.error.json",
    ]
    assert FAKE_API_KEY not in str(read_files(root))
    audit = expand_audit_page_ranges(publish.published_audit(workspace))
    assert to_sorted_tuples(audit, "missing_pages", "pages_without_pid") == [
        ("2,3", "4")
    ]
    assert to_sorted_tuples(workspace.ledger.entries()) == [("12", "/c.pdf")]


def test_newer_job_supersedes_job_from_earlier_poll(spark, corpus, root, workspace):
    write_files(root, {"/a.pdf": pdf()})
    workspace.ledger.adopt(
        spark.createDataFrame([("9 /a.pdf",), ("10 /a.pdf",)], "line string")
    )
    responses = table(spark, "poll_responses", [response(0, 10, "running"), *RESPONSES])
    service = SequentialReplayService(
        table(spark, "submit_receipts", []), responses, workspace.ledger.entries(), 2
    )
    manifest = publish.collect_and_publish(
        corpus, service, workspace, PollingConfig(2, wait_seconds=0)
    )
    assert to_sorted_tuples(manifest, "job_id", "pdf_status") == [
        ("10", "embedded"),
        ("9", "superseded"),
    ]


def test_job_with_unwritable_output_stays_pending(run, root, workspace):
    write_files(root, {"/a_9.completed": "a file where the encounter folder belongs"})
    assert run("9 /a.pdf")[0][-1] is not None
    assert to_sorted_tuples(workspace.ledger.entries()) == [("9", "/a.pdf")]
