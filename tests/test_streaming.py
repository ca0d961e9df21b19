"""Tests that streaming output is unaffected by micro-batch boundaries, stops, restarts and replays.

All rows are synthetic, including the malformed result files.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scanfold.operators import logs
from scanfold.sources.key_index import KeyIndex
from scanfold.sources.tables import read_tables, stream_table
from scanfold.sources.versioned import VersionedTable
from scanfold.streaming import documents, jobs, results, sinks, traffic
from tests.builders import at, envelope, field, write_files, receipt, response, table
from tests.comparing import to_sorted_tuples


@pytest.fixture
def arrive(spark, workspace, tmp_path):
    """Return a function that appends rows to the named source tables and runs a streaming job until it terminates."""

    def run(job, **rows_by_table):
        for name, rows in rows_by_table.items():
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / name)
            )
        query = job(
            *(
                stream_table(spark, str(tmp_path / name), name)
                for name in rows_by_table
            ),
            workspace,
        )
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def arrive_and_crash(arrive, monkeypatch):
    """Like ``arrive``, but fail the job right after its first write so that the micro-batch is replayed on restart."""
    original_append = VersionedTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise InterruptedError

    def run(job, **rows_by_table):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "append", append_and_crash)
            arrive(job, **rows_by_table)

    return run


def spy_on_table_reads(patch) -> list[str]:
    """Patch ``VersionedTable.read`` and return a list that records the table name of each subsequent full read."""
    table_names = []
    original_read = VersionedTable.read
    patch.setattr(
        VersionedTable,
        "read",
        lambda table: table_names.append(table.location.rpartition("/")[2])
        or original_read(table),
    )
    return table_names


def test_each_new_document_is_emitted_exactly_once(
    spark, arrive, arrive_and_crash, corpus, root, workspace
):
    def start_query(stream, workspace):
        return documents.watch_documents(stream, corpus, workspace)

    def make_file_rows(*paths):
        return [(path, at(0), 9, b"") for path in paths]

    write_files(root, {"/done_1.completed.json": "{}", "/.failed_2.error.json": "{}"})
    arrive_and_crash(
        start_query, scan_files=make_file_rows("/new.pdf", "/done.pdf", "/notes.txt")
    )
    workspace.ledger.append(
        spark.createDataFrame([("3", "/sent.png")], "job_id string, path string"),
        "sent",
    )
    arrive(
        start_query, scan_files=make_file_rows("/new.pdf", "/.failed.jpg", "/sent.png")
    )
    arrive(start_query, scan_files=[])
    emitted = to_sorted_tuples(documents.new_documents(workspace), "path", "reason")
    assert emitted == [("/.failed.jpg", "retry"), ("/new.pdf", "new")]


def test_documents_are_deduplicated_without_scanning_output_table(
    arrive, corpus, workspace, monkeypatch
):
    def ingest_documents(*doc_ids):
        file_rows = [(f"/{doc_id}.pdf", at(0), 0, b"") for doc_id in doc_ids]
        arrive(
            lambda stream, workspace: documents.watch_documents(
                stream, corpus, workspace
            ),
            scan_files=file_rows,
        )

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        tables_read = spy_on_table_reads(patch)
        ingest_documents(0, 1)
        with monkeypatch.context() as crash_patch, pytest.raises(
            StreamingQueryException
        ):
            crash_patch.setattr(KeyIndex, "add", crash)
            ingest_documents(1, 2)
        for doc_id in (3, 4, 5):
            ingest_documents(0, 2, doc_id, doc_id)
    assert (
        "new_documents" not in tables_read
        and KeyIndex(
            workspace.spark, workspace.folder("new_documents_index")
        ).obsolete()
    )
    assert to_sorted_tuples(documents.new_documents(workspace), "path") == [
        (f"/{doc_id}.pdf",) for doc_id in range(6)
    ]


def test_state_store_tracks_emitted_and_waiting_jobs_without_table_reads(
    arrive, workspace, monkeypatch
):
    assert to_sorted_tuples(jobs.read_waiting_jobs(workspace)) == []
    with monkeypatch.context() as patch:
        tables_read = spy_on_table_reads(patch)
        receipts = [receipt(1, "/a.pdf", 1), receipt(2, "/b.pdf", 2)]
        responses = [response(1, 1), response(2, 3)]
        arrive(jobs.track_jobs, submit_receipts=receipts, poll_responses=responses)
        assert to_sorted_tuples(jobs.read_waiting_jobs(workspace)) == [
            ("2", "answer", "/b.pdf", at(0), None, None),
            ("3", "receipt", None, None, "completed", at(0)),
        ]
        redundant_responses = [response(seq, 1, "error") for seq in range(3, 3000)]
        query = arrive(
            jobs.track_jobs,
            submit_receipts=[receipt(3, "/c.pdf", 3)],
            poll_responses=redundant_responses,
        )
    assert (
        not tables_read
        and sum(
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        )
        == 3
    )
    assert to_sorted_tuples(jobs.finished_jobs(workspace), "job_id", "state") == [
        ("1", "completed"),
        ("3", "completed"),
    ]
    assert to_sorted_tuples(jobs.read_waiting_jobs(workspace), "job_id") == [("2",)]


def test_job_is_emitted_exactly_once_regardless_of_arrival_order(
    arrive, arrive_and_crash, workspace
):
    arrive(
        jobs.track_jobs,
        submit_receipts=[receipt(1, "/a.pdf", 1)],
        poll_responses=[response(1, 2, "error")],
    )
    assert to_sorted_tuples(jobs.finished_jobs(workspace)) == []
    responses = [
        response(4, 1, "error"),
        response(3, 1, seconds=-(10**6)),
        response(2, 1, "running"),
    ]
    arrive_and_crash(
        jobs.track_jobs,
        submit_receipts=[receipt(2, "/b.pdf", 2)],
        poll_responses=responses,
    )
    arrive(
        jobs.track_jobs,
        submit_receipts=[receipt(3, "/c.pdf", 1)],
        poll_responses=[*responses, response(5, 2)],
    )
    arrive(
        jobs.track_jobs,
        submit_receipts=[receipt(2, "/b.pdf", 2)],
        poll_responses=[response(6, 9)],
    )
    assert to_sorted_tuples(jobs.finished_jobs(workspace)) == [
        ("1", "/a.pdf", "completed", 3, at(-(10**6))),
        ("2", "/b.pdf", "error", 1, at(0)),
    ]


def test_micro_batch_output_matches_batch_operators(
    spark, odd_dir, workspace, tmp_path
):
    streams = []
    for name, rows_per_file in [("submit_receipts", 60), ("poll_responses", 170)]:
        log_table = pq.read_table(f"{odd_dir}/{name}.parquet")
        (tmp_path / name).mkdir()
        for start in range(0, len(log_table), rows_per_file):
            part_path = tmp_path / name / f"{start}.parquet"
            pq.write_table(
                log_table.sort_by(log_table.column_names[0]).slice(
                    start, rows_per_file
                ),
                part_path,
            )
            os.utime(part_path, (start, start))
        streams.append(
            stream_table(spark, str(tmp_path / name), name, files_per_batch=1)
        )
    jobs.track_jobs(*streams, workspace).awaitTermination()
    receipts, responses = read_tables(
        spark, odd_dir, "submit_receipts", "poll_responses"
    )
    streamed_df = jobs.finished_jobs(workspace)
    batch_df = logs.accepted_jobs(receipts, "path").join(
        logs.get_final_responses(responses), "job_id"
    )
    assert to_sorted_tuples(streamed_df) == to_sorted_tuples(
        batch_df, *streamed_df.columns
    )
    assert len(workspace.table("finished_jobs").batches()) > 4


def test_late_arriving_response_within_deadline_retracts_alert(arrive, workspace):
    receipts = [
        receipt(1, "/a.pdf", 1),
        receipt(2, "/b.pdf", 2),
        receipt(3, "/c.pdf", 3, seconds=1000),
    ]
    arrive(
        jobs.watch_deadlines,
        submit_receipts=receipts,
        poll_responses=[response(1, 1, seconds=900)],
    )
    assert to_sorted_tuples(
        jobs.read_overdue_jobs(workspace, as_of=at(1100)), "job_id"
    ) == [("1",), ("2",)]
    late_responses = [response(2, 1, seconds=240), response(3, 2, seconds=240.001)]
    arrive(jobs.watch_deadlines, submit_receipts=[], poll_responses=late_responses)
    assert to_sorted_tuples(jobs.read_overdue_jobs(workspace), "job_id", "due_at") == [
        ("2", at(240)),
        ("3", at(1240)),
    ]


def test_crash_between_table_writes_does_not_duplicate_rows(
    arrive, arrive_and_crash, workspace
):
    body = envelope(records=[field(2), field(2), field(9, pid=None)], pages=4)
    arrive_and_crash(
        results.tabulate_results,
        result_files=[("/a.json", at(0), body), ("/cut.json", at(0), "{")],
    )
    arrive(
        results.tabulate_results, result_files=[("/b.json", at(0), envelope(pages=3))]
    )
    assert to_sorted_tuples(results.read_tabulated_files(workspace)) == [
        ("/a.json", "ok", 3, 1, 1, 2),
        ("/b.json", "empty", 0, 0, 0, 2),
        ("/cut.json", "malformed", 0, 0, 0, 0),
    ]
    assert to_sorted_tuples(
        workspace.table("landed_malformed").read(), "path", "body"
    ) == [("/cut.json", "{")]


def test_lower_ranked_result_does_not_overwrite_best_result(
    arrive, arrive_and_crash, workspace, monkeypatch
):
    def make_sidecar_rows(*suffixes):
        return [(f"/in/a_{suffix}.json", at(0), "{}") for suffix in suffixes]

    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    arrive(results.track_best_results, result_files=make_sidecar_rows("8.error"))
    arrive_and_crash(
        results.track_best_results, result_files=make_sidecar_rows("10.completed")
    )
    unreadable_row = ("/in/a_12.completed.json", at(0), "")
    arrive(
        results.track_best_results,
        result_files=[*make_sidecar_rows("9.completed", "11.error"), unreadable_row],
    )
    assert to_sorted_tuples(results.best_results(workspace)) == [
        ("/in", "a", "/in/a_10.completed.json", "10", "completed", 4)
    ]


def test_query_stays_active_with_trigger_interval(spark, workspace, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    query = results.track_best_results(
        stream_table(spark, str(source_dir), "result_files"),
        workspace,
        "100 milliseconds",
    )
    try:
        for job_id in ("1", "2"):
            sidecar_df = table(
                spark, "result_files", [(f"/a_{job_id}.completed.json", at(0), "{}")]
            )
            sidecar_df.coalesce(1).write.mode("append").parquet(str(source_dir))
            # The first call can return early if a directory listing started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert query.isActive and to_sorted_tuples(
                results.best_results(workspace), "job_id"
            ) == [(job_id,)]
    finally:
        query.stop()


@pytest.mark.parametrize(("max_lateness", "n_late"), [(None, 1), ("1 day", 0)])
def test_hourly_counts_ignore_duplicates(
    as_at_scale, arrive, workspace, max_lateness, n_late
):
    def start_query(responses, workspace):
        return traffic.count_responses(responses, workspace, max_lateness)

    week_seconds = 7 * 86_400
    first_batch = [
        response(1, 1, seconds=3599),
        response(2, 1, seconds=week_seconds, http_status=404),
    ]
    arrive(start_query, poll_responses=first_batch)
    arrive(
        start_query,
        poll_responses=[*first_batch, response(3, 1, http_status=None, body=None)],
    )
    assert to_sorted_tuples(traffic.poll_health(workspace)) == [
        (at(0), 1 + n_late, 0, 1, 0, n_late, n_late),
        (at(week_seconds), 1, 1, 0, 0, 0, 0),
    ]


def test_most_duplicates_are_dropped_before_shuffle(arrive, workspace):
    query = arrive(
        traffic.count_responses, poll_responses=[response(1, 1, body=None)] * 30_000
    )
    state_operators = query.lastProgress.stateOperators
    n_shuffled_duplicates = sum(
        operator.customMetrics.get("numDroppedDuplicateRows", 0)
        for operator in state_operators
    )
    assert 0 < n_shuffled_duplicates < 10 and to_sorted_tuples(
        traffic.poll_health(workspace), "n_responses"
    ) == [(1,)]


def test_late_attempt_merges_two_submission_runs(arrive, workspace):
    attempts = [
        receipt(1, "/a", 1),
        receipt(2, "/a", None, seconds=3600),
        receipt(3, "/a", 3, seconds=5400.001),
    ]
    arrive(traffic.count_submissions, submit_receipts=attempts)
    assert len(to_sorted_tuples(traffic.read_submission_runs(workspace))) == 3
    arrive(
        traffic.count_submissions,
        submit_receipts=[attempts[0], receipt(4, "/a", 4, seconds=1800)],
    )
    assert to_sorted_tuples(traffic.read_submission_runs(workspace)) == [
        ("records", at(0), at(3600), 3, 2),
        ("records", at(5400.001), at(5400.001), 1, 1),
    ]
