"""Test report queries on small synthetic datasets against hand-computed expected results."""

from __future__ import annotations

import hashlib
import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanfold.queries.catalog import all_queries
from scanfold.sources.tables import SCHEMAS
from tests.builders import at, envelope, receipt, response
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.settings import changed_settings

HOUR, DAY, NAN = 3600, 86400, math.nan


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that writes the input tables (empty if omitted), runs a query and asserts on its output."""

    def assert_query_result(query_name, expected, **tables):
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        assert_same_rows(
            to_sorted_tuples(all_queries()[query_name](spark, str(tmp_path))), expected
        )

    return assert_query_result


def scan(path, content=b"x", seconds=0, size=1):
    return {
        "path": path,
        "modified_at": at(seconds),
        "listed_size": size,
        "content": content,
    }


def result(path, body="{}", seconds=0):
    return {"path": path, "modified_at": at(seconds), "body": body}


def ledger(*lines):
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def make_past_result(result_id, model="forms", day=0, path="/a.pdf"):
    return {
        "result_id": result_id,
        "document_path": path,
        "model": model,
        "completed_at": at(day * DAY),
    }


def read(pos, page=1, label="a", confidence=0.95, pid="p", value="v", result_id=1):
    fields = {
        "result_id": result_id,
        "pos": pos,
        "page": page,
        "label": label,
        "confidence": confidence,
        "pid": pid,
    }
    return fields | {"field_value": value}


def review(review_id, pos, is_correct, seconds=0):
    return {
        "review_id": review_id,
        "result_id": 1,
        "pos": pos,
        "reviewed_at": at(seconds),
        "is_correct": is_correct,
    }


def test_collect_finished_uses_first_terminal_response(expect):
    responses = [
        response(5, 1, "error"),
        response(3, 1, "COMPLETED", 7),
        response(3, 1, "COMPLETED", 7),
    ]
    responses += [
        response(1, 1, http_status=404),
        response(6, 2, "running"),
        response(7, 9),
    ]
    expected = [
        ("1", f"/{name}.pdf", 3, "completed", at(7), f"/{name}_1.completed.json")
        for name in "ab"
    ]
    lines = ledger("1 /a.pdf", "1  /a.pdf ", "1 /b.pdf", "2 /c.pdf", "9")
    expect("collect_finished", expected, ledger_lines=lines, poll_responses=responses)


def test_artifact_paths_strip_only_last_extension(expect):
    stem = "/x.y/a_b.c"
    expected = [
        (
            "7",
            f"{stem}.png",
            state,
            *(f"{stem}_7.{state}{suffix}" for suffix in (".json", ".csv", "")),
        )
        + (f"{stem}.pdf", f"{stem}_dv.pdf")
        for state in ("completed", "error")
    ]
    expect(
        "derive_artifact_paths",
        expected,
        ledger_lines=ledger(f"7 {stem}.png", f"7 {stem}.png\r", " /torn", ""),
    )


def test_confidence_filter_includes_threshold_and_excludes_nan(expect):
    rows = [
        read(pos, confidence=value)
        for pos, value in enumerate([0.9, 0.8999, None, NAN, 1.5])
    ]
    expected = [(1, 0, 1, "a", 0.9, "p", "v"), (1, 4, 1, "a", 1.5, "p", "v")]
    expect("filter_confidence", expected, past_extractions=rows * 2)


def test_order_extractions_sorts_nulls_last_and_breaks_ties_by_position(expect):
    ordered = [
        (9, 1, " z", 0.1),
        (8, 1, "Z", 0.1),
        (7, 1, "a", 0.9),
        (5, 1, "a", 0.5),
        (6, 1, "a", 0.5),
    ]
    ordered += [
        (3, 1, "a", None),
        (4, 1, "a", None),
        (2, 1, None, 1.0),
        (1, 10, "a", 1.0),
        (0, None, "a", 1.0),
    ]
    rows = [
        read(*row) if row[0] != 4 else read(4, confidence=NAN) for row in ordered
    ] * 2 + [read(0, result_id=2)]
    expected = [
        (1, pos, rank, *rest) for rank, (pos, *rest) in enumerate(ordered, start=1)
    ]
    expect(
        "order_extractions", [*expected, (2, 0, 1, 1, "a", 0.95)], past_extractions=rows
    )


def test_duplicate_submissions_count_only_completed_jobs_with_same_settings(expect):
    receipts = [
        receipt(1, "/a.pdf", 1, 9),
        receipt(2, "/a.pdf", 2, 5),
        receipt(3, "/a.pdf", 3),
    ] * 2
    receipts += [
        receipt(4, "/a.pdf", 4, model="other"),
        receipt(5, "/a.pdf", 5, threshold=0.5),
    ]
    responses = [
        response(job, job, body=envelope(pages=job + 2)) for job in (1, 2, 4, 5)
    ] + [response(3, 3, "error")]
    expected = [("/a.pdf", "forms", 0.9, 2, "2", 3)]
    expect(
        "duplicate_submissions",
        expected,
        submit_receipts=receipts,
        poll_responses=responses * 2,
    )


def test_untracked_jobs_have_no_ledger_entry_or_accepted_receipt(expect):
    receipts = [receipt(1, "/a.pdf", 1), receipt(2, "/c.pdf", 3, submit_status=202)]
    responses = [response(job, job) for job in (1, 2, 3)] + [
        response(4, 4, "error"),
        response(5, 5, "running"),
    ]
    expected = [("3", "/c.pdf", "completed", 3, at(0)), ("4", None, "error", 4, at(0))]
    tables = {
        "ledger_lines": ledger("2 /b.pdf"),
        "submit_receipts": receipts,
        "poll_responses": responses * 2,
    }
    expect("untracked_jobs", expected, **tables)


def test_label_variants_map_to_most_frequent_spelling_and_break_ties_lexicographically(
    expect,
):
    labels = ["name", "name", " NAME", "Date", "date", "other", None, " ", ""]
    rows = [read(pos, label=label) for pos, label in enumerate(labels)] + [
        read(2, label=" NAME")
    ] * 5
    expect(
        "label_variants",
        [(" NAME", 1, "name", 2), ("date", 1, "Date", 1)],
        past_extractions=rows,
    )


def test_folder_progress_counts_documents_recursively(expect):
    scans = [
        scan(f"/a/{name}.pdf", size=2**i)
        for i, name in enumerate(["done", "sent", "b/failed", "b/new"])
    ]
    scans += [scan("/top.pdf"), scan("/c/notes.txt"), scan("/d/done.png")]
    names = [
        "a/done_1.completed",
        "a/done_2.error",
        "a/sent_3.error",
        "a/b/failed_4.error",
        "d/done_5.completed",
    ]
    expected = [
        ("/a", 4, 1, 1, 1, 1, 12),
        ("/a/b", 2, 0, 0, 1, 1, 12),
        ("/d", 1, 1, 0, 0, 0, 0),
    ]
    sidecars = [result(f"/{name}.json") for name in names]
    lines = ledger("6 /a/sent.pdf", "7 /a/done.pdf")
    expect(
        "folder_progress",
        expected,
        scan_files=scans,
        result_files=sidecars,
        ledger_lines=lines,
    )


def test_key_profile_groups_by_key_and_json_type(expect):
    body = envelope(records=[{"a": 7, "b.c": {"d": 1}}, {"a": 7}, {"a": "7"}, 5])
    files = [
        result("/2.json", body),
        result(
            "/1.json", envelope(records=[{"a": 1.5, "e": None, "f": [], "g": True}])
        ),
    ]
    expected = [
        ("a", "number", 3, 2, "/1.json"),
        ("a", "string", 1, 1, "/2.json"),
        ("b.c", "object", 1, 1, "/2.json"),
    ]
    expected += [
        (key, kind, 1, 1, "/1.json")
        for key, kind in [("e", "null"), ("f", "array"), ("g", "boolean")]
    ]
    expect(
        "extraction_key_profile",
        expected,
        result_files=[*files, result("/0.json", body[:-1])],
    )


def test_orphan_artifacts_have_no_document_in_same_folder(expect):
    paths = [
        "/a_1.completed.json",
        "/sub/a_2.error.json",
        "/b_3.completed.json",
        "/c_x.completed.json",
    ]
    expected = [
        ("sidecar", paths[1], "2"),
        ("sidecar", paths[2], "3"),
        ("ledger", "/b.txt", "5"),
    ]
    tables = {
        "scan_files": [scan("/a.png"), scan("/b.txt")],
        "result_files": list(map(result, paths)),
    }
    expect(
        "orphan_artifacts",
        expected,
        ledger_lines=ledger("4 /a.png", "5 /b.txt", "5 /b.txt"),
        **tables,
    )


def test_identical_documents_share_earliest_path_and_latest_result(expect):
    scans = [
        scan("/a.pdf", seconds=9),
        scan("/c.png"),
        scan("/b.jpg"),
        scan("/d.txt"),
        scan("/e.pdf", b"y"),
    ]
    scans += [scan("/f.pdf", b""), scan("/g.pdf", b"")]
    paths = ["/a_10.completed.json", "/c_9.completed.json", "/b_11.error.json"]
    expected = [
        (path, hashlib.md5(b"x").hexdigest(), 3, "/b.jpg", paths[0])
        for path in ("/a.pdf", "/b.jpg", "/c.png")
    ]
    expect(
        "identical_documents",
        expected,
        scan_files=scans,
        result_files=list(map(result, paths)),
    )


def test_result_is_stale_if_document_modified_after_submission(expect):
    scans = [scan(f"/{name}.pdf", seconds=50) for name in "abcd"]
    files = [
        result("/a_10.completed.json", seconds=99),
        result("/a_9.completed.json", seconds=99),
    ]
    files += [
        result("/b_2.completed.json", seconds=49),
        result("/c_3.completed.json"),
        result("/d_4.error.json"),
    ]
    receipts = [
        receipt(1, "/a.pdf", 10, 60),
        receipt(2, "/a.pdf", 10, 40),
        receipt(3, "/c.pdf", 3, 50),
    ]
    receipts += [receipt(4, "/b.pdf", 2, 70, submit_status=500)]
    expected = [
        ("/a.pdf", "/a_10.completed.json", at(40), at(50)),
        ("/b.pdf", "/b_2.completed.json", at(49), at(50)),
    ]
    expect(
        "stale_results",
        expected,
        scan_files=scans,
        result_files=files,
        submit_receipts=receipts,
    )


def test_repeated_failures_count_only_errors_since_last_completion(expect):
    names = [
        "a_1.error",
        "a_2.completed",
        "a_9.error",
        "b_1.error",
        "c_1.error",
        "c_2.error",
        "c_10.completed",
    ]
    files = [result(f"/in/{name}.json") for name in names]
    files += [
        result("/in/a_10.error.json", '{"message": "blurred"}'),
        result("/in/b_2.error.json", '{"message": "cu'),
    ]
    expected = [
        ("/in", "a", 2, "/in/a_10.error.json", "blurred", True),
        ("/in", "b", 2, "/in/b_2.error.json", None, False),
    ]
    expect("repeated_failures", expected, result_files=files)


def test_submission_funnel_counts_attempt_at_first_failed_step(expect):
    cases = [
        {"upload_location": None, "upload_status": 500},
        {"upload_status": 300},
        {"upload_status": None},
    ]
    cases += [{"reply": "{", "submit_status": 500}, {"submit_status": None}, {}]
    receipts = [
        receipt(i, f"/{i % 2}.pdf", 1, **overrides) for i, overrides in enumerate(cases)
    ] * 2
    receipts += [receipt(9, "/a.pdf", 1, -1, service=None)]
    expected = [
        (date(2025, 3, 1), "records", 6, 2, 1, 2, 1, 1, 1),
        (date(2025, 2, 28), "unknown", 1, 1, 0, 0, 0, 0, 1),
    ]
    expect("submission_funnel", expected, submit_receipts=receipts)


def test_backlog_fills_date_gaps_and_never_closes_job_before_submission(expect):
    receipts = [
        receipt(1, "/a.pdf", 1),
        receipt(2, "/a.pdf", 1, DAY),
        receipt(3, "/b.pdf", 2, 2 * DAY),
    ]
    receipts += [receipt(4, "/c.pdf", 3)]
    responses = [
        response(1, 1, seconds=3 * DAY),
        response(2, 1),
        response(3, 2),
        response(4, 9, seconds=9 * DAY),
    ]
    daily_counts = [(1, 2, 0, 2), (2, 0, 0, 2), (3, 1, 1, 2), (4, 0, 1, 1)]
    expected = [(date(2025, 3, day), *counts) for day, *counts in daily_counts]
    expect(
        "backlog_by_day",
        expected,
        submit_receipts=receipts * 2,
        poll_responses=responses * 2,
    )


def test_outage_spans_consecutive_hours_with_failure_rate_above_half(expect):
    calls = [
        (0, 1, None),
        (0, 2, 500),
        (0, 3, 200),
        (1, 1, 503),
        (2, 1, 500),
        (2, 1, 404),
        (3, 4, 500),
        (5, 5, 500),
    ]
    responses = [
        response(i, job, "x", hour * HOUR + 1, http_status=code)
        for i, (hour, job, code) in enumerate(calls)
    ]
    outages = [(0, 2, 4, 3, 2), (3, 4, 1, 1, 1), (5, 6, 1, 1, 1)]
    expected = [
        (at(start * HOUR), at(end * HOUR), *counts) for start, end, *counts in outages
    ]
    expect("service_outages", expected, poll_responses=[*responses, responses[4]])


def test_job_state_conflicts_ignore_matching_responses_and_failed_polls(expect):
    responses = [
        response(2, 1, seconds=5),
        response(3, 1, seconds=6),
        response(4, 1, "error", 5),
    ]
    responses += [
        response(5, 1, "x", 9, http_status=429),
        response(6, 1, "error", 7, http_status=500),
    ]
    responses += [
        response(0, 1, "running", 8),
        response(1, 1, seconds=8, http_status=404),
        response(9, 2),
    ]
    expect(
        "job_state_conflicts",
        [("1", 2, "completed", 3, "404error")],
        poll_responses=responses * 2,
    )


def test_turnaround_fit_uses_completed_jobs_with_positive_wait_and_page_count(expect):
    jobs = [
        ("forms", 1, 3),
        ("forms", 2, 12),
        ("forms", 4, 48),
        ("forms", 0, 9),
        ("forms", 3, 0),
        (None, 1, 1),
    ]
    jobs += [("flat", 2, 5), ("flat", 2, 7)]
    receipts = [
        receipt(job, "/a.pdf", job, model=model)
        for job, (model, _, _) in enumerate(jobs)
    ]
    responses = [
        response(job, job, seconds=wait, body=envelope(pages=n))
        for job, (_, n, wait) in enumerate(jobs)
    ]
    expected = [("forms", 3, math.log(3), 2.0, 0.0), ("flat", 2, None, None, None)]
    expect(
        "fit_turnaround",
        expected,
        submit_receipts=receipts * 2,
        poll_responses=responses * 2,
    )


def test_best_extraction_has_highest_confidence_and_breaks_ties_by_position(expect):
    rows = [
        read(0, confidence=NAN),
        read(2, value=None),
        read(3),
        read(4, label="A", confidence=None),
    ]
    rows += [read(5, page=None), read(6, label=None)]
    expected = [(1, 1, "a", 2, 0.95, "p", None, 3), (1, 1, "A", 4, None, "p", "v", 1)]
    expect("best_extraction_per_page", expected, past_extractions=rows * 2)


def test_reprocess_diff_compares_best_extractions_of_latest_two_results(expect):
    old = [("same", None), ("gone", "x"), ("edited", "x"), ("blanked", "x")]
    new = [("same", None), ("fresh", None), ("edited", "X"), ("blanked", None)]
    rows = [
        read(pos, label=label, value=value, result_id=1)
        for pos, (label, value) in enumerate(old)
    ]
    rows += [
        read(pos, label=label, value=value, result_id=2)
        for pos, (label, value) in enumerate(new)
    ]
    rows += [
        read(9, label="same", confidence=NAN, result_id=2),
        read(0, result_id=3),
        read(0, result_id=4),
    ]
    changes = [
        ("gone", "removed", "x", None),
        ("fresh", "added", None, None),
        ("edited", "changed", "x", "X"),
    ]
    expected = [
        ("/a.pdf", 1, label, 1, 2, *rest)
        for label, *rest in [*changes, ("blanked", "changed", "x", None)]
    ]
    results = [
        make_past_result(1, day=1),
        make_past_result(2, day=1),
        make_past_result(3),
        make_past_result(4, path="/once.pdf"),
    ]
    expect("reprocess_diff", expected, past_results=results, past_extractions=rows * 2)


def test_mixed_page_uses_most_frequent_pid_and_breaks_ties_lexicographically(expect):
    pids = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, None),
        (2, "007"),
        (2, ""),
        (3, "a"),
        (3, None),
        (None, "a"),
        (None, "b"),
    ]
    rows = [read(pos, page, pid=pid) for pos, (page, pid) in enumerate(pids)]
    expect(
        "mixed_encounter_pages",
        [(1, 1, 2, "b", 1), (1, 2, 2, "", 1)],
        past_extractions=rows + rows[2:3] * 3,
    )


def test_missing_pid_is_forward_filled_from_nearest_page_with_pid(expect):
    pids = [
        (1, None),
        (2, "b"),
        (2, ""),
        (2, None),
        (5, None),
        (90, None),
        (91, "c"),
        (None, None),
    ]
    rows = [read(pos, page, pid=pid) for pos, (page, pid) in enumerate(pids)] + [
        read(0, 3, pid=None, result_id=2)
    ]
    expected = [
        (1, 0, 1, None, None),
        (1, 3, 2, 2, ""),
        (1, 4, 5, 2, ""),
        (1, 5, 90, 2, ""),
        (1, 7, None, None, None),
    ]
    expect(
        "fill_missing_pids",
        [*expected, (2, 0, 3, None, None)],
        past_extractions=rows + rows[1:2],
    )


def test_encounter_page_runs_split_at_page_gaps(expect):
    pids = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (4, "a"),
        (3, ""),
        (4, ""),
        (5, None),
        (None, "a"),
    ]
    rows = [read(pos, page, pid=pid) for pos, (page, pid) in enumerate(pids)]
    expected = [(1, "a", 1, 1, 2, 2), (1, "a", 2, 4, 4, 2), (1, "", 1, 3, 4, 1)]
    expect("encounter_page_runs", expected, past_extractions=rows * 2)


def test_field_conflicts_ignore_case_whitespace_and_low_confidence_extractions(expect):
    values = [
        (" Émile", 0.9),
        ("ÉMILE\n", 1.0),
        ("b", 1.0),
        ("B", 1.0),
        ("c", 0.89),
        ("d", NAN),
        (" ", 1.0),
    ]
    rows = [
        read(pos, 1, "patient_name", confidence, "", value)
        for pos, (value, confidence) in enumerate(values)
    ]
    rows += [
        read(10 + i, label=label, value=str(i))
        for i, label in enumerate(["birth_date", "other", "other"])
    ]
    expect(
        "encounter_field_conflicts",
        [(1, "", "patient_name", 2, 4, "b", 2)],
        past_extractions=rows + rows[:1],
    )


def test_threshold_sweep_retains_fewer_extractions_as_threshold_increases(expect):
    rows = [
        read(0, 1, confidence=0.5),
        read(1, 2, confidence=0.9, pid=""),
        read(2, None, confidence=0.95, pid=None),
    ]
    counts = {
        0.5: (3, 2, 2),
        0.7: (2, 1, 1),
        0.8: (2, 1, 1),
        0.9: (2, 1, 1),
        0.95: (1, 0, 0),
        0.99: (0, 0, 0),
    }
    expected = [
        ("unknown", threshold, n, n / 4, *rest)
        for threshold, (n, *rest) in counts.items()
    ]
    expect(
        "threshold_sweep",
        expected,
        past_extractions=[*rows, *rows, read(3, confidence=NAN)],
        past_results=[],
    )


def test_scorecard_uses_latest_review_per_extraction(expect):
    rows = [
        read(0, confidence=0.9),
        read(1, confidence=0.5),
        read(2, confidence=7.0),
        read(3, confidence=NAN),
    ]
    rows += [read(4, label=None), read(0, confidence=None, result_id=2)]
    reviews = [
        review(9, 0, False),
        review(1, 0, True, 5),
        review(2, 0, None, 9),
        review(3, 1, True),
    ]
    reviews += [review(4, 1, False), review(5, 2, None), review(6, 77, True)]
    expected = [
        ("forms", "a", 4, 2, 0.7, 2, 0.5),
        ("unknown", "a", 1, 0, None, 0, None),
    ]
    expect(
        "model_scorecard",
        expected,
        past_extractions=rows * 2,
        past_results=[make_past_result(1)],
        field_reviews=reviews,
    )


def test_confidence_drift_compares_against_previous_non_empty_month(expect):
    scores = {1: [0.1, 0.5, 0.9, 0.9], 2: [1.5, NAN], 3: [0.9, 1.0], 4: [0.5]}
    rows = [
        read(pos, confidence=score, result_id=i)
        for i in scores
        for pos, score in enumerate(scores[i])
    ]
    results = [
        make_past_result(1),
        make_past_result(2, day=31),
        make_past_result(3, day=61),
        make_past_result(4, None),
    ]
    expected = [
        ("forms", date(2025, 3, 1), 4, 0.5, None),
        ("forms", date(2025, 5, 1), 2, 1.0, 0.5),
    ]
    expect(
        "confidence_drift",
        expected,
        past_extractions=rows + rows[:1],
        past_results=results,
    )


@pytest.mark.parametrize("cut_off_early_up_to", ["1000", "10"])
def test_review_queue_returns_100_lowest_confidence_unreviewed_extractions(
    spark, expect, cut_off_early_up_to
):
    rows = [read(pos, confidence=0.5) for pos in range(103)] + [
        read(0, confidence=0.1, result_id=2)
    ]
    rows += [
        read(200 + pos, label="b", confidence=value)
        for pos, value in enumerate([0.9, None, NAN])
    ]
    expected = [
        ("a", 1, 2, 0, 1, 0.1, None),
        *(("a", pos + 1, 1, pos, 1, 0.5, "/a.pdf") for pos in range(1, 100)),
    ]
    reviews = [review(1, 0, True), review(2, 1, None)]
    with changed_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": cut_off_early_up_to}
    ):
        expect(
            "review_queue",
            expected,
            past_extractions=rows * 2,
            field_reviews=reviews,
            past_results=[make_past_result(1)],
        )


def test_learn_label_thresholds_selects_lowest_qualifying_threshold(expect):
    samples = [
        ("a", 0.99, False),
        *[("a", 0.8, True)] * 19,
        ("a", 0.5, True),
        ("a", 0.5, False),
        ("a", 2.0, False),
    ]
    samples += [("b", 0.9, True)] * 9
    rows = [
        read(pos, label=label, confidence=confidence)
        for pos, (label, confidence, _) in enumerate(samples)
    ]
    reviews = [
        review(pos, pos, is_correct) for pos, (*_, is_correct) in enumerate(samples)
    ]
    expected = [("a", 22, 0.8, 20, 0.95), ("b", 9, None, 0, None)]
    expect(
        "learn_label_thresholds",
        expected,
        past_extractions=rows * 2,
        field_reviews=reviews,
    )


def test_attention_report_covers_existing_and_newly_collected_results(expect):
    records = [
        {"OriginDocumentPage": page, "pid": pid}
        for page, pid in [(2, ""), (6, None), (7, None), (-1, None)]
    ]
    files = [
        result("/a_1.completed.json", "{"),
        result("/cut.json", "{"),
        result("/x.json", '{"state": "ERROR"}'),
    ]
    files += [
        result("/y.json"),
        result("/garbled.json", envelope(records=[], pages=2**31 - 1)),
    ]
    responses = [
        response(1, 1, body=envelope(records=records, pages=7)),
        response(2, 2, "running"),
    ]
    expected = [
        ("pending_job", "/b.pdf", "2", None),
        ("missing_pages", "/garbled.json", "1..2147483646", 2**31 - 2),
    ]
    unusable = {"/cut.json": "malformed", "/x.json": "error", "/y.json": "no_result"}
    expected += [
        ("unusable_result", path, reason, None) for path, reason in unusable.items()
    ]
    expected += [
        ("missing_pages", "/a_1.completed.json", *run)
        for run in [("1..1", 1), ("3..5", 3)]
    ]
    expected += [
        ("pages_without_pid", "/a_1.completed.json", *run)
        for run in [("-1..-1", 1), ("6..7", 2)]
    ]
    lines = ledger("1 /a.pdf", "1 /a.png", "2 /b.pdf")
    expect(
        "attention_report",
        expected,
        ledger_lines=lines,
        poll_responses=responses,
        result_files=files,
    )


def test_verify_results_lists_all_failed_checks_in_order(expect):
    low_confidence_body = envelope(
        records=[{"confidence": 0.89}], pages=None, name="up/b.pdf"
    )
    files = [
        result(
            "/a_1.completed.json",
            envelope(records=[{"confidence": 0.9}], name="up/a.png"),
        )
    ]
    files += [
        result(f"/{name}.completed.json", low_confidence_body)
        for name in ("moved/a_1", "a_01", "b_2")
    ]
    receipts = [
        receipt(2, "/z.pdf", 1),
        receipt(1, "/a.png", 1),
        receipt(3, "/b.pdf", 2, threshold=NAN),
    ]
    expected = [
        ("/a_1.completed.json", "/a.png", 1, ""),
        (
            "/moved/a_1.completed.json",
            "/a.png",
            1,
            "misplaced,wrong_name,wrong_pages,below_threshold",
        ),
        ("/a_01.completed.json", None, None, "no_receipt"),
        ("/b_2.completed.json", "/b.pdf", None, ""),
    ]
    files += [
        result("/c_3.completed.json", "{"),
        result("/a_1.error.json", low_confidence_body),
    ]
    scans = [scan("/a.png"), scan("/b.pdf")]
    expect(
        "verify_results",
        expected,
        result_files=files,
        submit_receipts=receipts * 2,
        scan_files=scans,
    )


def test_page_transcripts(expect):
    def make_row(pos, value, *box, page=1):
        return read(pos, page, value=value) | {"box": list(box) or None}

    line_1 = [
        make_row(1, " c ", 30, 0, 40, 10),
        make_row(2, "a", 10, 9, 5, 20),
        make_row(3, "b", 10, 19, 20, 30),
    ]
    line_2 = [
        make_row(4, "tall", 5, 30, 9, 90),
        make_row(5, "x", 0, 40, 4, 45),
        make_row(6, "x", 7, 50, 9, 55),
    ]
    invalid_boxes = [
        make_row(9, "flat", 0, 5, 1, 5),
        make_row(8, "two\nlines"),
        make_row(0, "gap", 0, 1, None, 2),
    ]
    others = [
        make_row(10, " \t", 0, 0, 9, 99),
        make_row(11, None),
        make_row(12, "y", page=None),
        make_row(13, "z", 1, 2, page=2),
    ]
    expected = [
        (1, 1, 9, 3, 5, "a b c\nx tall x\ngap\ntwo\nlines\nflat"),
        (1, 2, 1, 1, 1, "z"),
    ]
    expect(
        "page_transcripts",
        expected,
        past_extractions=[*line_1, *line_1, *line_2, *invalid_boxes, *others],
    )
