"""Tests for the jobs that persist tables: current results, extractor responses, validation and the packed corpus."""

from __future__ import annotations

import uuid

from scanfold.plans import packing, validate
from scanfold.plans.current import CurrentResultsTable
from scanfold.plans.extract import apply_extractor
from scanfold.queries import intake
from scanfold.sources.tables import read_tables
from tests.builders import at, envelope, field, write_files, response, table
from tests.comparing import read_document_rows, to_sorted_tuples


def test_merge_replaces_document_rows_with_newer_job_and_is_idempotent(
    spark, workspace
):
    old_body = envelope(records=[field(label="old"), field(label="older")])
    current = CurrentResultsTable(workspace.table("current"))
    current.start_from(
        table(
            spark,
            "result_files",
            [(f"/{stem}_20.completed.json", at(0), old_body) for stem in "ab"],
        )
    )
    entries = spark.createDataFrame(
        [("100", "/a.pdf"), ("9", "/b.pdf"), ("5", "/c.pdf")],
        "job_id string, path string",
    )
    responses = table(
        spark,
        "poll_responses",
        [response(seq, job_id) for seq, job_id in enumerate([100, 9, 5])],
    )
    assert to_sorted_tuples(current.merge(entries, responses), "stem", "change") == [
        ("a", "updated"),
        ("c", "inserted"),
    ]
    assert to_sorted_tuples(current.merge(entries, responses)) == []
    expected = [
        ("a", "100", "surgeon"),
        ("b", "20", "old"),
        ("b", "20", "older"),
        ("c", "5", "surgeon"),
    ]
    assert (
        to_sorted_tuples(current.extractions(), "stem", "job_id", "label") == expected
    )
    current.compact()
    assert (
        to_sorted_tuples(current.extractions(), "stem", "job_id", "label") == expected
    )


def test_extractor_responses_are_cached(corpus, root, workspace, tmp_path):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def extractor(request):
        (call_log_dir / uuid.uuid4().hex).write_text(request.path[1])
        return str(100 // len(request.content))

    def run(**options):
        df = apply_extractor(corpus, extractor, workspace.table("responses"), **options)
        return to_sorted_tuples(df, "path", "status", "response"), "".join(
            sorted(call.read_text() for call in call_log_dir.iterdir())
        )

    error_row = ("/b.png", "error", None)
    write_files(root, {"/a.pdf": "x", "/b.png": "", "/c.txt": "x"})
    assert run() == run() == ([("/a.pdf", "ok", "100"), error_row], "ab")
    write_files(root, {"/a.pdf": "xx"})
    assert run() == ([("/a.pdf", "ok", "50"), error_row], "aab")
    assert run(retry_errors=True) == ([("/a.pdf", "ok", "50"), error_row], "aabb")
    assert run(threshold=0.5, batch_size=1)[1] == "aaabbb"


def test_format_detector_returns_one_row_per_document(spark, data_dir):
    formats_by_signature = {"255044462d": "pdf", "89504e47": "png", "ffd8ff": "jpg"}
    expected = {
        row["path"]: next(
            (
                name
                for signature, name in formats_by_signature.items()
                if row["content"].hex().startswith(signature)
            ),
            None,
        )
        for row in read_document_rows(data_dir)
    }
    rows = to_sorted_tuples(intake.apply_extractor(spark, data_dir))
    assert [
        (path, detected_format) for path, _, detected_format, _, _ in rows
    ] == sorted(expected.items())
    assert all(
        (status == "ok") == bool(detected_format) != bool(error)
        for _, status, detected_format, error, _ in rows
    )
    assert len({key for *_, key in rows}) == len(rows)


def test_each_extraction_is_either_valid_or_quarantined(spark, odd_dir, workspace):
    extractions, results = read_tables(
        spark, odd_dir, "past_extractions", "past_results"
    )
    valid_df, quarantine_df = validate.validate_extractions(
        extractions, results, workspace
    )
    assert (valid_df.columns, quarantine_df.columns) == (
        extractions.columns,
        [*extractions.columns, "reasons"],
    )
    keys = [
        to_sorted_tuples(df, "result_id", "pos")
        for df in (valid_df, quarantine_df, extractions)
    ]
    assert all(keys) and sorted(keys[0] + keys[1]) == sorted(set(keys[2]))


def test_repeated_compaction_overwrites_corpus(spark, odd_dir, workspace):
    scan_files, result_files = read_tables(spark, odd_dir, "scan_files", "result_files")
    for _ in range(2):
        packing.compact_corpus(scan_files, result_files, workspace)
    assert to_sorted_tuples(
        workspace.table("corpus").read(), "path", "content"
    ) == to_sorted_tuples(scan_files, "path", "content")
