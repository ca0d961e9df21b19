"""Extraction progress survives task failures and crashes, and a restart reads only changed files."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from scanfold import cli
from scanfold.plans.extract import ExtractionRequest, apply_extractor
from scanfold.session import materialize
from scanfold.sources.corpus import FolderCorpus, PackedCorpus
from scanfold.sources.tree import FileTree
from tests.builders import at, write_files, table
from tests.comparing import physical_plan, to_sorted_tuples
from tests.locks import RestrictedTreeOpener

FILES = {f"/{i:02d}.pdf": str(i) for i in range(60)}


@dataclass(frozen=True)
class EchoService:
    """Fake extractor that returns the document's content and logs each call.

    Kills the worker process on the ``fatal`` path during the first ``attempts`` task attempts.
    """

    log: Path
    fatal: str = ""
    attempts: int = 0

    def __call__(self, request: ExtractionRequest) -> str:
        if (
            request.path == self.fatal
            and TaskContext.get().attemptNumber() < self.attempts
        ):
            os._exit(1)
        with self.log.open("a") as log:
            log.write(f"{request.path}\n")
        return request.content.decode()

    def calls(self) -> Counter:
        return Counter(self.log.read_text().split())


@pytest.fixture
def responses(workspace):
    return workspace.table("responses")


def test_restart_skips_unchanged_processed_files(spark, root, responses, tmp_path):
    opener = RestrictedTreeOpener(tmp_path / "opened")
    extractor = EchoService(tmp_path / "calls")

    def run_extraction(**options):
        opener.log.write_text("")
        responses_df = apply_extractor(
            FolderCorpus(FileTree(spark, str(root), opener)),
            extractor,
            responses,
            **options,
        )
        rows = to_sorted_tuples(responses_df, "path", "response", "action")
        assert opener.opened() - {"/"} == {
            path for path, _, action in rows if action != "unopened"
        }
        return [f"{response} {action}" for _, response, action in rows]

    def write_with_mtime(name, content, mtime):
        write_files(root, {name: content})
        os.utime(root / name, (mtime, mtime))

    for name in "abcd":
        write_with_mtime(f"{name}.pdf", name, 1)
    assert run_extraction() == ["a called", "b called", "c called", "d called"]
    for change in [
        ("b.pdf", "b", 2),
        ("c.pdf", "C", 2),
        ("d.pdf", "dd", 1),
        ("e.pdf", "e", 1),
    ]:
        write_with_mtime(*change)
    assert run_extraction() == [
        "a unopened",
        "b compared",
        "C called",
        "dd called",
        "e called",
    ]
    write_with_mtime("a.pdf", "A", 1)
    write_with_mtime("c.pdf", "c", 3)
    assert run_extraction() == [
        "a unopened",
        "b unopened",
        "c compared",
        "dd unopened",
        "e unopened",
    ]
    assert run_extraction(verify_contents=True) == [
        "A called",
        "b compared",
        "c compared",
        "dd compared",
        "e compared",
    ]
    assert (
        run_extraction()[:2] == ["A compared", "b unopened"]
        and extractor.calls().total() == 8
    )


def test_restart_pushes_down_modified_at_filter_to_packed_corpus(
    spark, workspace, responses, tmp_path, monkeypatch
):
    def run_extraction(n_files):
        rows = [(f"/{day}.pdf", at(86_400 * day), 1, b"x") for day in range(n_files)]
        files_df = materialize(table(spark, "scan_files", rows))
        packed_corpus = PackedCorpus(files_df, files_df.limit(0), workspace.files)
        return to_sorted_tuples(
            apply_extractor(packed_corpus, EchoService(tmp_path / "calls"), responses),
            "action",
        )

    plans, original_load = [], PackedCorpus.load
    monkeypatch.setattr(
        PackedCorpus,
        "load",
        lambda *args: plans.append(physical_plan(original_load(*args)))
        or original_load(*args),
    )
    assert [run_extraction(1), run_extraction(2), run_extraction(2)] == [
        [("called",)],
        [("called",), ("unopened",)],
        [("unopened",)] * 2,
    ]
    assert (
        "GreaterThanOrEqual(modified_at,2025-03-0" in plans[0]
        and "content:binary" not in plans[1]
    )


def test_task_retry_repeats_only_calls_since_last_checkpoint(
    corpus, root, responses, tmp_path
):
    write_files(root, FILES)
    extractor = EchoService(tmp_path / "calls", fatal="/40.pdf", attempts=1)
    assert (
        dict(
            to_sorted_tuples(
                apply_extractor(corpus, extractor, responses, batch_size=2),
                "path",
                "response",
            )
        )
        == FILES
    )
    assert len(FILES) <= extractor.calls().total() <= len(
        FILES
    ) + 1 and responses.read().count() == len(FILES)


def test_resumes_from_task_checkpoints_after_crash(corpus, root, responses, tmp_path):
    write_files(root, FILES)
    with pytest.raises(Exception, match="crashed"):
        apply_extractor(
            corpus,
            EchoService(tmp_path / "calls", fatal="/40.pdf", attempts=9),
            responses,
            batch_size=1,
        )
    first_run_calls = EchoService(tmp_path / "calls").calls()
    extractor = EchoService(tmp_path / "later calls")
    assert (
        dict(
            to_sorted_tuples(
                apply_extractor(corpus, extractor, responses), "path", "response"
            )
        )
        == FILES
    )
    # Each of the other three tasks may have been killed after making a call but before persisting its response.
    assert (
        set(first_run_calls.values()) == {1}
        and len(first_run_calls) > 3
        and len(first_run_calls & extractor.calls()) <= 3
    )


def test_spark_job_and_write_counts_are_independent_of_batch_size(
    spark, corpus, root, workspace, tmp_path
):
    def count_jobs(batch_size):
        job_group = f"batches of {batch_size}"
        responses_table = workspace.table(f"responses {batch_size}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        apply_extractor(
            corpus,
            EchoService(tmp_path / "calls"),
            responses_table,
            batch_size=batch_size,
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(responses_table.batches()) == 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    write_files(root, FILES)
    assert count_jobs(1) == count_jobs(None) > 0
    assert not list(tmp_path.glob("work space/*/progress/*/*"))


def test_responses_without_file_metadata_are_compared_once(
    corpus, root, responses, tmp_path
):
    write_files(root, {"/a.pdf": "a"})
    extractor = EchoService(tmp_path / "calls")
    responses.replace(apply_extractor(corpus, extractor, responses).drop("action"))
    actions = [
        to_sorted_tuples(apply_extractor(corpus, extractor, responses), "action")
        for _ in range(2)
    ]
    assert (
        actions == [[("compared",)], [("unopened",)]] and extractor.calls().total() == 1
    )


def test_non_string_response_produces_error_row(corpus, root, responses):
    write_files(root, {"/a.pdf": "a"})
    assert to_sorted_tuples(
        apply_extractor(corpus, lambda request: len(request.content), responses),
        "status",
    ) == [("error",)]


def test_extract_command_loads_extractor_by_import_path(root, workspace):
    write_files(root, {"/a.pdf": "%PDF-", "/b.png": "text"})
    path_args = ["--root", str(root), "--workspace", workspace.location]
    assert (
        cli.main(["extract", *path_args, "scanfold.plans.extract:detect_format"]) == 0
    )
    responses_df = (
        workspace.table("extractor_responses").read().filter(col("status") == "ok")
    )
    assert to_sorted_tuples(responses_df, "path", "response") == [("/a.pdf", "pdf")]
