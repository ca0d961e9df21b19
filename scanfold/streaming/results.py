"""Streaming jobs that incrementally update the result tables as result files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions import json_text, paths
from scanfold.operators import planning, results
from scanfold.sources.versioned import VersionedTable
from scanfold.sources.workspace import Workspace
from scanfold.streaming import sinks

_SCHEMAS = {
    "landed_extractions": """
        result_path string, pos bigint, page int, label string, confidence double, pid string,
        document_name string, member_names string, record string""",
    "landed_audit": """
        result_path string, parse_status string, state string, pages_processed int,
        missing_runs array<struct<first: int, last: int>>, last_page_missing boolean,
        runs_without_pid array<struct<first: int, last: int>>, n_encounters bigint, n_without_pid bigint,
        n_missing_pages bigint, flagged boolean""",
    "landed_malformed": "path string, modified_at timestamp, body string",
    "best_results": "folder string, stem string, result_path string, job_id string, state string, n_sidecars bigint",
}
_DOCUMENT_KEY_COLUMNS = ["folder", "stem"]


def tabulate_results(
    result_files: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming files into ``landed_extractions`` and ``landed_audit``, and quarantine malformed ones.

    Each table tracks its committed batches, so a replay after a crash performs only the missing writes.
    """
    write_extractions, write_audit, write_quarantine = (
        sinks.make_idempotent_writer(
            _table(workspace, name), fold=name != "landed_extractions"
        )
        for name in ("landed_extractions", "landed_audit", "landed_malformed")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = results.parse_results(batch_df).persist()
        try:
            write_extractions(results.flatten_extractions(parsed_df), batch_id)
            write_quarantine(
                results.malformed_files(
                    batch_df, write_audit(results.audit_pages(parsed_df), batch_id)
                ),
                batch_id,
            )
        finally:
            parsed_df.unpersist()

    return sinks.start(
        result_files, workspace, "landed_results", process_batch, interval
    )


def read_tabulated_files(workspace: Workspace) -> DataFrame:
    """Return the audit summary of each ingested file, with its stored extraction count as ``n_rows``."""
    row_counts_df = (
        _table(workspace, "landed_extractions")
        .read()
        .groupBy("result_path")
        .agg(count("*").alias("n_rows"))
    )
    audit_df = (
        _table(workspace, "landed_audit")
        .read()
        .join(row_counts_df, "result_path", "left")
    )
    return audit_df.select(
        "result_path", "parse_status", "n_rows", *results.AUDIT_COUNTS
    ).fillna(0, ["n_rows"])


def track_best_results(
    result_files: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Upsert each document's highest-precedence valid sidecar into ``best_results``, regardless of arrival order."""
    best_df = (
        planning.sidecars(result_files)
        .filter(json_text.is_object("body"))
        .groupBy("base")
        .agg(
            F.max(paths.result_precedence("result_path")).alias("best"),
            count("*").alias("n_sidecars"),
        )
        .select(
            paths.folder("base").alias("folder"),
            paths.name("base").alias("stem"),
            "best.result_path",
            paths.sidecar_job_id("best.result_path").alias("job_id"),
            paths.sidecar_state("best.result_path").alias("state"),
            "n_sidecars",
        )
    )
    upsert = sinks.make_idempotent_writer(
        _table(workspace, "best_results"), _DOCUMENT_KEY_COLUMNS
    )
    return sinks.start(best_df, workspace, "best_results", upsert, interval)


def best_results(workspace: Workspace) -> DataFrame:
    """Return each document's highest-precedence sidecar so far and its sidecar count."""
    return _table(workspace, "best_results").latest(_DOCUMENT_KEY_COLUMNS)


def _table(workspace: Workspace, name: str) -> VersionedTable:
    return workspace.table(name, _SCHEMAS[name])
