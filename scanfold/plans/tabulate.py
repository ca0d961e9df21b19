"""Convert JSON results to CSV files, Parquet tables and a page audit. Malformed files never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scanfold.operators import results
from scanfold.sources.tree import FileTree
from scanfold.sources.workspace import Workspace


def export_csv(
    result_files: DataFrame,
    tree: FileTree,
    workspace: Workspace,
    split_on_pid: bool = False,
) -> DataFrame:
    """Write a sorted CSV next to each result file and, with ``split_on_pid``, an additional CSV per encounter.

    Reruns overwrite the files. Returns the ``csv_manifest`` table: one row per file written, plus a row with
    a null ``csv_path`` for each result without extractions, with the reason in ``parse_status``. Files that
    could not be named after their pid are flagged as ``renamed``.
    """
    files = results.csv_files(results.parse_results(result_files), split_on_pid)
    return tree.write(files, "csv_path", workspace.table("csv_manifest").replace)


def audit_results(result_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the ``page_audit`` table, which also lists files that cannot be audited."""
    return workspace.table("page_audit").replace(results.audit_files(result_files))


def load_results(result_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the ``results`` table, saving the full content of malformed files to ``malformed_results``."""
    stored = workspace.table("results").replace(
        results.parse_results(result_files).drop("records")
    )
    workspace.table("malformed_results").replace(
        results.malformed_files(result_files, stored)
    )
    return stored


def load_extractions(result_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the ``extractions`` table."""
    return workspace.table("extractions").replace(
        results.flatten_extractions(results.parse_results(result_files))
    )
