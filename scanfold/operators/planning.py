"""Determine which documents still need processing from file names and the ledger, without opening any files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    left,
    lit,
    transform,
    when,
)

from scanfold.functions import paths, states
from scanfold.functions.columns import total
from scanfold.operators.bloom import prefilter_by_keys
from scanfold.operators.skew import skew_lookup_join

COMPLETION_RULES = ("exact", "prefix")
STATUSES = ("completed", "pending", "failed", "new")


def sidecars(result_files: DataFrame) -> DataFrame:
    """Filter to sidecar files, parse their names into columns and rename ``path`` to ``result_path``."""
    return (
        result_files.filter(paths.is_sidecar("path"))
        .withColumns(
            {
                "base": paths.sidecar_base("path"),
                "job_id": paths.sidecar_job_id("path"),
                "job_number": paths.sidecar_job_id("path").try_cast("bigint"),
                "state": paths.sidecar_state("path"),
            }
        )
        .withColumnRenamed("path", "result_path")
    )


def completed_sidecars(result_files: DataFrame) -> DataFrame:
    """Return the ``sidecars`` of completed jobs."""
    return sidecars(result_files.filter(col("path").endswith(".completed.json")))


def with_sidecar_flags(documents: DataFrame, result_files: DataFrame) -> DataFrame:
    """Add flags for whether a document has a completed sidecar (``done_exact``) or an error sidecar (``has_error``)."""
    flags = (
        sidecars(result_files)
        .groupBy("base")
        .agg(
            bool_or(col("state") == states.COMPLETED).alias("done_exact"),
            bool_or(col("state") == states.ERROR).alias("has_error"),
        )
    )
    joined = documents.withColumn("base", paths.base("path")).join(
        flags, "base", "left"
    )
    return joined.drop("base").fillna(False, ["done_exact", "has_error"])


def with_prefix_flag(documents: DataFrame, result_files: DataFrame) -> DataFrame:
    """Add ``done_prefix``: whether a completed result in or below the document's folder starts with its stem.

    This looser rule finds results that were moved into a subfolder, but a result for ``scan10`` also marks
    ``scan1`` as done. It runs as an equi-join: each result is exploded into (ancestor folder, name prefix) join
    keys, using only the stem lengths that occur in that folder.
    """
    keyed = documents.withColumns(
        {"_folder": paths.folder("path"), "_stem": paths.stem("path")}
    )
    # The set stays small: a folder has at most a few hundred distinct name lengths, regardless of document count.
    stem_lengths = keyed.groupBy("_folder").agg(
        collect_set(F.length("_stem")).alias("lengths")
    )
    results = result_files.filter(col("path").endswith(".completed.json")).select(
        "path", paths.folder("path").alias("folder"), paths.stem("path").alias("name")
    )
    results_by_ancestor = results.withColumn(
        "_folder", explode(paths.folder_ancestors("folder"))
    )
    prefixes = transform("lengths", lambda length: left("name", length))
    prefix_keys = (
        skew_lookup_join(
            results_by_ancestor, stem_lengths, ["_folder"], "path", "inner"
        )
        .select("_folder", explode(prefixes).alias("_stem"))
        .distinct()
        .withColumn("done_prefix", lit(True))
    )
    return (
        keyed.join(prefix_keys, ["_folder", "_stem"], "left")
        .drop("_folder", "_stem")
        .fillna(False, ["done_prefix"])
    )


def skip_pending(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the documents that have a pending ledger entry."""
    return documents.join(entries.select("path").distinct(), "path", "left_anti")


def with_status(
    documents: DataFrame,
    result_files: DataFrame,
    entries: DataFrame,
    rule: str = "exact",
) -> DataFrame:
    """Add each document's ``status``: the first of ``STATUSES`` that applies under the completion ``rule``."""
    if rule not in COMPLETION_RULES:
        raise ValueError(
            f"the completion rule must be one of {COMPLETION_RULES}, not {rule!r}"
        )
    flagged = (
        with_prefix_flag(documents, result_files) if rule == "prefix" else documents
    )
    pending = entries.select("path").distinct().withColumn("is_pending", lit(True))
    status = (
        when(col(f"done_{rule}"), "completed")
        .when(col("is_pending"), "pending")
        .when(col("has_error"), "failed")
        .otherwise("new")
    )
    joined = with_sidecar_flags(flagged, result_files).join(pending, "path", "left")
    return joined.select(*documents.columns, status.alias("status"))


def plan_work(
    documents: DataFrame,
    result_files: DataFrame,
    entries: DataFrame,
    rule: str = "exact",
    reprocess: bool = False,
) -> DataFrame:
    """Return the documents to submit, with a ``reason`` of ``new``, or ``retry`` after an error.

    With ``reprocess``, completed and pending documents are also included, with the reason ``reprocess``.
    """
    status = col("status")
    reason = (
        when(status == "new", "new")
        .when(status == "failed", "retry")
        .otherwise("reprocess")
    )
    planned = (
        with_status(documents, result_files, entries, rule)
        .withColumn("reason", reason)
        .drop("status")
    )
    return planned if reprocess else planned.filter(col("reason") != "reprocess")


def plan_small_batch(
    documents: DataFrame, result_files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Run ``plan_work`` with the exact rule, optimized for a small, materialized batch of ``documents``.

    The much larger result listing and ledger are prefiltered map-side, so only rows relevant to the batch are shuffled.
    """
    bases = documents.select(paths.base("path").alias("base"))
    filtered = prefilter_by_keys(
        result_files.select("path", paths.sidecar_base("path").alias("base")),
        bases,
        ["base"],
    )
    return plan_work(
        documents, filtered, prefilter_by_keys(entries, documents, ["path"])
    )


def folder_progress(
    documents: DataFrame, result_files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Roll up document counts by status and bytes left to submit for each non-root folder, including subfolders."""
    status = col("status")
    per_folder = (
        with_status(documents, result_files, entries)
        .groupBy(paths.folder("path").alias("folder"))
        .agg(
            count("*").alias("n_documents"),
            *(count_if(status == name).alias(f"n_{name}") for name in STATUSES),
            total(when(status.isin("failed", "new"), col("listed_size"))).alias(
                "bytes_to_send"
            ),
        )
    )
    return (
        per_folder.withColumn("folder", explode(paths.folder_ancestors("folder")))
        .filter(col("folder") != "")
        .groupBy("folder")
        .agg(*(F.sum(name).alias(name) for name in per_folder.drop("folder").columns))
    )
