"""File tree maintenance checks: orphaned artifacts, duplicates, stale results and repeated failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    max_by,
    md5,
    sha2,
    struct,
    unhex,
    when,
)

from scanfold.functions import json_text, paths, states
from scanfold.operators import logs
from scanfold.operators.linking import connected_components_by_key
from scanfold.operators.planning import completed_sidecars, sidecars
from scanfold.operators.skew import (
    skew_lookup_join,
    with_group_aggregates,
    skew_anti_join,
)
from scanfold.session import materialize


def orphan_artifacts(
    documents: DataFrame, result_files: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find sidecars and ledger entries whose document has been moved or deleted."""
    bases = documents.select(paths.base("path").alias("base"))
    orphan_sidecars = skew_anti_join(
        sidecars(result_files.select("path")), bases, ["base"], "result_path"
    )
    orphan_entries = skew_anti_join(entries, documents, ["path"], "job_id")
    return orphan_sidecars.select(
        lit("sidecar").alias("kind"), col("result_path").alias("path"), "job_id"
    ).union(orphan_entries.select(lit("ledger"), "path", "job_id"))


def identical_documents(documents: DataFrame, result_files: DataFrame) -> DataFrame:
    """Find non-empty documents with duplicate content, along with a result that all the copies could reuse."""
    digests = documents.filter(length("content") > 0).select(
        "path",
        "modified_at",
        paths.base("path").alias("base"),
        md5("content").alias("md5"),
        # MD5 collisions can be crafted, so MD5 is only reported and duplicates are matched on SHA-256.
        unhex(sha2("content", 256)).alias("digest"),
    )
    copies = with_group_aggregates(
        materialize(
            digests.join(_get_latest_completed_jobs(result_files), "base", "left").drop(
                "base"
            )
        ),
        ["digest"],
        "path",
        n_copies=count("*"),
        first=F.min(struct("modified_at", "path")),
        best=F.max(struct("job_number", "result_path")),
    )
    return copies.filter(col("n_copies") > 1).select(
        "path",
        "md5",
        "n_copies",
        col("first.path").alias("first_path"),
        col("best.result_path").alias("reusable_result"),
    )


def group_document_families(documents: DataFrame) -> DataFrame:
    """Group identical and annotated copies transitively, and map each document to its group's earliest file."""
    path = col("path")
    is_annotated = path.endswith(paths.ANNOTATED_SUFFIX)
    digest = when(length("content") > 0, sha2("content", 256))
    digests = materialize(
        documents.select("path", "modified_at", digest.alias("digest"))
    )
    # A PDF and its annotated copy share the copy's path as a link key, which cannot collide with a digest.
    keys = array(
        "digest",
        when(path.endswith(".pdf"), paths.annotated_pdf(path)),
        when(is_annotated, path),
    )
    components = connected_components_by_key(
        digests.select(path.alias("member"), explode(array_compact(keys)).alias("key"))
    )
    members = digests.join(components, path == col("member"), "left").select(
        "path", "modified_at", coalesce("leader", "path").alias("family")
    )
    families = with_group_aggregates(
        members,
        ["family"],
        "path",
        origin=F.min(struct("modified_at", "path")),
        family_size=count("*"),
        n_annotated=count_if(is_annotated),
    )
    return families.select(
        "path", col("origin.path").alias("origin_path"), "family_size", "n_annotated"
    )


def stale_results(
    documents: DataFrame, result_files: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Find completed documents that were modified after submission, which intake would never reprocess.

    Falls back to the sidecar's modification time when no receipt records the submission time.
    """
    submissions = (
        logs.accepted_receipts(receipts)
        .groupBy("job_id")
        .agg(F.min("submitted_at").alias("submitted_at"))
    )
    results = _get_latest_completed_jobs(result_files).withColumn(
        "job_id", paths.sidecar_job_id("result_path")
    )
    return (
        documents.select("path", "modified_at", paths.base("path").alias("base"))
        .join(skew_lookup_join(results, submissions, ["job_id"], "result_path"), "base")
        .select(
            "path",
            "result_path",
            coalesce("submitted_at", "stored_at").alias("sent_at"),
            "modified_at",
        )
        .filter(col("modified_at") > col("sent_at"))
    )


def repeated_failures(result_files: DataFrame, min_errors: int = 2) -> DataFrame:
    """Find documents with at least ``min_errors`` failed jobs since their last completed job."""
    completed = (
        completed_sidecars(result_files)
        .groupBy("base")
        .agg(F.max("job_number").alias("last_completed"))
    )
    errors = sidecars(
        result_files.filter(col("path").endswith(f".{states.ERROR}.json"))
    ).select(
        "base",
        "job_number",
        "result_path",
        json_text.get_member_text("body", "message").alias("message"),
    )
    return (
        skew_lookup_join(errors, completed, ["base"], "result_path")
        .filter(
            col("last_completed").isNull() | (col("job_number") > col("last_completed"))
        )
        .groupBy("base")
        .agg(
            count("*").alias("n_errors"),
            F.max(struct("job_number", "result_path", "message")).alias("last"),
            bool_or(col("last_completed").isNotNull()).alias("ever_completed"),
        )
        .filter(col("n_errors") >= min_errors)
        .select(
            paths.folder("base").alias("folder"),
            paths.name("base").alias("stem"),
            "n_errors",
            col("last.result_path").alias("last_result_path"),
            col("last.message").alias("last_message"),
            "ever_completed",
        )
    )


def pack_corpus(documents: DataFrame, result_files: DataFrame) -> DataFrame:
    """Add the ``result_path``, ``state`` and ``body`` of each document's highest-precedence valid sidecar, if any."""
    best_sidecars = (
        sidecars(result_files)
        .filter(json_text.is_object("body"))
        .groupBy("base")
        .agg(
            max_by(
                struct("state", "result_path", "body"),
                paths.result_precedence("result_path"),
            ).alias("best")
        )
    )
    joined = documents.withColumn("base", paths.base("path")).join(
        best_sidecars, "base", "left"
    )
    return joined.select(*documents.columns, "best.*").fillna("none", ["state"])


def _get_latest_completed_jobs(result_files: DataFrame) -> DataFrame:
    """Return the ``job_number``, ``result_path`` and ``stored_at`` of the latest completed job per ``base``."""
    latest = F.max(
        struct("job_number", "result_path", col("modified_at").alias("stored_at"))
    )
    return (
        completed_sidecars(result_files)
        .groupBy("base")
        .agg(latest.alias("latest"))
        .select("base", "latest.*")
    )
