"""Embed each result in its PDF, so that a single file contains both the document and its extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, when

from scanfold.functions import json_text, paths, states
from scanfold.operators import documents, pdfs
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize
from scanfold.sources.corpus import Corpus
from scanfold.sources.tree import MISSING, FileTree
from scanfold.sources.workspace import Workspace


def embed_results(
    result_files: DataFrame,
    corpus: Corpus,
    workspace: Workspace,
    in_place: bool = False,
    key: str = pdfs.DEFAULT_KEY,
) -> DataFrame:
    """Embed each PDF's best result in a ``_dv.pdf`` copy or, with ``in_place``, in the PDF itself.

    Returns the ``embedding_report`` table, with one row per result file. Its ``status`` is ``embedded`` or the
    reason it wasn't: ``malformed``, ``no_underscore``, ``no_pdf``, ``superseded``, ``bad_pdf``, ``not_written``, or
    ``unreadable`` if the result, its folder or its PDF can't be opened.
    """
    written_df = write_annotated(pdfs.best_results(result_files), corpus, in_place, key)
    targets_df = result_files.select(
        col("path").alias("result_path"),
        paths.source_pdf("path").alias("pdf_path"),
        when(col("body").isNotNull(), json_text.is_object("body")).alias("valid"),
    )
    status = (
        when(col("valid").isNull(), states.UNREADABLE)
        .when(~col("valid"), "malformed")
        .when(col("pdf_path").isNull(), "no_underscore")
        .when(col("winner").isNull(), "no_pdf")
        .when(col("winner") != col("result_path"), "superseded")
        .when(col("read_error").isNotNull(), states.UNREADABLE)
        .when(col("pdf_error").isNotNull(), "bad_pdf")
        .when(col("write_error").isNotNull(), "not_written")
        .otherwise("embedded")
    )
    report_df = skew_lookup_join(
        targets_df,
        written_df.withColumnRenamed("result_path", "winner"),
        ["pdf_path"],
        "result_path",
    ).select(
        "result_path",
        "pdf_path",
        status.alias("status"),
        when(status == "embedded", col("output_path")).alias("output_path"),
        coalesce("read_error", "pdf_error", "write_error").alias("problem"),
    )
    return workspace.table("embedding_report").replace(report_df)


def build_pdf_inventory(
    tree: FileTree, report_df: DataFrame, key: str = pdfs.DEFAULT_KEY
) -> DataFrame:
    """Read every PDF in a tree to verify it after in-place embedding.

    Returns each PDF's ``status`` (``replaced``, ``bad_pdf`` or ``untouched``), its embedded ``job_id``
    and, unless it was replaced, a ``kept_md5`` checksum for comparison with a backup.
    """
    attempted_df = report_df.filter(col("status").isin("embedded", "bad_pdf"))
    outcomes_df = attempted_df.select(col("pdf_path").alias("path"), "status")
    files_df = documents.scan_documents(tree, types="pdf").select(
        "path", md5("content").alias("md5"), "content"
    )
    annotations_df = pdfs.read_annotations(files_df, key).select(
        "path", "envelope.job_id", "md5"
    )
    status = when(col("status") == "embedded", "replaced").otherwise(
        coalesce("status", lit("untouched"))
    )
    return annotations_df.join(outcomes_df, "path", "left").select(
        "path",
        status.alias("status"),
        "job_id",
        when(status != "replaced", col("md5")).alias("kept_md5"),
    )


def write_annotated(
    results_df: DataFrame,
    corpus: Corpus,
    in_place: bool = False,
    key: str = pdfs.DEFAULT_KEY,
) -> DataFrame:
    """Embed each row's ``body`` in the PDF at its ``pdf_path``, which must be unique, and write the annotated PDF.

    Returns the rows whose PDF exists, with ``output_path``, ``read_error``, ``pdf_error`` and ``write_error``.
    """
    corpus = corpus.only(documents.is_document("pdf"))
    sources_df = corpus.load(results_df, "pdf_path")
    if corpus.writes_to_source and not in_place:
        # X_dv.pdf can be both a source and the output for X.pdf, so it is read before anything is written.
        is_copy = col("pdf_path").endswith(paths.ANNOTATED_SUFFIX)
        copies_df = materialize(corpus.load(results_df.filter(is_copy), "pdf_path"))
        sources_df = corpus.load(results_df.filter(~is_copy), "pdf_path").unionByName(
            copies_df
        )
    annotated_df = pdfs.annotate(
        sources_df.filter(~col("read_error").eqNullSafe(MISSING)), key
    )
    output_path = col("pdf_path") if in_place else paths.annotated_pdf("pdf_path")
    return corpus.tree.write(
        annotated_df.withColumn("output_path", output_path), "output_path"
    )
