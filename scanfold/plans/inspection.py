"""Data quality jobs that audit a corpus of results and store their findings."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from scanfold.operators import attention, documents, pdfs, results, verification
from scanfold.session import materialize
from scanfold.sources.corpus import Corpus
from scanfold.sources.tree import MISSING
from scanfold.sources.workspace import Workspace

log = logging.getLogger(__name__)


class AttentionReport(NamedTuple):
    """The stored ``findings``, their ``counts`` by kind, and the ``location`` of their table."""

    findings: DataFrame
    counts: dict[str, int]
    location: str

    def summary(self) -> str:
        """Return a one-line summary for a log or terminal."""
        return (
            ", ".join(f"{count} {kind}" for kind, count in self.counts.items())
            + f"; see {self.location}"
        )


def report_attention(corpus: Corpus, workspace: Workspace) -> AttentionReport:
    """Overwrite the ``attention`` table with every pending job, unusable result and range of faulty pages."""
    audit_df = results.audit_files(corpus.results())
    table = workspace.table("attention")
    findings_df = table.replace(
        attention.findings(workspace.ledger.entries(), audit_df)
    )
    counts = findings_df.agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in attention.FINDING_KINDS)
    ).first()
    report = AttentionReport(findings_df, counts.asDict(), table.location)
    log.info("needing attention: %s", report.summary())
    return report


def verify_results(
    corpus: Corpus, receipts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Check that each completed result is next to its submitted document, covers its pages and meets its threshold.

    Returns the ``verified_results`` table. Malformed sidecars and bad PDFs don't fail the job; each is recorded
    with its ``path`` and ``problem`` in the ``unverifiable`` table.
    """
    results_with_receipts = materialize(
        verification.join_results_to_receipts(corpus.results(), receipts)
    )
    files_df = corpus.only(documents.is_document()).load(
        _get_submitted_documents(results_with_receipts)
    )
    files_with_counts_df = materialize(
        pdfs.count_pages(files_df.filter(~col("read_error").eqNullSafe(MISSING)))
    )
    invalid_results_df = results_with_receipts.filter(
        ~col("parse_status").isin("ok", "empty")
    ).select("result_path", "parse_status")
    invalid_files_df = files_with_counts_df.filter(col("page_count").isNull()).select(
        "path", coalesce("read_error", lit("bad_pdf"))
    )
    workspace.table("unverifiable").replace(
        invalid_results_df.union(invalid_files_df).toDF("path", "problem")
    )
    page_counts = files_with_counts_df.select(
        col("path").alias("sent_path"), "page_count"
    )
    return workspace.table("verified_results").replace(
        verification.find_failed_checks(results_with_receipts, page_counts)
    )


def _get_submitted_documents(results_with_receipts: DataFrame) -> DataFrame:
    return documents.select_documents(
        results_with_receipts.select(col("sent_path").alias("path"))
    ).distinct()
