"""Small-file compaction: pack millions of small files as rows of a few large ones, which are far cheaper to query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from scanfold.operators.housekeeping import pack_corpus
from scanfold.plans.intake import RECEIPTS_TABLE, RESPONSES_TABLE
from scanfold.sources.corpus import FolderCorpus
from scanfold.sources.tables import SCHEMAS, read_table
from scanfold.sources.workspace import Workspace


def compact_corpus(
    documents: DataFrame, result_files: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the ``corpus`` table, which holds each document's bytes together with its best result."""
    return workspace.table("corpus").replace(pack_corpus(documents, result_files))


def export_tables(
    corpus: FolderCorpus, workspace: Workspace, data_dir: str
) -> DataFrame:
    """Export a directory tree, its ledger and its logs to a new folder, as the Parquet tables that the queries read.

    Returns the ``path`` of each unreadable file and folder. Unreadable documents are exported with null
    content, and unreadable results with an empty body.
    """
    result_files = corpus.results()
    tables = {
        "scan_files": corpus.load(corpus.listing().scan_files),
        "result_files": result_files.filter(col("path").endswith(".json")).fillna(
            "", ["body"]
        ),
        "ledger_lines": workspace.ledger.lines().withColumn(
            "line_no", monotonically_increasing_id()
        ),
        "submit_receipts": workspace.table(
            RECEIPTS_TABLE, SCHEMAS["submit_receipts"]
        ).read(),
        "poll_responses": workspace.table(
            RESPONSES_TABLE, SCHEMAS["poll_responses"]
        ).read(),
    }
    for name, df in tables.items():
        df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    unreadable_df = read_table(workspace.spark, data_dir, "scan_files").filter(
        col("content").isNull()
    )
    return unreadable_df.select("path").union(
        result_files.filter(col("body").isNull()).select("path")
    )
