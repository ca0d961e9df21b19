"""Input helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators.documents import select_documents
from scanfold.service.recorded import RecordedService
from scanfold.sources.ledger import ledger_entries
from scanfold.sources.tables import read_table, read_tables
from scanfold.sources.workspace import Workspace


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scan files, filtered to the default file types."""
    return select_documents(read_table(spark, data_dir, "scan_files"))


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated ledger entries."""
    return ledger_entries(read_table(spark, data_dir, "ledger_lines"))


def read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the submit receipts and poll responses."""
    return read_tables(spark, data_dir, "submit_receipts", "poll_responses")


def build_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Build a service that replays the logged receipts and responses."""
    return RecordedService(*read_logs(spark, data_dir))


def create_workspace_with_ledger(
    spark: SparkSession, data_dir: str, purpose: str
) -> Workspace:
    """Create a scratch workspace and import the existing ledger into it."""
    workspace = Workspace.in_scratch(spark, purpose)
    workspace.ledger.adopt(read_table(spark, data_dir, "ledger_lines"))
    return workspace
