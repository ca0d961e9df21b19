"""The folder where jobs persist their state and output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from scanfold.session import new_scratch_folder
from scanfold.sources import storage
from scanfold.sources.ledger import Ledger
from scanfold.sources.tree import FileTree
from scanfold.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """Holds the ledger, output tables and stream checkpoints. Reuse the same workspace to resume a job."""

    spark: SparkSession
    location: str

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str) -> Workspace:
        """Create an empty workspace in the session's shared scratch space, for a run that won't be resumed."""
        return cls(spark, new_scratch_folder(spark, purpose))

    @property
    def ledger(self) -> Ledger:
        """The ledger of pending jobs."""
        return Ledger(self.spark, self.folder("ledger"))

    @property
    def files(self) -> FileTree:
        """The file tree for jobs that run on a packed corpus, which has no tree of its own."""
        return FileTree(self.spark, self.folder("files"))

    def table(self, name: str, schema: str | None = None) -> VersionedTable:
        """Return the named output table."""
        return VersionedTable(self.spark, self.folder(name), schema)

    def folder(self, name: str) -> str:
        """Return the URI of a folder in the workspace."""
        return f"{storage.as_uri(self.location)}/{name}"
