"""Access to a corpus: the documents and result files that jobs process, stored as files or packed into tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, when

from scanfold.functions import paths
from scanfold.operators.bloom import bloom_left_join, prefilter_by_keys, bloom_semi_join
from scanfold.session import fits_broadcast, materialize
from scanfold.sources.tables import read_tables
from scanfold.sources.tree import FileTree, locked_folders
from scanfold.sources.workspace import Workspace

DerivedColumns = Mapping[str, Column] | None


@dataclass(frozen=True)
class ScanScope:
    """The files a job processes: a single ``file`` if given, otherwise those in ``folder``, optionally recursively."""

    folder: str = "/"
    recursive: bool = False
    file: str | None = None

    def covers(self, path: Column) -> Column:
        """Return a predicate that is true for paths in scope."""
        if self.file is not None:
            return path == self.file
        folder = self.folder.rstrip("/")
        is_under_folder = path.startswith(f"{folder}/")
        return (
            is_under_folder
            if self.recursive
            else is_under_folder & (paths.folder(path) == folder)
        )


TOP_FOLDER = ScanScope()
WHOLE_TREE = ScanScope(recursive=True)


class FileListing(NamedTuple):
    """File metadata without content: ``path`` and ``modified_at``, plus ``listed_size`` for scan files.

    A file system listing also reports unreadable ``locked_folders``, which may contain more files.
    """

    scan_files: DataFrame
    result_files: DataFrame
    locked_folders: DataFrame | None = None


class Corpus(Protocol):
    """The corpus interface used by jobs. New files are written to ``tree``, which may also be the source."""

    tree: FileTree
    writes_to_source: ClassVar[bool]

    def listing(self, folder: str = "/") -> FileListing:
        """Recursively list the files currently under ``folder``."""

    def results_in(self, folders: DataFrame) -> DataFrame:
        """List ``path`` and ``modified_at`` of the JSON files directly in each folder of the ``folder`` column."""

    def only(self, predicate: Column) -> Corpus:
        """Return a corpus for loading only paths that match ``predicate``. Implementations may prune the others."""

    def scan(self, predicate: Column) -> DataFrame:
        """Read the scan files whose path matches ``predicate``, with their metadata and ``content`` or ``read_error``.

        A folder that can't be opened is reported the same way as an unreadable file.
        """

    def load(
        self,
        df: DataFrame,
        path_col: str = "path",
        derived: DerivedColumns = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Add the ``content`` or ``read_error`` of the scan file that each row references in ``path_col``.

        Rows with no matching file are dropped or get the error ``MISSING``. If ``derived`` is given, its expressions
        over the content replace that column. If ``tasks`` is given, the result has that many partitions and derived
        columns are never shuffled. The paths are read twice, so ``df`` should be cheap to compute.
        """

    def results(self, scope: ScanScope = WHOLE_TREE) -> DataFrame:
        """Return ``path``, ``modified_at`` and ``body`` of the JSON files in scope."""


@dataclass(frozen=True)
class FolderCorpus:
    """A corpus stored as individual files. Outputs are written alongside their source files."""

    tree: FileTree
    writes_to_source: ClassVar[bool] = True

    def listing(self, folder: str = "/") -> FileListing:
        entries = self.tree.list(folder)
        files = entries.filter(~_has_list_error()).drop("list_error")
        return FileListing(
            files.filter(~_is_json()),
            files.filter(_is_json()).drop("listed_size"),
            locked_folders(entries),
        )

    def results_in(self, folders: DataFrame) -> DataFrame:
        entries = self.tree.list_each(
            folders.select(col("folder").alias("path")).distinct()
        )
        return entries.filter(_is_json()).select("path", "modified_at")

    def only(self, predicate: Column) -> FolderCorpus:
        return self

    def scan(self, predicate: Column) -> DataFrame:
        entries = self.tree.list()
        unreadable_folders = locked_folders(entries).withColumnRenamed(
            "problem", "read_error"
        )
        files = self.load(
            entries.filter(predicate & ~_has_list_error()).drop("list_error")
        )
        return files.unionByName(unreadable_folders, allowMissingColumns=True)

    def load(
        self,
        df: DataFrame,
        path_col: str = "path",
        derived: DerivedColumns = None,
        tasks: int | None = None,
    ) -> DataFrame:
        return _with_derived_columns(self.tree.read(df, path_col, tasks), derived)

    def results(self, scope: ScanScope = WHOLE_TREE) -> DataFrame:
        # Materialize so that later passes don't reopen every small file and joins get accurate size statistics.
        return materialize(read_results(self.tree, scope))


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus packed into the read-only tables ``scan_files`` and ``result_files``."""

    scan_files: DataFrame
    result_files: DataFrame
    tree: FileTree
    writes_to_source: ClassVar[bool] = False

    @classmethod
    def open(cls, data_dir: str, workspace: Workspace) -> PackedCorpus:
        """Open a corpus that reads the tables in ``data_dir`` and writes new files to the workspace."""
        return cls(
            *read_tables(workspace.spark, data_dir, "scan_files", "result_files"),
            workspace.files,
        )

    def listing(self, folder: str = "/") -> FileListing:
        """List the packed files and any result files that jobs have written since packing."""
        is_under_folder = ScanScope(folder, recursive=True).covers(col("path"))
        results = self.result_files.filter(is_under_folder).select(
            "path", "modified_at"
        )
        if self.tree.exists(folder):
            results = results.unionByName(
                FolderCorpus(self.tree).listing(folder).result_files
            )
        return FileListing(
            self.scan_files.filter(is_under_folder).drop("content"), results
        )

    def results_in(self, folders: DataFrame) -> DataFrame:
        packed = self.result_files.select(
            "path", "modified_at", paths.folder("path").alias("folder")
        )
        results = bloom_semi_join(packed, folders, ["folder"]).drop("folder")
        return (
            results.unionByName(FolderCorpus(self.tree).results_in(folders))
            if self.tree.exists()
            else results
        )

    def only(self, predicate: Column) -> PackedCorpus:
        return replace(self, scan_files=self.scan_files.filter(predicate))

    def scan(self, predicate: Column) -> DataFrame:
        return self.scan_files.filter(predicate).select(
            "path", "modified_at", "listed_size", "content", _not_packed_error()
        )

    def load(
        self,
        df: DataFrame,
        path_col: str = "path",
        derived: DerivedColumns = None,
        tasks: int | None = None,
    ) -> DataFrame:
        files = self.scan_files.select(
            col("path").alias(path_col), "content", _not_packed_error()
        )
        if tasks or not fits_broadcast(df):
            files = prefilter_by_keys(files, df, [path_col])
        if tasks:
            return _with_derived_columns(
                df.repartition(tasks, path_col).join(
                    files.repartition(tasks, path_col), path_col
                ),
                derived,
            )
        # Derive columns before the join to shuffle only a checksum rather than the full file content.
        return df.join(_with_derived_columns(files, derived), path_col)

    def results(self, scope: ScanScope = WHOLE_TREE) -> DataFrame:
        """Merge the packed results with those written since, preferring the written file for each path."""
        packed = self.result_files.filter(scope.covers(col("path")))
        if not self.tree.exists(scope.file or scope.folder):
            return packed
        written = FolderCorpus(self.tree).results(scope)
        flagged = bloom_left_join(
            packed, written.select("path", lit(True).alias("replaced")), ["path"]
        )
        return (
            flagged.filter(col("replaced").isNull())
            .drop("replaced")
            .unionByName(written)
        )


def read_results(tree: FileTree, scope: ScanScope = TOP_FOLDER) -> DataFrame:
    """Read each JSON file in scope, valid or not, into one row of ``path``, ``modified_at`` and ``body``.

    A file or folder that can't be opened produces a row with a null body.
    """
    if scope.file is None:
        return _to_result_files(
            tree.load(
                tree.list(scope.folder, scope.recursive).filter(
                    _is_json() | _has_list_error()
                )
            )
        )
    if not tree.exists(scope.file):
        raise FileNotFoundError(f"{tree.root} has no file {scope.file}")
    file_cols = {"path": lit(scope.file), "modified_at": lit(None).cast("timestamp")}
    return _to_result_files(
        tree.load(tree.spark.range(1, numPartitions=1).withColumns(file_cols))
    )


def stream_results(tree: FileTree, journal: str) -> DataFrame:
    """Stream each JSON file in a tree once; see ``FileTree.arrivals``."""
    return _to_result_files(tree.load(tree.arrivals(journal, _is_json())))


def _to_result_files(files: DataFrame) -> DataFrame:
    return files.select(
        "path",
        "modified_at",
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def _with_derived_columns(files: DataFrame, derived: DerivedColumns) -> DataFrame:
    return files.withColumns(dict(derived)).drop("content") if derived else files


def _not_packed_error() -> Column:
    return when(col("content").isNull(), "not packed").alias("read_error")


def _has_list_error() -> Column:
    return col("list_error").isNotNull()


def _is_json() -> Column:
    return col("path").endswith(".json")
