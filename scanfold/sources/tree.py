"""Distributed listing, reading and writing of individually named files in a folder tree.

Spark's file sources skip empty files and names that start with ``.`` or ``_``, and its writers generate
their own file names. Neither suits scanned documents, so the tree is represented as a DataFrame of paths.
"""

from __future__ import annotations

import errno
import functools
import itertools
import logging
import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from scanfold.session import materialize, small_batches, estimate_task_count
from scanfold.sources import storage
from scanfold.sources.object_store import Lister, NameRange, default_lister, list_range

log = logging.getLogger(__name__)

# Limits per listing task: folders to visit beyond those assigned, and files to stat in each folder.
# Remaining work is redistributed to other tasks, so even a single huge folder is processed across the cluster.
FOLDERS_PER_TASK = 64
FILES_PER_FOLDER = 10_000

_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 * 2**20
_LISTING = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_micros": pa.int64(),
        "listed_size": pa.int64(),
        "list_error": pa.string(),
        "after": pa.string(),
        "until": pa.string(),
    }
)
_COLUMNS = _LISTING.names
# Non-retryable errors specific to one path. Any other error, such as a full disk, fails the task.
_PATH_FAULTS = frozenset(
    {
        errno.ENOENT,
        errno.EACCES,
        errno.EPERM,
        errno.EEXIST,
        errno.EISDIR,
        errno.ENOTDIR,
        errno.ENAMETOOLONG,
    }
)
_ABSENCES = frozenset({errno.ENOENT, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG})
MISSING = errno.errorcode[errno.ENOENT]

FileSystemFactory = Callable[[], tuple[fs.FileSystem, str]]
ListerFactory = Callable[[], Lister | None]


@dataclass(frozen=True)
class FileTree:
    """The files under ``root``. Paths in DataFrames are relative to the root, e.g. ``/inbox/scan.pdf``.

    Each task calls ``locate`` to resolve the root; override it to supply file system credentials or options.
    Each task calls ``lister`` to get a ``Lister`` for the root, which supports paginated listing by name range.
    S3 and Google Cloud Storage roots get one by default, unless ``locate`` is overridden.
    """

    spark: SparkSession
    root: str
    locate: Callable[[str], tuple[fs.FileSystem, str]] = storage.locate
    lister: Callable[[str], Lister | None] | None = None

    def exists(self, path: str = "/") -> bool:
        """Return whether a file or folder exists in the tree."""
        filesystem, root_path = self._opener()
        return (
            filesystem.get_file_info(_join_path(root_path, path)).type
            != fs.FileType.NotFound
        )

    def list(self, folder: str = "/", recursive: bool = True) -> DataFrame:
        """List the ``path``, ``modified_at`` and ``listed_size`` of every file without reading its contents.

        An inaccessible folder doesn't fail the listing. It is returned as a row with a trailing slash in its path
        and the cause in ``list_error``.
        """
        if not self.exists(folder):
            raise FileNotFoundError(f"{self.root} has no folder {folder}")
        return self.list_each(
            self.spark.range(1, numPartitions=1).select(lit(folder).alias("path")),
            recursive,
        )

    def list_each(self, folders_df: DataFrame, recursive: bool = False) -> DataFrame:
        """Like ``list``, for the distinct folders in the ``path`` column. Missing folders are treated as empty.

        The traversal runs in rounds, each repartitioning the previous round's remaining work across the cluster.
        """
        n_folders = FOLDERS_PER_TASK if recursive else 0
        walk = functools.partial(
            _walk_batches, self._opener, self._pager, n_folders, FILES_PER_FOLDER
        )
        is_processed = col("listed_size").isNotNull() | col("list_error").isNotNull()
        is_subfolder = col("is_folder") & col("after").isNull()
        pending_df = folders_df.select("path", lit(True).alias("is_folder"))
        round_dfs = []
        while True:
            round_dfs.append(
                materialize(pending_df.mapInArrow(walk, from_arrow_schema(_LISTING)))
            )
            remaining_df = round_dfs[-1].where(
                ~is_processed & (lit(recursive) | ~is_subfolder)
            )
            if remaining_df.isEmpty():
                break
            pending_df = remaining_df.repartition(
                estimate_task_count(remaining_df), "path", "after"
            )
        files_df = functools.reduce(DataFrame.unionByName, round_dfs).where(
            is_processed
        )
        modified_at = timestamp_micros("modified_micros").alias("modified_at")
        return files_df.select("path", modified_at, "listed_size", "list_error")

    def arrivals(self, journal_dir: str, predicate: Column) -> DataFrame:
        """Append newly discovered files to the journal and return it as a stream, without reading file contents.

        ``journal_dir`` stores the ``list`` rows that match ``predicate``; call this again to poll for new files.
        A poll that finds none writes nothing to an existing journal, so it triggers no micro-batch.
        Spark's built-in file stream would skip hidden files and track every path of the tree in a single process.
        """
        listing_df = self.list()
        if sample_error := locked_folders(listing_df).first():
            log.warning(
                "some folders can't be opened and are passed over for now, such as %s (%s)",
                *sample_error,
            )
        journal_dir = storage.as_uri(journal_dir)
        new_df = listing_df.where(predicate).drop("list_error")
        if journal_exists := storage.exists(journal_dir):
            new_df = materialize(
                new_df.join(
                    self.spark.read.schema(new_df.schema).parquet(journal_dir),
                    "path",
                    "left_anti",
                )
            )
        if not (journal_exists and new_df.isEmpty()):
            new_df.write.mode("append").parquet(journal_dir)
        return self.spark.readStream.schema(new_df.schema).parquet(journal_dir)

    def load(self, df: DataFrame, path: str = "path") -> DataFrame:
        """Add the ``content`` of the file in column ``path``, or null if the file is missing or unreadable.

        Filter and join before loading, so that contents aren't shuffled and excluded files are never read.
        """
        return self.read(df, path).drop("read_error")

    def read(
        self, df: DataFrame, path: str = "path", tasks: int | None = None
    ) -> DataFrame:
        """Like ``load``, but use ``tasks`` partitions and add a ``read_error`` column explaining failed reads."""
        added_fields = StructField("content", BinaryType()), StructField(
            "read_error", StringType()
        )
        # Hash rows with a null path on all columns to avoid skewing them into one partition.
        partition_key = when(col(path).isNull(), xxhash64(*df.columns)).otherwise(
            xxhash64(path)
        )
        read = functools.partial(_read_file_batches, self._opener, path)
        return df.repartition(
            tasks or estimate_task_count(df), partition_key
        ).mapInArrow(read, StructType([*df.schema, *added_fields]))

    def write(
        self,
        files_df: DataFrame,
        path: str = "path",
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Atomically write each row's ``content`` to the file in column ``path``.

        Rows with null content write nothing. Every row is returned without its content and with a
        ``write_error``, which is null unless its path is unusable. ``store`` persists these rows, which triggers
        the job. Task retries are idempotent. Each task holds only a few megabytes of content at a time, as do the
        upstream Python steps that produce it.
        """
        schema = StructType(
            [*files_df.drop("content").schema, StructField("write_error", StringType())]
        )
        write = functools.partial(_write_file_batches, self._opener, path)
        with small_batches(files_df.sparkSession):
            return store(
                files_df.withColumn(
                    "content", col("content").cast("binary")
                ).mapInArrow(write, schema)
            )

    @property
    def _opener(self) -> FileSystemFactory:
        return functools.partial(self.locate, storage.as_uri(self.root))

    @property
    def _pager(self) -> ListerFactory:
        fallback_lister = (
            default_lister if self.locate is storage.locate else lambda _: None
        )
        return functools.partial(
            self.lister or fallback_lister, storage.as_uri(self.root)
        )


def locked_folders(listing_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``problem`` of each inaccessible folder in a listing."""
    errors_df = listing_df.where(col("list_error").isNotNull())
    return errors_df.select(
        regexp_replace("path", r"(?s)(?<=.)/\z", ""), "list_error"
    ).toDF("path", "problem")


def _join_path(root: str, path: str) -> str:
    return f"{root.rstrip('/')}/{path.strip('/')}"


def _resolve_under_root(root: str, path: str) -> str:
    if ".." in path.split("/") or "\0" in path:
        raise PermissionError(errno.EPERM, "the path is not inside the tree")
    return _join_path(root, path)


def _classify_path_error(error: OSError) -> str:
    """Return the errno name of a path-specific error. Re-raise any other error."""
    if error.errno not in _PATH_FAULTS:
        raise error
    return errno.errorcode[error.errno]


def _walk_batches(
    opener: FileSystemFactory,
    pager: ListerFactory,
    n_folders: int,
    n_files: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (filesystem, root_path), lister = opener(), pager()

    def list_folder(
        folder: str, name_range: NameRange
    ) -> Iterator[storage.FileEntry | NameRange]:
        if lister:
            return list_range(
                lister, _resolve_under_root(root_path, folder), name_range, n_files
            )
        return storage.entries(
            filesystem, _resolve_under_root(root_path, folder), n_described=n_files
        )

    def walk_paths(input_rows: list[dict]) -> Iterator[tuple]:
        folder_queue, folder_budget = deque(), n_folders
        for row in input_rows:
            if row["is_folder"]:
                folder_queue.append(
                    (
                        _join_path("", row["path"]),
                        NameRange(row.get("after") or "", row.get("until")),
                    )
                )
            elif entry := storage.stat_file(
                filesystem, _resolve_under_root(root_path, row["path"])
            ):
                yield row["path"], *entry[1:]
        while folder_queue:
            folder, name_range = folder_queue.popleft()
            try:
                for item in list_folder(folder, name_range):
                    if isinstance(item, NameRange):
                        yield folder, True, None, None, None, *item
                    elif item.name == "/":
                        # Object keys may contain consecutive slashes, but objects under them can't be addressed by path.
                        yield f"{_join_path(folder, '')}/", True, None, None, errno.errorcode[
                            errno.EINVAL
                        ]
                    elif item.is_folder and folder_budget:
                        folder_budget -= 1
                        folder_queue.append(
                            (_join_path(folder, item.name), NameRange())
                        )
                    else:
                        yield _join_path(folder, item.name), *item[1:]
            except OSError as error:
                yield _join_path(folder, ""), True, None, None, _classify_path_error(
                    error
                )

    for batch in batches:
        listing_rows = walk_paths(batch.to_pylist())
        while rows := list(itertools.islice(listing_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_COLUMNS, row)) for row in rows], _LISTING
            )


def _read_file_batches(
    opener: FileSystemFactory, column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = opener()

    def try_read(path: str | None) -> tuple[bytes | None, str | None]:
        try:
            return (
                None
                if path is None
                else storage.read_file(filesystem, _resolve_under_root(root_path, path))
            ), None
        except OSError as error:
            if error.errno not in _PATH_FAULTS and not storage.stat_file(
                filesystem, _join_path(root_path, path)
            ):
                return None, MISSING
            return None, (
                MISSING if error.errno in _ABSENCES else _classify_path_error(error)
            )

    for batch in batches:
        results, buffered_bytes = [], 0
        for n_read, path in enumerate(batch[column].to_pylist(), start=1):
            results.append(try_read(path))
            buffered_bytes += len(results[-1][0] or b"")
            if buffered_bytes >= _BATCH_BYTES or n_read == len(batch):
                contents, errors = zip(*results)
                output_batch = batch[n_read - len(results) : n_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield output_batch.append_column(
                    "read_error", pa.array(errors, pa.string())
                )
                results, buffered_bytes = [], 0


def _write_file_batches(
    opener: FileSystemFactory, column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = opener()
    ensure_folder = functools.lru_cache(maxsize=4096)(filesystem.create_dir)

    def try_write(path: str, content: bytes | None) -> str | None:
        try:
            if content is not None:
                target_path = _resolve_under_root(root_path, path)
                ensure_folder(posixpath.dirname(target_path))
                storage.write_file(filesystem, target_path, content)
        except OSError as error:
            return _classify_path_error(error)
        return None

    for batch in batches:
        errors = [
            try_write(path.as_py(), content.as_py())
            for path, content in zip(batch[column], batch["content"])
        ]
        yield batch.drop_columns("content").append_column(
            "write_error", pa.array(errors, pa.string())
        )
