"""Run slow calls with external side effects in a single Spark job whose tasks checkpoint their own progress.

Each task periodically writes its completed rows to a small checkpoint file::

    TABLE/progress/current.json             the latest run, its batch and its settings
    TABLE/progress/RUN/TASK/PART.parquet

If an executor is lost, the task's next attempt restores these rows and skips their paths. If the whole job fails,
``recover_interrupted_run`` appends them to the table so that the next run can skip them. Either way, only the calls
since a task's last checkpoint are repeated, and checkpointing needs no coordination from the driver.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanfold.session import small_batches
from scanfold.sources import storage
from scanfold.sources.versioned import VersionedTable

DEFAULT_CHECKPOINT_CALLS = 1_000
DEFAULT_CHECKPOINT_SECONDS = 30.0

# Takes a row and returns the columns to add to it.
RowProcessor = Callable[[dict], dict]


@dataclass(frozen=True)
class ProgressCheckpoint:
    """Task checkpoint location and interval, in ``calls`` or ``seconds``. Disabled if ``folder`` is None."""

    folder: str | None = None
    calls: int = DEFAULT_CHECKPOINT_CALLS
    seconds: float = DEFAULT_CHECKPOINT_SECONDS

    def call_for_each(
        self,
        df: DataFrame,
        create_processor: Callable[[], RowProcessor],
        schema: StructType,
    ) -> DataFrame:
        """Process each row with a function created per task by ``create_processor``, keeping the columns of ``schema``.

        Checkpointing requires unique ``path`` values and deterministic partitioning across task retries.
        """
        if self.folder:
            storage.write_json(
                storage.locate(f"{self.folder}/_schema.json"), schema.jsonValue()
            )
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            process_row = create_processor()
            checkpoint = _TaskCheckpointFiles(
                self, TaskContext.get().partitionId(), arrow_schema
            )
            yield from checkpoint.restore()
            try:
                for row in (
                    batch.slice(i, 1).to_pylist()[0]
                    for batch in batches
                    for i in range(len(batch))
                ):
                    if row.get("path") not in checkpoint.restored:
                        checkpoint.hold(row | process_row(row))
                        if checkpoint.is_due():
                            yield checkpoint.store()
            finally:
                final_batch = checkpoint.store()
            yield final_batch

        return df.mapInArrow(process_partition, schema)


def append_with_checkpoints(
    table: VersionedTable,
    build_df: Callable[[ProgressCheckpoint], DataFrame],
    checkpoint_calls: int | None,
    batch: str,
    settings: object = None,
) -> DataFrame:
    """Append the result of ``build_df`` as one ``batch``, checkpointing every ``checkpoint_calls`` calls (never if None).

    Call ``recover_interrupted_run`` first. ``settings`` must be JSON-serializable and is saved for recovery in case
    this run is interrupted.
    """

    def build_and_append(progress: ProgressCheckpoint) -> DataFrame:
        df = build_df(progress)
        with small_batches(df.sparkSession):
            return table.append(df, batch)

    if not checkpoint_calls or table.has_batch(batch):
        return build_and_append(ProgressCheckpoint())
    run_id = uuid.uuid4().hex
    fs, folder = storage.locate(_progress_path(table, run_id))
    fs.create_dir(folder)
    run_metadata = {
        "run": run_id,
        "batch": batch,
        "salvaged_as": f"{batch}+{len(list_recovered_parts(table, batch))}",
    }
    storage.write_json(
        storage.locate(_progress_path(table, "current.json")),
        run_metadata | {"settings": settings},
    )
    appended_df = build_and_append(
        ProgressCheckpoint(_progress_path(table, run_id), checkpoint_calls)
    )
    fs.delete_dir(folder)
    return appended_df


def recover_interrupted_run(
    table: VersionedTable,
    postprocess: Callable[[DataFrame, object], DataFrame] = lambda df, _: df,
) -> None:
    """If the table's last run was interrupted, append its checkpointed rows. Idempotent.

    ``postprocess`` receives these rows and that run's settings, and applies the steps that would have followed its calls.
    """
    last_run = storage.read_json(storage.locate(_progress_path(table, "current.json")))
    if (
        last_run is None
        or table.has_batch(last_run["batch"])
        or table.has_batch(last_run["salvaged_as"])
    ):
        return
    folder = _progress_path(table, last_run["run"])
    if schema := storage.read_json(storage.locate(f"{folder}/_schema.json")):
        recovered_df = table.spark.read.schema(StructType.fromJson(schema)).parquet(
            folder, recursiveFileLookup=True
        )
        table.append(
            postprocess(recovered_df.dropDuplicates(["path"]), last_run["settings"]),
            last_run["salvaged_as"],
        )


def list_recovered_parts(table: VersionedTable, batch: str) -> list[str]:
    """Return the batch names under which rows recovered from interrupted runs of ``batch`` were appended."""
    return list(
        itertools.takewhile(
            table.has_batch, (f"{batch}+{number}" for number in itertools.count())
        )
    )


def _progress_path(table: VersionedTable, name: str) -> str:
    return f"{storage.as_uri(table.location)}/progress/{name}"


class _TaskCheckpointFiles:
    """One task's checkpoint files, shared by all its attempts. Only the paths of restored rows stay in memory."""

    def __init__(
        self, progress: ProgressCheckpoint, partition_id: int, schema: pa.Schema
    ) -> None:
        self.restored: set[str] = set()
        self._progress, self._schema = progress, schema
        self._system, self._folder = (
            storage.locate(f"{progress.folder}/{partition_id}")
            if progress.folder
            else (None, None)
        )
        self._held: list[dict] = []
        self._stored_at = time.monotonic()

    def restore(self) -> Iterator[pa.RecordBatch]:
        """Yield the rows checkpointed by earlier attempts, deduplicated by path in case attempts ran concurrently."""
        for entry in (
            storage.entries(self._system, self._folder) if self._folder else ()
        ):
            if entry.name.endswith(".parquet"):
                with self._system.open_input_file(
                    f"{self._folder}/{entry.name}"
                ) as file:
                    part = pq.ParquetFile(file).read().cast(self._schema)
                paths = part["path"].to_pylist()
                yield from part.filter(
                    [path not in self.restored for path in paths]
                ).to_batches()
                self.restored.update(paths)

    def hold(self, row: dict) -> None:
        self._held.append({name: row.get(name) for name in self._schema.names})

    def is_due(self) -> bool:
        return (
            len(self._held) >= self._progress.calls
            or time.monotonic() - self._stored_at >= self._progress.seconds
        )

    def store(self) -> pa.RecordBatch:
        part = pa.RecordBatch.from_pylist(self._held, self._schema)
        self._held, self._stored_at = [], time.monotonic()
        if self._folder and len(part):
            self._system.create_dir(self._folder)
            with storage.whole_file(
                self._system, f"{self._folder}/{uuid.uuid4().hex}.parquet"
            ) as file:
                pq.write_table(pa.table(part), file)
        return part
