"""Helpers for starting streaming queries and writing their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scanfold.session import new_scratch_folder
from scanfold.sources import storage
from scanfold.sources.tree import FileTree
from scanfold.sources.versioned import COMPACTION_FAN_IN, VersionedTable
from scanfold.sources.workspace import Workspace

COMPACT_EVERY = COMPACTION_FAN_IN

BatchWriter = Callable[[DataFrame, int], object]


def start(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` on each micro-batch, checkpointed under ``name``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint_path(workspace, name))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def batch_name(batch_id: int) -> str:
    """Return the name under which a micro-batch is committed to a table."""
    return f"batch-{batch_id}"


def make_idempotent_writer(
    table: VersionedTable, keys: Sequence[str] = (), fold: bool = True
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a writer that appends each micro-batch once, even if replayed, and returns the stored rows.

    With ``keys``, rows are upserts and should be read with ``table.latest``. Each append writes only the batch's
    own rows. Recent commits are periodically compacted to keep reads cheap; disable ``fold`` for data that is too
    large to rewrite.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if table.has_batch(batch_name(batch_id)):
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        stored_df = table.append(batch_df, batch_name(batch_id))
        if fold:
            table.fold(keys, COMPACT_EVERY)
        return stored_df

    return write_batch


def read_operator_state(
    workspace: Workspace, name: str, operator_name: str
) -> DataFrame | None:
    """Read an operator's ``key`` and ``value`` state rows as of the last committed batch, or None if there is none."""
    checkpoint, spark = _checkpoint_path(workspace, name), workspace.spark
    if not any(
        entry.name.isdigit()
        for entry in storage.entries(*storage.locate(f"{checkpoint}/commits"))
    ):
        return None
    if quote(checkpoint, safe="/:=@") != checkpoint:
        # Spark's state reader double-escapes such paths, so have the executors copy the checkpoint to scratch space.
        source_tree, checkpoint = FileTree(spark, checkpoint), new_scratch_folder(
            spark, "state"
        )
        FileTree(spark, checkpoint).write(source_tree.load(source_tree.list()))
    metadata = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .filter(col("operatorName") == operator_name)
        .first()
    )
    return (
        spark.read.format("statestore")
        .option("operatorId", metadata.operatorId)
        .load(checkpoint)
    )


def _checkpoint_path(workspace: Workspace, name: str) -> str:
    return workspace.folder(f"checkpoints/{name}")
