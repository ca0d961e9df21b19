"""Streaming job that emits each incoming document that needs processing exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions import paths
from scanfold.operators import documents, planning
from scanfold.plans.recovery import exclude_quarantined
from scanfold.session import materialize, temporary_stages
from scanfold.sources.corpus import Corpus, PackedCorpus
from scanfold.sources.key_index import KeyIndex
from scanfold.sources.versioned import VersionedTable
from scanfold.sources.workspace import Workspace
from scanfold.streaming import sinks

_SCHEMA = "path string, md5 string, size_bytes bigint, reason string, read_error string"


def watch_documents(
    incoming_df: DataFrame,
    corpus: Corpus,
    workspace: Workspace,
    file_types: documents.FileTypes = documents.DEFAULT_TYPES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming document that is neither completed nor pending to ``new_documents``.

    A micro-batch looks for sidecars only in its own folders and reads only the documents it emits: from its
    ``content`` column if present, otherwise from the corpus. Unreadable documents are emitted with a
    ``read_error``. Each path is emitted once; the intake handles resubmitting failed and modified documents.

    Emitted paths are tracked in a ``KeyIndex``, and a micro-batch reads only the buckets for its own paths. Unlike
    streaming state, this avoids shuffling the incoming contents. Only the ledger entries and sidecars relevant to
    the batch are shuffled, regardless of backlog or folder size.
    """
    table = _table(workspace)
    emitted_index = KeyIndex(workspace.spark, workspace.folder("new_documents_index"))
    if table.exists() and not emitted_index.exists():
        emitted_index.add(table.read(), "path")
    fingerprint_cols = {
        name: documents.upload_columns()[name] for name in ("md5", "size_bytes")
    }

    @temporary_stages()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_paths_df = materialize(
            emitted_index.unseen(batch_df.select("path").distinct(), "path")
        )
        sidecars_df = corpus.results_in(
            new_paths_df.select(paths.folder("path").alias("folder"))
        )
        planned_df = planning.plan_small_batch(
            new_paths_df,
            exclude_quarantined(sidecars_df, workspace),
            workspace.ledger.entries(),
        )
        source = (
            PackedCorpus(batch_df, sidecars_df, corpus.tree)
            if "content" in batch_df.columns
            else corpus
        )
        loaded_df = source.load(
            materialize(planned_df), derived=fingerprint_cols
        ).dropDuplicates(["path"])
        stored_df = sinks.make_idempotent_writer(table)(
            loaded_df.select("path", *fingerprint_cols, "reason", "read_error"),
            batch_id,
        )
        # After a crash before this line, the replayed batch indexes the rows stored by the first attempt.
        emitted_index.add(stored_df, "path", sinks.batch_name(batch_id))

    return sinks.start(
        documents.select_documents(incoming_df, file_types),
        workspace,
        "new_documents",
        process_batch,
        interval,
    )


def new_documents(workspace: Workspace) -> DataFrame:
    """Return all documents emitted so far."""
    return _table(workspace).read()


def _table(workspace: Workspace) -> VersionedTable:
    return workspace.table("new_documents", _SCHEMA)
