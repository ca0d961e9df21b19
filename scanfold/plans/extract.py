"""Run a custom extractor, such as a local model, over a corpus instead of calling the service."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    collect_list,
    get,
    lit,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from scanfold.functions.envelopes import DEFAULT_THRESHOLD
from scanfold.functions.requests import DEFAULT_MODEL
from scanfold.functions.states import UNREADABLE
from scanfold.operators import documents
from scanfold.session import materialize
from scanfold.sources.corpus import Corpus
from scanfold.sources.progress import (
    DEFAULT_CHECKPOINT_CALLS,
    RowProcessor,
    ProgressCheckpoint,
    append_with_checkpoints,
    recover_interrupted_run,
)
from scanfold.sources.versioned import VersionedTable

# The leading magic bytes of each supported format.
FILE_SIGNATURES = {"pdf": b"%PDF-", "png": b"\x89PNG", "jpg": b"\xff\xd8\xff"}

CALLED = "called"
COMPARED = "compared"
UNOPENED = "unopened"

_RESPONSE_COLUMNS = ("request_key", "status", "response", "error")
_STORED_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("path", *_RESPONSE_COLUMNS, "action", "stamp")
    ]
)


class ExtractionRequest(NamedTuple):
    """Extractor input for one document. If a response is lost, the call is retried with the same ``key``."""

    path: str
    content: bytes
    model: str
    threshold: float
    key: str


Extractor = Callable[[ExtractionRequest], str]


def detect_format(request: ExtractionRequest) -> str:
    """Detect a document's actual format. Use as an extractor to find misnamed and empty files before submission."""
    for format_name, signature in FILE_SIGNATURES.items():
        if request.content.startswith(signature):
            return format_name
    raise ValueError(f"the content is none of {', '.join(FILE_SIGNATURES)}")


def apply_extractor(
    corpus: Corpus,
    extractor: Extractor,
    responses_table: VersionedTable,
    types: documents.FileTypes = documents.DEFAULT_TYPES,
    model: str = DEFAULT_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    retry_errors: bool = False,
    batch_size: int | None = DEFAULT_CHECKPOINT_CALLS,
    verify_contents: bool = False,
) -> DataFrame:
    """Return a response for every document, calling ``extractor`` only for those not cached in ``responses_table``.

    Returns ``path``, ``request_key``, ``status``, ``response``, ``error`` and the ``action`` taken:

    - ``unopened``: the size, modification time and settings match a cached response. Set ``verify_contents`` to
      disable this shortcut if files can be edited without changing their size or modification time.
    - ``compared``: the file was read, and its content matches a cached response.
    - ``called``: the response is new. An exception becomes an error row, which is reused unless ``retry_errors``.
    - ``unreadable``: a file or folder couldn't be opened. This is also an error row, and is always retried.

    All calls run in one Spark job. Each task checkpoints its responses every ``batch_size`` documents or 30 seconds,
    so losing an executor or the driver repeats only the calls since then. With None, nothing is stored until the end.
    """
    recover_interrupted_run(responses_table)
    is_selected = documents.is_document(types)
    settings = (lit(model), lit(repr(float(threshold))))
    metadata_hash = _hash_columns(
        unix_micros("modified_at"), F.col("listed_size"), *settings
    )
    cache_key_cols = {
        "request_key": _hash_columns(F.col("path"), sha2("content", 256), *settings),
        "stamp": when(
            F.col("read_error").isNull() & F.col("modified_at").isNotNull(),
            metadata_hash,
        ),
    }

    def process_files(files_df: DataFrame) -> DataFrame:
        requests_df = files_df.withColumns(cache_key_cols)

        def call_extractor(checkpoint: ProgressCheckpoint) -> DataFrame:
            return checkpoint.call_for_each(
                requests_df, lambda: _call(extractor, model, threshold), _STORED_SCHEMA
            )

        return append_with_checkpoints(
            responses_table, call_extractor, batch_size, uuid.uuid4().hex
        ).drop("stamp")

    if not responses_table.exists():
        return process_files(corpus.scan(is_selected))

    listing = corpus.listing()
    files_with_history_df = listing.scan_files.filter(is_selected).join(
        _get_response_history(responses_table), "path", "left"
    )
    plan_df = materialize(
        _with_cached_responses(
            files_with_history_df,
            when(lit(not verify_contents), metadata_hash),
            retry_errors,
        )
    )
    is_cache_hit = F.col("standing").isNotNull()
    cache_misses_df = plan_df.filter(~is_cache_hit).drop("standing")
    requests_df = corpus.only(
        is_selected & _build_pruning_filter(cache_misses_df)
    ).load(cache_misses_df)
    if listing.locked_folders is not None:
        requests_df = requests_df.unionByName(
            listing.locked_folders.toDF("path", "read_error"), allowMissingColumns=True
        )
    cache_hits_df = (
        plan_df.filter(is_cache_hit)
        .select("path", "standing.*", lit(UNOPENED).alias("action"))
        .drop("stamp")
    )
    return process_files(requests_df).unionByName(cache_hits_df)


def _hash_columns(*cols: Column) -> Column:
    return sha2(to_json(array(*(col.cast("string") for col in cols))), 256)


def _get_response_history(responses_table: VersionedTable) -> DataFrame:
    """Collect each path's stored responses into ``earlier``, one per combination of content and settings."""
    latest_df = responses_table.latest(["request_key"])
    metadata_hash = (
        F.col("stamp")
        if "stamp" in latest_df.columns
        else lit(None).cast("string").alias("stamp")
    )
    return latest_df.groupBy("path").agg(
        collect_list(struct(*_RESPONSE_COLUMNS, metadata_hash)).alias("earlier")
    )


def _with_cached_responses(
    files_df: DataFrame, metadata_hash: Column, retry_errors: bool
) -> DataFrame:
    """Add each unchanged file's cached response as ``standing``. Other files keep their reusable ``earlier`` ones."""

    def is_reusable(response: Column) -> Column:
        return (response["status"] == "ok") | lit(not retry_errors)

    # If two versions of a file share a metadata hash, only reading the file can tell which one is current.
    matches = F.filter("earlier", lambda response: response["stamp"] == metadata_hash)
    cached_response = when(
        (array_size(matches) == 1) & is_reusable(get(matches, 0)), get(matches, 0)
    )
    reusable_responses = when(
        cached_response.isNull(), F.filter("earlier", is_reusable)
    )
    return files_df.withColumns(
        {"standing": cached_response, "earlier": reusable_responses}
    )


def _build_pruning_filter(files_df: DataFrame) -> Column:
    """Build a path and modification time predicate covering ``files_df``, so a packed corpus can skip row groups."""
    modified_micros = unix_micros("modified_at")
    min_path, max_path, min_modified_micros = files_df.agg(
        F.min("path"), F.max("path"), F.min(modified_micros)
    ).first()
    is_recent = F.col("modified_at").isNull() | (
        F.col("modified_at") >= timestamp_micros(lit(min_modified_micros or 0))
    )
    return F.col("path").between(min_path, max_path) & is_recent


def _call(extractor: Extractor, model: str, threshold: float) -> RowProcessor:
    def process_row(row: dict) -> dict:
        if row["read_error"]:
            return {
                "action": UNREADABLE,
                "status": "error",
                "error": f"{UNREADABLE}: {row['read_error']}",
            }
        for cached_response in row.get("earlier") or ():
            if cached_response["request_key"] == row["request_key"]:
                return cached_response | {"action": COMPARED, "stamp": row["stamp"]}
        try:
            response = extractor(
                ExtractionRequest(
                    row["path"], row["content"], model, threshold, row["request_key"]
                )
            )
            return {
                "action": CALLED,
                "status": "ok",
                "response": pa.scalar(response, pa.string()).as_py(),
            }
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()
            return {"action": CALLED, "status": "error", "error": error}

    return process_row
