"""Document discovery and upload preparation."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    base64,
    col,
    count_if,
    inline,
    lit,
    md5,
    octet_length,
    replace,
    struct,
    when,
)

from scanfold.functions import paths
from scanfold.functions.columns import total
from scanfold.functions.requests import RequestSettings, request_json
from scanfold.operators import logs
from scanfold.sources.tree import FileTree

DEFAULT_TYPES = ("pdf", "png", "jpg")

FileTypes = str | Sequence[str]


def normalize_types(types: FileTypes) -> list[str]:
    """Trim and deduplicate extensions given as a list or a string like ``"pdf, png"``. Case-sensitive."""
    raw_types = types.split(",") if isinstance(types, str) else types
    extensions = list(dict.fromkeys(name.strip() for name in raw_types if name.strip()))
    if not extensions:
        raise ValueError("at least one document type is required")
    return extensions


def is_document(types: FileTypes = DEFAULT_TYPES) -> Column:
    """Return whether ``path`` has one of the given extensions."""
    return functools.reduce(operator.or_, map(_has_extension, normalize_types(types)))


def select_documents(
    files: DataFrame, types: FileTypes = DEFAULT_TYPES, exclude: str | None = None
) -> DataFrame:
    """Filter to files with one of the given extensions, including empty and hidden files.

    Paths matching the regular expression ``exclude`` are dropped; for example, ``_dv[.]pdf$`` skips annotated copies.
    """
    documents = files.filter(is_document(types))
    return documents.filter(~col("path").rlike(exclude)) if exclude else documents


def scan_documents(
    tree: FileTree,
    folder: str = "/",
    types: FileTypes = DEFAULT_TYPES,
    exclude: str | None = None,
) -> DataFrame:
    """Recursively list and read all documents under ``folder``."""
    return tree.load(select_documents(tree.list(folder), types, exclude)).select(
        "path",
        paths.folder("path").alias("folder"),
        paths.stem("path").alias("stem"),
        paths.extension("path").alias("ext"),
        _content_size().alias("size_bytes"),
        "modified_at",
        "content",
    )


def count_by_type(files: DataFrame, types: FileTypes = DEFAULT_TYPES) -> DataFrame:
    """Return the file count and total listed size for each given type, with zeros for types that have no files."""
    counts = [
        struct(
            lit(name).alias("ext"),
            count_if(_has_extension(name)).alias("n_files"),
            total(when(_has_extension(name), col("listed_size"))).alias("listed_bytes"),
        )
        for name in normalize_types(types)
    ]
    return files.agg(array(*counts).alias("counts")).select(inline("counts"))


def upload_columns() -> dict[str, Column]:
    """Return the upload columns derived from ``content``. The payload is base64 without Spark's line breaks."""
    payload = replace(base64("content"), lit("\r\n"))
    return {
        "md5": md5("content"),
        "size_bytes": _content_size(),
        "payload_b64": payload,
    }


def fingerprint(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``md5``, ``size_bytes`` and ``payload_b64``."""
    return documents.withColumns(upload_columns()).drop("content")


def build_requests(
    documents: DataFrame, receipts: DataFrame, settings: RequestSettings
) -> DataFrame:
    """Build the request for each document, using the upload location from its latest receipt, if any."""
    data_keys = receipts.select(
        "attempt_id", "path", col("upload_location.fields.key").alias("data_key")
    )
    return (
        fingerprint(documents)
        .join(logs.latest_receipts(data_keys), "path", "left")
        .select(
            "path",
            paths.name("path").alias("doc_name"),
            paths.extension("path").alias("mime_type"),
            "size_bytes",
            "md5",
            "data_key",
            request_json(settings, "data_key").alias("request_json"),
        )
    )


def _has_extension(name: str) -> Column:
    return col("path").endswith(f".{name}")


def _content_size() -> Column:
    return octet_length("content").cast("bigint")
