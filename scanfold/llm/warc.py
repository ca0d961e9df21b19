"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file can't distinguish a real record from one embedded in a payload, such as a nested
archive. Each task therefore only lists *candidates*: offsets that look like a record start, each paired with the
offset of its successor. The real records form the chain that starts at offset 0. Pointer jumping resolves that
chain in a logarithmic number of steps, first within each split and then across splits.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scanfold.functions.columns import evaluate_once, total
from scanfold.llm import warc_format
from scanfold.llm.warc_format import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    PageMetadata,
    RangeReader,
)
from scanfold.operators.bloom import bloom_left_join, bloom_semi_join
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize
from scanfold.sources import storage
from scanfold.sources.tree import FileTree

DAMAGED = "damaged"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)
_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_TASK = 128 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> int:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the
    response record and the others become revisit records. Ties are broken by URL, and null ids sort lowest.
    Duplicate rows produce duplicate records. Null html becomes an empty payload and a null URL becomes
    ``about:blank``. Payloads may have any length and content. Other columns are ignored, and empty input produces
    an empty folder.

    Each task writes one file atomically, so a retried task only overwrites its own output.
    """
    folder = storage.as_uri(folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    filesystem, path = storage.locate(folder)
    filesystem.create_dir(path)

    payload = coalesce("html", lit("")).cast("binary")
    page = struct("page_id", make_valid_utf8("url").alias("url"))
    payloads = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        evaluate_once(xxhash64(payload)).alias("hash"),
    )
    large_payloads = payloads.where(length("payload") >= min_revisit_bytes)
    digests = materialize(
        large_payloads.select(
            "page", "hash", unhex(sha2("payload", 256)).alias("content")
        )
    )
    digest_groups = digests.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("n_pages")
    )
    duplicates = skew_lookup_join(
        digests,
        materialize(digest_groups.where("n_pages > 1")),
        ["content"],
        "page",
        "inner",
    )
    revisits = materialize(
        duplicates.where("page != original")
        .select("page", "hash", "original")
        .distinct()
    )

    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = functools.partial(
        _write_file, folder=folder, date=date, compress=compress
    )
    record_counts = bloom_left_join(payloads, revisits, ["page", "hash"]).mapInArrow(
        write_partition, "n_records long"
    )
    return record_counts.agg(total("n_records")).first()[0]


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 8 * 2**20
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files under ``folder``, in splits of ``split_bytes``.

    Each row has the file ``path``, the record's ``offset`` in that file, its ``record_type``, its ``headers`` keyed
    by lowercase name, its ``http_header`` if present, and its ``payload``. If the record chain breaks before the end
    of a file, a row of type ``damaged`` is emitted and the rest of the file is skipped. An unreadable subfolder also
    yields a ``damaged`` row. Hidden files and folders are included. Empty files and an empty folder yield no rows.
    """
    listing = (
        FileTree(spark, folder)
        .list()
        .withColumn("path", concat(lit(storage.as_uri(folder)), "path"))
    )
    unreadable = listing.where(col("list_error").isNotNull()).select(
        "path", lit(DAMAGED).alias("record_type")
    )
    archives = listing.where(
        col("path").rlike(r"\.warc(\.gz)?\z") & (col("listed_size") > 0)
    )
    files = archives.select("path", col("listed_size").alias("length"))
    splits_in_file = ceil(col("length") / split_bytes)
    n_splits, max_splits = files.agg(
        total(splits_in_file), F.max(splits_in_file)
    ).first()
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    n_tasks = max(
        min(n_splits, spark.sparkContext.defaultParallelism),
        n_splits * split_bytes // _BYTES_PER_TASK,
        1,
    )
    find_links = functools.partial(_find_split_links, split_bytes=split_bytes)
    links = splits.repartition(n_tasks).mapInArrow(
        find_links, "path string, start long, successor long"
    )
    split_offsets = _resolve_split_offsets(
        files.select("path", lit(0).cast("bigint").alias("start")),
        links,
        max_splits or 1,
    )
    read_partition = functools.partial(_read_splits, split_bytes=split_bytes)
    records = split_offsets.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.unionByName(unreadable, allowMissingColumns=True)


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc" + (
        ".gz" if compress else ""
    )
    n_records = 0
    with storage.whole_file(*storage.locate(f"{folder}/{filename}")) as stream:
        for batch in itertools.chain([first_batch], batches):
            pages, originals = batch["page"].to_pylist(), batch["original"].to_pylist()
            for page, payload, original in zip(pages, batch["payload"], originals):
                record = warc_format.build_record(
                    PageMetadata(**page),
                    payload.as_py(),
                    original and PageMetadata(**original),
                    date,
                )
                stream.write(warc_format.as_member(record) if compress else record)
            n_records += len(batch)
    yield pa.record_batch({"n_records": [n_records]})


def _resolve_split_offsets(
    resolved: DataFrame, links: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offset of the first real record in each split. Each iteration doubles the hops a link spans."""
    if max_splits == 1:
        return resolved
    links = materialize(links)
    entry_offsets = resolved.union(links.select("path", "successor")).distinct()
    # A chain can only enter a split at offset 0 or at another link's target, which leaves about one link per split.
    links = bloom_semi_join(links, entry_offsets, ["path", "start"])
    for _ in range((max_splits - 1).bit_length()):
        links = materialize(links)
        next_offsets = resolved.join(links, ["path", "start"]).select(
            "path", col("successor").alias("start")
        )
        resolved = materialize(resolved.union(next_offsets))
        two_hop_links = skew_lookup_join(
            links.toDF("path", "origin", "start"),
            links,
            ["path", "start"],
            "origin",
            "inner",
        )
        links = two_hop_links.select("path", col("origin").alias("start"), "successor")
    return resolved


@contextlib.contextmanager
def _open_split(path: str, start: int, end: int) -> Iterator[tuple[RangeReader, int]]:
    """Yield a range reader and the file size. The split is prefetched, and other ranges are read on demand."""
    filesystem, file_path = storage.locate(path)
    with filesystem.open_input_file(file_path) as file:
        file_size = file.size()

        def fetch(offset: int, size: int) -> bytes:
            return (
                file.read_at(min(size, file_size - offset), offset)
                if offset < file_size
                else b""
            )

        buffer = fetch(start, end - start)

        def read(offset: int, size: int) -> bytes:
            is_buffered = start <= offset and offset + size <= end
            return (
                buffer[offset - start : offset - start + size]
                if is_buffered
                else fetch(offset, size)
            )

        yield read, file_size


def _find_split_links(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Link each candidate whose chain exits its split to the first offset that the chain reaches in a later split."""
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        path = split["path"]
        start = split["start"]
        end = split["start"] + split_bytes
        starts, successors = np.array(
            [*_find_candidate_offsets(path, start, end), (end, end)], np.int64
        ).T
        while True:
            indices = np.minimum(np.searchsorted(starts, successors), len(starts) - 1)
            next_successors = np.where(
                starts[indices] == successors, successors[indices], successors
            )
            if np.array_equal(next_successors, successors):
                break
            successors = next_successors
        exits_split = (
            (starts < end) & (successors >= end) & (successors < split["length"])
        )
        yield pa.record_batch(
            {
                "path": pa.repeat(path, exits_split.sum()),
                "start": starts[exits_split],
                "successor": successors[exits_split],
            }
        )


def _find_candidate_offsets(
    path: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, successor)`` for each offset in the split where a complete record appears to start."""
    is_gzip = path.endswith(".gz")
    prefix, magic = (b"", GZIP_MAGIC) if is_gzip else (BLANK_LINE, PLAIN_MAGIC)
    find_end = warc_format.member_end if is_gzip else warc_format.plain_record_end
    scan_start = max(start - len(prefix), 0)
    scan_end = end + len(magic) - 1
    with _open_split(path, scan_start, scan_end) as (read, _):
        candidates = (
            scan_start + match.end() - len(magic)
            for match in re.finditer(
                prefix + magic, read(scan_start, scan_end - scan_start)
            )
        )
        for offset in sorted({*candidates, 0} if start == 0 else candidates):
            if successor := find_end(read, offset):
                yield offset, successor


def _read_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        end = (start // split_bytes + 1) * split_bytes
        with _open_split(path, start, end) as (read, file_size):
            iter_records = (
                _iter_gzip_records
                if path.endswith(".gz")
                else _iter_uncompressed_records
            )
            for offset, record in iter_records(read, start, min(end, file_size)):
                headers, http_header, payload = (
                    warc_format.parse_record(record) if record else (None, None, None)
                )
                record_type = headers.get("warc-type") if record else DAMAGED
                rows.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (path, offset, record_type, headers, http_header, payload),
                        )
                    )
                )
                n_bytes += len(record)
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_uncompressed_records(
    read: RangeReader, start: int | None, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, bytes)`` for each record from ``start`` to ``end``. Empty bytes mark a damaged record."""
    while start is not None and start < end:
        successor = warc_format.plain_record_end(read, start)
        yield start, read(start, successor - start) if successor else b""
        start = successor


def _iter_gzip_records(
    read: RangeReader, start: int | None, end: int
) -> Iterator[tuple[int, bytes]]:
    """Like ``_iter_uncompressed_records``, but for gzip members.

    Records in the same member share its offset, and only one record is held in memory at a time.
    """
    while start is not None and start < end:
        member = warc_format.GzipMember(read, start)
        position = 0
        # The checksum must pass before any record is emitted, so a member too large to buffer is decompressed twice.
        is_large = len(member.read(0, _BYTES_PER_BATCH)) == _BYTES_PER_BATCH
        successor = warc_format.member_end(read, start) if is_large else member.end
        while successor and (
            record_end := warc_format.plain_record_end(member.read, position)
        ):
            yield start, member.read(position, record_end - position)
            member.release(position := record_end)
        if not successor or member.read(position, 1):
            yield start, b""
        start = successor
