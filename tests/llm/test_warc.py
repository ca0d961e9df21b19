"""WARC archives round-trip for any split size, including payloads that look like WARC records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from scanfold.llm import queries, warc, warc_format
from scanfold.llm.warc import read_archives, write_archives
from scanfold.llm.warc_format import PageMetadata, build_record
from tests.builders import write_files
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpus import prose, table, with_conflicting_columns

WARC_DATE = datetime(2025, 1, 2, tzinfo=UTC)


def record(payload):
    return build_record(
        PageMetadata(1, "http://example.com/"), payload, None, "2025-01-02T00:00:00Z"
    )


# Synthetic payloads that contain nested WARC records or end exactly at a real record boundary.
NESTED_RECORDS_PAYLOAD = b"\r\n\r\n" + record(b"inner") * 6
BOUNDARY_ALIGNED_PAYLOAD = b"\r\n\r\n" + record(b"inner").removesuffix(b"\r\n\r\n")
PAGES = [
    (1, "http://example.com/a", "<p>é</p>"),
    (7, "http://example.com/b\r\nWARC-Type: evil", "<p>é</p>"),
    (3, None, "<p>é</p>"),
    (3, None, "<p>é</p>"),
    (None, "http://example.com/c", None),
    (5, "http://example.com/d", ""),
    (5, "http://example.com/d", ""),
    (8, "http://example.com/e", NESTED_RECORDS_PAYLOAD.decode()),
    (9, "http://example.com/f", prose(0, 200_000)),
]


def test_archived_pages_resolves_revisits_to_max_page_id(spark, tmp_path, as_at_scale):
    table(spark, PAGES, "page_id", "url", "html").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for (page_id, _, html), original_id in zip(
        PAGES, [7, None, 7, 7, 5, None, None, None, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    assert to_sorted_tuples(queries.archived_pages(spark, str(tmp_path))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("split_bytes", [701, len(record(b"")), 10**6])
def test_ignores_nested_records_for_any_split_size(spark, tmp_path, split_bytes):
    payloads = [
        b"",
        NESTED_RECORDS_PAYLOAD,
        BOUNDARY_ALIGNED_PAYLOAD,
        gzip.compress(record(b"inner")),
        b"last",
    ]
    (tmp_path / "plain one%20.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(payload), 0) for payload in payloads)
    )
    (tmp_path / "one-member.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, payloads)))
    )
    (tmp_path / "empty.warc").touch()
    assert to_sorted_tuples(
        read_archives(spark, str(tmp_path), split_bytes), "payload"
    ) == sorted(zip(payloads * 3))


def test_reads_hidden_archives_and_directories(spark, tmp_path):
    names = ["a.warc", "_b.warc", "_old/c.warc", ".d/.e.warc"]
    write_files(
        tmp_path, {name: record(name.encode()) for name in [*names, "f.warc.txt"]}
    )
    expected = sorted((f"file:{tmp_path}/{name}", name.encode()) for name in names)
    assert (
        to_sorted_tuples(read_archives(spark, str(tmp_path)), "path", "payload")
        == expected
    )


def test_streams_large_gzip_member_with_bounded_memory():
    def get_record_sizes(data):
        return [
            len(raw)
            for _, raw in warc._iter_gzip_records(
                lambda offset, size: data[offset : offset + size], 0, 1
            )
        ]

    record_bytes = record(b"x" * 100_000)
    compressed = gzip.compress(record_bytes * 1000 + b"rest", 1)
    tracemalloc.start()
    assert get_record_sizes(compressed) == [len(record_bytes)] * 1000 + [
        0
    ] and get_record_sizes(compressed[:-1]) == [0]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * 2**20


def test_reports_truncated_and_invalid_archives_as_damaged(spark, tmp_path):
    valid_record = record(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + record(NESTED_RECORDS_PAYLOAD)[:-9]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-3]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive")
    damaged = [
        ("damaged", offset)
        for offset in (0, len(valid_record), len(gzip.compress(valid_record)))
    ]
    records_df = read_archives(spark, str(tmp_path), 1500)
    assert to_sorted_tuples(records_df, "record_type", "offset") == sorted(
        [*damaged, ("response", 0), ("response", 0)]
    )


def test_write_skips_revisits_for_small_payloads_and_refuses_to_overwrite(
    spark, tmp_path
):
    pages_df = with_conflicting_columns(
        table(spark, PAGES, "page_id", "url", "html"), "page", "payload"
    )
    output_dir = f"{tmp_path}/out"
    assert write_archives(
        pages_df, output_dir, WARC_DATE, min_revisit_bytes=1, compress=False
    ) == len(PAGES)
    assert (
        to_sorted_tuples(read_archives(spark, output_dir), "record_type")
        == [("response",)] * 6 + [("revisit",)] * 3
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, WARC_DATE)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert (
        write_archives(
            table(spark, [], "page_id", "url", "html"), f"{tmp_path}/out", WARC_DATE
        )
        == 0
    )
    assert read_archives(spark, f"{tmp_path}/out").count() == 0
    table(spark, [], "page_id", "url", "html").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(record_bytes):
        if TaskContext.get().attemptNumber() == 0 and b"example.com/e" in record_bytes:
            raise ConnectionError("the executor was lost")
        return gzip.compress(record_bytes)

    monkeypatch.setattr(warc_format, "as_member", fail_on_first_attempt)
    assert write_archives(
        table(spark, PAGES, "page_id", "url", "html"), f"{tmp_path}/out", WARC_DATE
    ) == len(PAGES)
    assert all(file.name.endswith(".warc.gz") for file in (tmp_path / "out").iterdir())
    assert read_archives(spark, f"{tmp_path}/out").count() == len(PAGES)
