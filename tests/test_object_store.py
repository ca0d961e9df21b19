"""Tests for paginated object store listing by key range. The bucket and its keys are synthetic."""

from __future__ import annotations

import bisect
import hashlib
import sys
from collections import Counter
from dataclasses import dataclass
from importlib.machinery import ModuleSpec
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import TaskContext

from scanfold.operators.documents import scan_documents
from scanfold.sources import object_store, tree
from scanfold.sources.object_store import (
    GcsLister,
    Lister,
    NameRange,
    S3Lister,
    default_lister,
    list_range,
)
from tests.builders import at, write_files
from tests.comparing import to_sorted_tuples


class ClientError(Exception):
    response, code = {"Error": {"Code": "AccessDenied"}}, 403


@dataclass
class ScriptedBucket:
    """Fake client that serves ``list_objects_v2`` from sorted keys and logs how many entries each task receives."""

    keys: list[str]
    log: Path | None = None
    exceptions = SimpleNamespace(ClientError=ClientError)

    def list_objects_v2(
        self, Bucket, Prefix, Delimiter, MaxKeys, StartAfter="", ContinuationToken=None
    ):
        if "held" in Prefix:
            raise ClientError
        offset = ContinuationToken or max(
            bisect.bisect(self.keys, StartAfter), bisect.bisect_left(self.keys, Prefix)
        )
        files, folders = [], {}
        while offset < len(self.keys) and (key := self.keys[offset]).startswith(Prefix):
            folder = key[: key.find(Delimiter, len(Prefix)) + 1]
            if folder not in folders and len(files) + len(folders) == MaxKeys:
                break
            if folder:
                folders[folder] = {"Prefix": folder}
            else:
                files.append(
                    {"Key": key, "Size": len(key), "LastModified": at(len(key))}
                )
            offset += 1
        if self.log:
            with self.log.open("a") as log:
                log.write(
                    f"{TaskContext.get().taskAttemptId()}\n"
                    * (len(files) + len(folders))
                )
        is_truncated = offset < len(self.keys) and self.keys[offset].startswith(Prefix)
        page = {"Contents": files, "CommonPrefixes": list(folders.values())}
        return page | {"IsTruncated": is_truncated, "NextContinuationToken": offset}

    def list_blobs(self, bucket, prefix, delimiter, start_offset, page_size):
        """Return the same pages as the GCS client would: lazily, with ``start_offset`` inclusive."""

        def iter_pages():
            response = {
                "IsTruncated": True,
                "NextContinuationToken": bisect.bisect_left(self.keys, start_offset),
            }
            while response["IsTruncated"]:
                response = self.list_objects_v2(
                    bucket,
                    prefix,
                    delimiter,
                    page_size,
                    "",
                    response["NextContinuationToken"],
                )
                blobs = (
                    dict(zip(("name", "size", "updated"), file.values()))
                    for file in response["Contents"]
                )
                page = BlobPage(SimpleNamespace(**blob) for blob in blobs)
                page.prefixes = tuple(
                    folder["Prefix"] for folder in response["CommonPrefixes"]
                )
                yield page

        return SimpleNamespace(pages=iter_pages())


class BlobPage(list):
    prefixes: tuple[str, ...]


def list_in_waves(
    keys: list[str], max_entries: int, lister_cls: type[Lister] = S3Lister
) -> tuple[list[str], int]:
    """Return the bucket's top-level names and the number of range-listing rounds needed to list them."""
    lister, ranges, names, n_rounds = (
        lister_cls(ScriptedBucket(sorted(keys))),
        [NameRange()],
        [],
        0,
    )
    while ranges:
        items = [
            item
            for name_range in ranges
            for item in list_range(lister, "bucket", name_range, max_entries)
        ]
        names += [item.name for item in items if not isinstance(item, NameRange)]
        ranges, n_rounds = [
            item for item in items if isinstance(item, NameRange)
        ], n_rounds + 1
    return sorted(names), n_rounds


@pytest.mark.parametrize("store", [S3Lister, GcsLister])
@given(
    st.sets(st.text("a/.0é\U0010ffff", min_size=1, max_size=5), max_size=120),
    st.integers(1, 5),
)
def test_ranges_cover_every_name_exactly_once(store, keys, max_entries):
    assert list_in_waves(list(keys), max_entries, store)[0] == sorted(
        {"".join(key.partition("/")[:2]) for key in keys}
    )


@pytest.mark.parametrize(
    "name",
    [
        lambda n: f"scan_2025-03_{n:07d}.pdf",
        str,
        lambda n: hashlib.md5(str(n).encode()).hexdigest(),
    ],
)
def test_number_of_listing_rounds_is_logarithmic(name):
    keys = [".hidden", *map(name, range(50_000))]
    names, n_rounds = list_in_waves(keys, 500)
    assert names == sorted(keys) and n_rounds <= 5


@pytest.mark.parametrize(("scheme", "store"), [("s3", S3Lister), ("gs", GcsLister)])
def test_large_folder_listing_is_split_across_tasks(
    spark, root, tmp_path, monkeypatch, scheme, store
):
    class NoListingFileSystem(fs.SubTreeFileSystem):
        def get_file_info(self, paths_or_selector):
            assert not isinstance(
                paths_or_selector, fs.FileSelector
            ), "a folder was listed whole"
            return super().get_file_info(paths_or_selector)

    monkeypatch.setattr(tree, "FILES_PER_FOLDER", 200)
    monkeypatch.setattr(object_store, "PAGE_SIZE", 50)
    documents = {"/inbox/scan 0042.pdf": b"42", "/inbox/scan 5000/_é.png": b""}
    paths = [*documents, *(f"/inbox/scan {number:04d}.txt" for number in range(8000))]
    edge_case_paths = ["/inbox/", "/held/a.pdf", "/inbox//b.pdf"]
    write_files(root / "bucket/top", documents)
    bucket = ScriptedBucket(
        sorted(f"top{path}" for path in paths + edge_case_paths), tmp_path / "sent"
    )
    file_tree = tree.FileTree(
        spark,
        f"{scheme}://bucket/top",
        locate=lambda _: (
            NoListingFileSystem(str(root), fs.LocalFileSystem()),
            "bucket/top",
        ),
        lister=lambda _: store(bucket),
    )
    expected = [(path, at(len(path) + 3), len(path) + 3, None) for path in paths]
    expected += [("/held/", None, None, "EACCES"), ("/inbox//", None, None, "EINVAL")]
    assert to_sorted_tuples(file_tree.list()) == sorted(expected)
    assert max(Counter(bucket.log.read_text().split()).values()) < len(paths) / 2
    assert (
        len(
            to_sorted_tuples(
                file_tree.list("/inbox", recursive=False).filter("list_error IS NULL")
            )
        )
        == len(paths) - 1
    )
    assert (
        dict(to_sorted_tuples(scan_documents(file_tree), "path", "content"))
        == documents
    )


def test_s3_roots_have_default_lister(monkeypatch):
    monkeypatch.setitem(
        sys.modules,
        "boto3",
        SimpleNamespace(client=str.upper, __spec__=ModuleSpec("boto3", None)),
    )
    assert (
        default_lister("s3a://bucket/top") == S3Lister("S3")
        and default_lister("file:/top") is None
    )


def test_gcs_roots_have_default_lister_or_warn_if_library_is_missing(
    monkeypatch, caplog
):
    monkeypatch.setitem(sys.modules, "google.cloud.storage", None)
    assert default_lister("gs://bucket/top") is None and "listed whole" in caplog.text
    monkeypatch.setitem(
        sys.modules, "google.cloud.storage", SimpleNamespace(Client=lambda: "client")
    )
    assert default_lister("gs://bucket/top") == GcsLister("client")
