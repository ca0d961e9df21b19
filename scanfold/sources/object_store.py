"""Paginated, parallel listing of very large object store folders.

Arrow only returns a folder's listing all at once, but the stores themselves list in lexicographic order and can start
after any name. Each task therefore lists a bounded number of entries and splits the remainder into name ranges, which
other tasks process the same way.
"""

from __future__ import annotations

import errno
import importlib
import itertools
import logging
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from http import HTTPStatus
from typing import Any, NamedTuple

from scanfold.sources.storage import FileEntry

log = logging.getLogger(__name__)

PAGE_SIZE = 1_000
MOST_CUTS = 100

_LAST_CHARACTER = "\U0010ffff"

# Takes a folder, a start-after name and a page size, and lazily yields the entries after that name in code point order.
# Subfolder names end with a slash.
Lister = Callable[[str, str, int], Iterator[FileEntry]]


class NameRange(NamedTuple):
    """A range of names from ``after`` (exclusive) to ``until`` (inclusive), unbounded if ``until`` is None."""

    after: str = ""
    until: str | None = None

    def ends_before(self, name: str) -> bool:
        """Return whether ``name`` is past the range's upper bound."""
        return self.until is not None and self.until < name


@dataclass(frozen=True)
class S3Lister:
    """A ``Lister`` for ``BUCKET/PREFIX`` folders, backed by a boto3 ``client`` for S3 or an S3-compatible store."""

    client: Any

    def __call__(self, folder: str, after: str, page_size: int) -> Iterator[FileEntry]:
        bucket, _, prefix = f"{folder.strip('/')}/".partition("/")
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "MaxKeys": page_size,
        }
        cursor = {"StartAfter": prefix + after} if after else {}
        while cursor is not None:
            page = self._fetch(request | cursor)
            folders = (item["Prefix"] for item in page.get("CommonPrefixes", ()))
            files = (
                (item["Key"], item["LastModified"], item["Size"])
                for item in page.get("Contents", ())
            )
            yield from _merge_page_entries(folders, files, prefix, after)
            cursor = (
                {"ContinuationToken": page["NextContinuationToken"]}
                if page.get("IsTruncated")
                else None
            )

    def _fetch(self, request: dict) -> dict:
        try:
            return self.client.list_objects_v2(**request)
        except self.client.exceptions.ClientError as exc:
            if exc.response["Error"]["Code"] != "AccessDenied":
                raise
            raise PermissionError(errno.EACCES, str(exc)) from exc


@dataclass(frozen=True)
class GcsLister:
    """A ``Lister`` for ``BUCKET/PREFIX`` folders, backed by a Google Cloud Storage ``client``."""

    client: Any

    def __call__(self, folder: str, after: str, page_size: int) -> Iterator[FileEntry]:
        bucket, _, prefix = f"{folder.strip('/')}/".partition("/")
        request = {
            "prefix": prefix,
            "delimiter": "/",
            "start_offset": prefix + after,
            "page_size": page_size,
        }
        try:
            for page in self.client.list_blobs(bucket, **request).pages:
                files = ((blob.name, blob.updated, blob.size) for blob in page)
                yield from _merge_page_entries(page.prefixes, files, prefix, after)
        except Exception as exc:
            if getattr(exc, "code", None) != HTTPStatus.FORBIDDEN:
                raise
            raise PermissionError(errno.EACCES, str(exc)) from exc


# Maps each URI scheme to the optional client library used for paginated listing and a factory for its lister.
_LIBRARIES = {
    **dict.fromkeys(
        ["s3", "s3a", "s3n"], ("boto3", lambda library: S3Lister(library.client("s3")))
    ),
    **dict.fromkeys(
        ["gs", "gcs"],
        ("google.cloud.storage", lambda library: GcsLister(library.Client())),
    ),
}


def default_lister(root: str) -> Lister | None:
    """Create a lister with default credentials for an S3 or GCS root, or return None if none is available."""
    if (scheme := root.partition(":")[0]) not in _LIBRARIES:
        return None
    module_name, create_lister = _LIBRARIES[scheme]
    try:
        library = importlib.import_module(module_name)
    except ModuleNotFoundError:
        log.warning(
            "%s isn't installed, so each folder of %s is listed whole by one task",
            module_name,
            root,
        )
        return None
    return create_lister(library)


def list_range(
    lister: Lister, folder: str, names: NameRange, max_entries: int
) -> Iterator[FileEntry | NameRange]:
    """Yield the first ``max_entries`` entries of a range, then subranges that exactly cover the remainder."""
    entries = itertools.takewhile(
        lambda entry: not names.ends_before(entry.name),
        lister(folder, names.after, PAGE_SIZE),
    )
    first = last = ""
    for entry in itertools.islice(entries, max_entries):
        first, last = first or entry.name, entry.name
        yield entry
    if next(entries, None):
        split_points = itertools.islice(
            _find_split_points(lister, folder, first, NameRange(last, names.until)),
            MOST_CUTS,
        )
        yield from itertools.starmap(
            NameRange, itertools.pairwise([last, *split_points, names.until])
        )


def _merge_page_entries(
    folders: Iterable[str],
    files: Iterable[tuple[str, datetime, int]],
    prefix: str,
    after: str,
) -> list[FileEntry]:
    """Merge a page's subfolders and files by name, dropping the starting name or subfolder if the store repeats it."""
    entries = [FileEntry(key.removeprefix(prefix), is_folder=True) for key in folders]
    entries += [
        FileEntry(key.removeprefix(prefix), False, round(mtime.timestamp() * 1e6), size)
        for key, mtime, size in files
    ]
    return sorted(entry for entry in entries if entry.name > after)


def _find_split_points(
    lister: Lister, folder: str, first: str, remaining: NameRange
) -> Iterator[str]:
    """Yield ascending split points within ``remaining`` by skipping all names that share the current name's prefix.

    The prefix extends through the first character that differs from the previous name, initially ``first``. Steps
    therefore start at about the size of the range just listed and grow whenever an earlier character changes: from
    ``scan0199`` to ``scan02``, ... ``scan09``, ``scan1``, ... ``scan9``. This assumes no particular alphabet and
    never produces an empty range.
    """
    previous, name = first, remaining.after
    while True:
        prefix = name[: len(os.path.commonprefix([previous, name])) + 1]
        next_entry = next(lister(folder, max(name, prefix + _LAST_CHARACTER), 1), None)
        if (
            next_entry is None
            or next_entry.name == remaining.until
            or remaining.ends_before(next_entry.name)
        ):
            return
        previous, name = name, next_entry.name
        yield name
