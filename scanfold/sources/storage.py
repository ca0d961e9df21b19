"""Single-file I/O on shared storage: a mounted path or an HDFS, S3, GCS or Azure URI."""

from __future__ import annotations

import contextlib
import json
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyarrow import NativeFile, fs

# A file system and a path within it.
ResolvedPath = tuple[fs.FileSystem, str]


class FileEntry(NamedTuple):
    """A file or folder. Modification time and size are set only for files whose metadata has been fetched."""

    name: str
    is_folder: bool
    modified_micros: int | None = None
    size: int | None = None


def as_uri(location: str) -> str:
    """Normalize a path to a URI with a scheme, so that Spark and Arrow resolve it to the same location."""
    if re.match(r"(?!file:)[a-z][a-z0-9]+:/", location):
        return location.rstrip("/")
    return f"file:{os.path.abspath(re.sub('^file:/*', '/', location))}"


def locate(location: str) -> ResolvedPath:
    """Resolve ``location`` to a file system and a path within it."""
    uri = as_uri(location)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def exists(location: str | ResolvedPath) -> bool:
    """Return whether a file or folder exists."""
    system, path = locate(location) if isinstance(location, str) else location
    return system.get_file_info(path).type != fs.FileType.NotFound


def stat_file(system: fs.FileSystem, path: str) -> FileEntry | None:
    """Return a file's metadata, or None if there is no such file. If permission is denied, report it as empty."""
    try:
        info = system.get_file_info(path)
    except PermissionError:
        return FileEntry(
            posixpath.basename(path), is_folder=False, modified_micros=0, size=0
        )
    return _to_file_entry(info) if info.is_file else None


def entries(
    system: fs.FileSystem, folder: str, n_described: int = 0
) -> Iterator[FileEntry]:
    """List one folder, including hidden and empty files.

    Mounted folders are listed lazily, regardless of size. Each file there needs a separate stat call, so metadata is
    fetched only for the first ``n_described`` entries. Other file systems return metadata as part of the listing.
    """
    if not isinstance(system, fs.LocalFileSystem):
        yield from map(
            _to_file_entry,
            system.get_file_info(fs.FileSelector(folder, allow_not_found=True)),
        )
        return
    with contextlib.suppress(FileNotFoundError), os.scandir(folder) as dir_entries:
        for index, dir_entry in enumerate(dir_entries):
            if (
                sanitized_name := dir_entry.name.encode(errors="replace").decode()
            ) != dir_entry.name:
                # DataFrames can't store non-UTF-8 names, so list the entry as an unreadable file.
                yield FileEntry(
                    sanitized_name, is_folder=False, modified_micros=0, size=0
                )
            elif dir_entry.is_dir(follow_symlinks=False):
                yield FileEntry(dir_entry.name, is_folder=True)
            elif index >= n_described:
                yield FileEntry(dir_entry.name, is_folder=False)
            elif entry := stat_file(system, dir_entry.path):
                yield entry


def read_file(system: fs.FileSystem, path: str) -> bytes:
    """Read a file's contents as bytes."""
    with system.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def write_file(system: fs.FileSystem, path: str, content: bytes) -> None:
    """Atomically create or replace a file using ``whole_file``."""
    with whole_file(system, path) as stream:
        stream.write(content)


def read_json(resolved_path: ResolvedPath) -> Any:
    """Parse a small JSON file, or return None if it doesn't exist."""
    return json.loads(read_file(*resolved_path)) if exists(resolved_path) else None


def write_json(resolved_path: ResolvedPath, value: object) -> None:
    """Atomically write a small value as JSON, creating the parent folder if needed."""
    system, path = resolved_path
    system.create_dir(posixpath.dirname(path))
    write_file(system, path, json.dumps(value).encode())


@contextlib.contextmanager
def whole_file(system: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Open a stream that atomically creates or replaces a file, so readers never see a partial write.

    On a mounted file system, a replaced file keeps its permissions.
    """
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.part")
    try:
        with system.open_output_stream(temp_path, compression=None) as stream:
            if isinstance(system, fs.LocalFileSystem) and os.path.isfile(path):
                shutil.copymode(path, temp_path)
            yield stream
        system.move(temp_path, path)
    except BaseException:
        with contextlib.suppress(OSError):
            system.delete_file(temp_path)
        raise


def _to_file_entry(info: fs.FileInfo) -> FileEntry:
    if not info.is_file:
        return FileEntry(info.base_name, is_folder=True)
    return FileEntry(
        info.base_name,
        is_folder=False,
        modified_micros=(info.mtime_ns or 0) // 1000,
        size=info.size,
    )
