"""A file system that simulates permission errors on selected paths, since the superuser bypasses permission bits."""

from __future__ import annotations

import errno
from dataclasses import dataclass
from pathlib import Path

from pyarrow import fs


@dataclass(frozen=True)
class RestrictedTreeOpener:
    """Opens a file tree that denies listing or reading the ``locked`` names and logs every permitted access."""

    log: Path
    locked: tuple[str, ...] = ()

    def __call__(self, root: str) -> tuple[fs.FileSystem, str]:
        parent_dir, _, root_name = root.removeprefix("file:").rpartition("/")
        opener = self

        class RestrictedFileSystem(fs.SubTreeFileSystem):
            def get_file_info(self, paths_or_selector):
                if isinstance(paths_or_selector, fs.FileSelector):
                    opener.admit(paths_or_selector.base_dir.removeprefix(root_name))
                return super().get_file_info(paths_or_selector)

            def open_input_stream(self, path, compression=None):
                opener.admit(path.removeprefix(root_name))
                return super().open_input_stream(path, compression)

        return RestrictedFileSystem(parent_dir, fs.LocalFileSystem()), root_name

    def admit(self, path: str) -> None:
        if set(path.split("/")) & set(self.locked):
            raise PermissionError(errno.EACCES, "locked for the test", path)
        with self.log.open("a") as log:
            log.write(f"{path}\n")

    def opened(self) -> set[str]:
        return set(self.log.read_text().splitlines())
