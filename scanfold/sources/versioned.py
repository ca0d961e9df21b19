"""Versioned output tables with atomic commits.

Spark's ``overwrite`` deletes before it writes, and its ``append`` duplicates rows when a batch is replayed.
Here each write goes to a new numbered folder and becomes visible only once its commit marker exists::

    commit=1/   1.replace.
    commit=2/   2.append.batch-17
    commit=3/                         no marker: an interrupted write, which readers ignore
    checkpoint.json                   the most recently started commit and the table state before it
    batches/batch-17.json             points to this batch's marker, which exists if it was committed

The last two only avoid listing the markers, which keeps write cost independent of history length. A missing
checkpoint is rebuilt. Concurrent writers are not supported. Nothing is ever deleted; ``obsolete`` lists the folders
that can be expired.
"""

from __future__ import annotations

import functools
import itertools
import logging
import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from scanfold.sources import storage

log = logging.getLogger(__name__)

COMPACTION_FAN_IN = 16

_CHECKPOINT_FILE = "checkpoint.json"


class _Commit(NamedTuple):
    number: int
    # "append", "replace", or "foldN" for a compaction that supersedes earlier commits from version N onward.
    kind: str
    batch: str

    @property
    def marker(self) -> str:
        return f"{self.number}.{self.kind}.{quote(self.batch, safe='')}"


class _TableState(NamedTuple):
    """Inclusive ranges of live versions, the latest marker and batch name, and the highest allocated version."""

    runs: Sequence[Sequence[int]] = ()
    marker: str = ""
    batch: str = ""
    taken: int = 0

    @property
    def live(self) -> list[int]:
        return [
            version for first, last in self.runs for version in range(first, last + 1)
        ]

    def after(self, commit: _Commit) -> _TableState:
        replace_from = {"append": commit.number, "replace": 1}.get(commit.kind) or int(
            commit.kind.removeprefix("fold")
        )
        ranges = [
            (first, min(last, replace_from - 1))
            for first, last in self.runs
            if first < replace_from
        ]
        first = (
            ranges.pop()[0]
            if ranges and ranges[-1][1] == commit.number - 1
            else commit.number
        )
        max_version = max(self.taken, commit.number)
        return _TableState(
            [*ranges, (first, commit.number)],
            commit.marker,
            commit.batch or self.batch,
            max_version,
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored at ``location``. If ``schema`` is set, reads before the first commit return no rows."""

    spark: SparkSession
    location: str
    schema: str | None = None
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._state().runs)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name was ever committed."""
        return self._find(batch_name) is not None

    def last_batch(self) -> str | None:
        """Return the name of the latest named batch."""
        return self._state().batch or None

    def batches(self) -> list[str]:
        """Return the names of all committed batches, oldest first. This lists the full commit history."""
        return [commit.batch for commit in self._commits() if commit.batch]

    def folders(self) -> list[str]:
        """Return the data folders in the current snapshot."""
        return list(map(self._folder, self._state().live))

    def obsolete(self) -> list[str]:
        """Return the older data folders that the current snapshot doesn't reference."""
        live_versions = set(self._state().live)
        latest_version = max(live_versions, default=0)
        return [
            self._folder(version)
            for version in self._numbers()
            if version < latest_version and version not in live_versions
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        state = self._state()
        return self._scan(state.live, state.marker)

    def read_batches(self, *batch_names: str) -> DataFrame:
        """Read the rows appended by the named batches."""
        commits = sorted(filter(None, map(self._find, set(batch_names))))
        return self._scan(
            [commit.number for commit in commits], commits[-1].marker if commits else ""
        )

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating appends as upserts.

        Keys must be non-null and unique within a commit. Only the appended rows are aggregated; the oldest live
        commit, usually the largest, is just anti-joined against the changed keys.
        """
        state = self._state()
        return self._latest(state.live, state.marker, keys)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself. Return the stored rows."""
        return self._commit(df, "replace", "", partition_by)

    def append(self, df: DataFrame, batch_name: str = "") -> DataFrame:
        """Append ``df`` and return the stored rows. Appending a named batch is idempotent."""
        return (
            self.read_batches(batch_name)
            if self.has_batch(batch_name)
            else self._commit(df, "append", batch_name)
        )

    def compact(self, keys: Sequence[str] = ()) -> None:
        """Compact all live commits into one. For upserts, pass ``keys`` to keep the latest row per key."""
        self.replace(self.latest(keys))

    def fold(self, keys: Sequence[str] = (), at_once: int = COMPACTION_FAN_IN) -> None:
        """Run tiered compaction: merge the latest commits whenever ``at_once`` of them cover similar append counts.

        If called after each of n appends, this rewrites a row O(log n) times and leaves O(log n) folders to read.
        """
        while (
            len(versions := _get_newest_tier((state := self._state()).live, at_once))
            >= at_once
        ):
            self._commit(
                self._latest(versions, state.marker, keys), f"fold{versions[0]}", ""
            )

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        batch_name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        prev_state = self._state()
        commit = _Commit(prev_state.taken + 1, kind, batch_name)
        for commit_to_index in (
            [commit]
            if storage.exists(self._path(_CHECKPOINT_FILE))
            else [*self._commits(), commit]
        ):
            if commit_to_index.batch:
                storage.write_json(
                    self._pointer(commit_to_index.batch), commit_to_index
                )
        storage.write_json(self._path(_CHECKPOINT_FILE), [prev_state, commit])
        self._save(df, self._folder(commit.number), partition_by)
        storage.write_json(self._path(commit.marker), df.schema.jsonValue())
        log.debug("committed %s in %s", commit.marker, self.location)
        return self._scan([commit.number], commit.marker)

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        df.write.format(self.format).partitionBy(*partition_by).save(folder)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).option("lineSep", "\n")

    def _scan(
        self, versions: list[int], marker: str, numbered: bool = False
    ) -> DataFrame:
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.location}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self._reader().schema(
            StructType.fromJson(storage.read_json(self._path(marker)))
        )
        if numbered:
            reader = reader.option("basePath", storage.as_uri(self.location))
        return reader.load(list(map(self._folder, versions)))

    def _latest(
        self, versions: list[int], marker: str, keys: Sequence[str]
    ) -> DataFrame:
        if len(versions) < 2 or not keys:
            return self._scan(versions, marker)
        base_df = self._scan(versions[:1], marker)
        updates_df = self._scan(versions[1:], marker, numbered=True)
        unchanged_df = base_df.join(updates_df.select(*keys), list(keys), "left_anti")
        if len(versions) > 2:
            updates_df = updates_df.groupBy(*keys).agg(
                max_by(struct(*base_df.columns), "commit").alias("row")
            )
            updates_df = updates_df.select("row.*")
        return updates_df.select(*base_df.columns).unionByName(unchanged_df)

    def _state(self) -> _TableState:
        if (checkpoint := storage.read_json(self._path(_CHECKPOINT_FILE))) is None:
            return functools.reduce(
                _TableState.after,
                self._commits(),
                _TableState(taken=max(self._numbers(), default=0)),
            )
        prev_state = _TableState(*checkpoint[0])
        commit = _Commit(*checkpoint[1])
        return (
            prev_state.after(commit)
            if storage.exists(self._path(commit.marker))
            else prev_state._replace(taken=commit.number)
        )

    def _find(self, batch_name: str) -> _Commit | None:
        if not batch_name:
            return None
        if pointer := storage.read_json(self._pointer(batch_name)):
            return (
                commit
                if storage.exists(self._path((commit := _Commit(*pointer)).marker))
                else None
            )
        unindexed_commits = (
            [] if storage.exists(self._path(_CHECKPOINT_FILE)) else self._commits()
        )
        return next(
            (commit for commit in unindexed_commits if commit.batch == batch_name), None
        )

    def _commits(self) -> list[_Commit]:
        markers = self._matching(r"(\d+)\.(replace|append|fold\d+)\.(.*)")
        return sorted(
            _Commit(int(match[1]), match[2], unquote(match[3])) for match in markers
        )

    def _numbers(self) -> list[int]:
        return sorted(int(match[1]) for match in self._matching(r"commit=(\d+)"))

    def _matching(self, pattern: str) -> list[re.Match]:
        names = (entry.name for entry in storage.entries(*self._place))
        return [match for name in names if (match := re.fullmatch(pattern, name))]

    def _pointer(self, batch_name: str) -> storage.ResolvedPath:
        return self._path(f"batches/{quote(batch_name, safe='')}.json")

    def _path(self, name: str) -> storage.ResolvedPath:
        filesystem, path = self._place
        return filesystem, posixpath.join(path, name)

    @functools.cached_property
    def _place(self) -> storage.ResolvedPath:
        return storage.locate(self.location)

    def _folder(self, version: int) -> str:
        return f"{storage.as_uri(self.location)}/commit={version}"


def _get_newest_tier(live_versions: list[int], fan_in: int) -> list[int]:
    """Return the trailing versions in or below the latest one's tier, where tiers grow by powers of ``fan_in``."""

    def get_tier(n_writes: int) -> int:
        return 0 if n_writes < fan_in else 1 + get_tier(n_writes // fan_in)

    tiers = [
        get_tier(version - previous)
        for previous, version in itertools.pairwise([0, *live_versions])
    ]
    return live_versions[
        max(
            (index + 1 for index, tier in enumerate(tiers) if tier > tiers[-1]),
            default=0,
        ) :
    ]
