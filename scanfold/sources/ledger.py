"""The ledger of pending jobs: one ``JOB_ID PATH`` text line per job whose result hasn't been stored yet."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

from scanfold.functions.columns import ColumnOrName, strip
from scanfold.sources import storage
from scanfold.sources.versioned import VersionedTable

_SCHEMA = "line string"


def ledger_line(job_id: ColumnOrName = "job_id", path: ColumnOrName = "path") -> Column:
    """Format a job as a ``JOB_ID PATH`` ledger line."""
    return concat(job_id, lit(" "), path)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file, or a folder of them, into the ``line`` column. A missing location yields no rows."""
    locations = [storage.as_uri(location)] if storage.exists(location) else []
    return spark.read.schema(_SCHEMA).text(locations, lineSep="\n")


def rebase_lines(lines: DataFrame, root: str) -> DataFrame:
    """Rewrite absolute paths in another tool's ledger relative to a tree's ``root``. Other lines are unchanged."""
    prefix = storage.as_uri(root).removeprefix("file:").rstrip("/")
    return lines.withColumn(
        "line", regexp_replace("line", rf"^([^ ]+ +){re.escape(prefix)}/", "$1/")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each non-blank ``line`` at its first space into ``job_id`` and ``path``.

    A line missing either field, such as one truncated by a crash, is flagged as ``rejected`` with both fields null.
    """
    fields = split("line", " ", 2)
    job_id = get(fields, 0)
    path = strip(get(fields, 1))
    is_valid = coalesce((job_id != "") & (path != ""), lit(False))
    return lines.filter(strip("line") != "").select(
        strip("line").alias("line"),
        when(is_valid, job_id).alias("job_id"),
        when(is_valid, path).alias("path"),
        (~is_valid).alias("rejected"),
    )


def ledger_entries(lines: DataFrame) -> DataFrame:
    """Return the distinct ``(job_id, path)`` pairs from a ledger's valid lines."""
    return (
        parse_lines(lines).filter(~col("rejected")).select("job_id", "path").distinct()
    )


class Ledger:
    """A ledger stored as text files in a folder. Writes are atomic: a crash leaves either the old or the new lines."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = VersionedTable(spark, location, _SCHEMA, format="text")

    def lines(self) -> DataFrame:
        """Return a snapshot of all lines, which is empty if the ledger has never been written."""
        return self._table.read()

    def entries(self) -> DataFrame:
        """Return the distinct pending ``(job_id, path)`` pairs."""
        return ledger_entries(self.lines())

    def rejected(self) -> DataFrame:
        """Return the malformed lines, ignoring blank ones."""
        return parse_lines(self.lines()).filter("rejected").select("line")

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name was ever added."""
        return self._table.has_batch(batch)

    def adopt(self, lines: DataFrame, batch: str = "adopted") -> None:
        """Import another ledger's lines unchanged. Repeating a ``batch`` is a no-op."""
        if not self.has_batch(batch):
            self._table.append(lines.select("line"), batch)
            self._table.fold()

    def append(self, entries: DataFrame, batch: str = "") -> None:
        """Add pending jobs. Idempotent for a named ``batch``, even after its jobs have been removed.

        Appending doesn't read earlier appends, and small appends are compacted to keep reads cheap too.
        """
        self.adopt(entries.select(ledger_line().alias("line")), batch)

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the ledger with ``entries``, which may be empty."""
        self._table.replace(entries.select(ledger_line().alias("line")))
