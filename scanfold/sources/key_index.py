"""A persistent index of the keys a job has processed, supporting small lookups without a full scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from scanfold.operators.bloom import prefilter_by_keys
from scanfold.session import fits_broadcast
from scanfold.sources import storage
from scanfold.sources.versioned import VersionedTable

KEYS_PER_BUCKET = 500_000

_SCHEMA = "key string"
_COMPACTION_FAN_IN = 4


class KeyIndex:
    """An append-only set of string keys stored at ``location`` that stays consistent across crashes and replays.

    Each write is hash-partitioned into buckets of at most about ``keys_per_bucket`` keys, and writes are compacted
    into progressively larger segments. After n batches, a key can only be in one bucket of each of O(log n) segments,
    and a lookup opens just those. Buckets are sorted, so a lookup reads only the Parquet pages between its min and
    max key. For the paths of a new folder, that skips almost every page.
    """

    def __init__(
        self, spark: SparkSession, location: str, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> None:
        self._table = _BucketedTable(
            spark, location, _SCHEMA, keys_per_bucket=keys_per_bucket
        )

    def exists(self) -> bool:
        """Return whether any batch has been added."""
        return self._table.exists()

    def add(self, df: DataFrame, key: str, batch: str = "") -> None:
        """Index the ``key`` column of a materialized ``df``, which is read twice. Idempotent for a named ``batch``."""
        if not self._table.has_batch(batch):
            self._table.append(
                df.select(col(key).alias("key")).dropna().distinct(), batch
            )
        self._table.fold(at_once=_COMPACTION_FAN_IN)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is null or not in the index. The keys of ``df`` are read up to three times."""
        indexed_keys = self.buckets_of(df, key).withColumnRenamed("key", key)
        return df.join(
            (
                indexed_keys
                if fits_broadcast(indexed_keys)
                else prefilter_by_keys(indexed_keys, df, [key])
            ),
            key,
            "left_anti",
        )

    def buckets_of(self, df: DataFrame, key: str) -> DataFrame:
        """Read the buckets that the keys of ``df`` hash to, filtered to the min/max range of those keys."""
        segments = [
            (f"{folder}/{name}", n)
            for folder in self._table.folders()
            for name, n in _parts(folder).items()
        ]
        max_buckets = max((n_buckets for _, n_buckets in segments), default=1)
        # Collects at most one ID per bucket. Bucket counts are powers of two, so coarser IDs follow by modulo.
        finest_ids, min_key, max_key = df.agg(
            collect_set(_bucket_id(key, max_buckets)), F.min(key), F.max(key)
        ).first()
        bucket_paths = []
        for folder, n_buckets in segments:
            target_ids = {bucket_id % n_buckets for bucket_id in finest_ids}
            bucket_paths += [
                f"{folder}/{name}"
                for name, bucket_id in _parts(folder).items()
                if bucket_id in target_ids
            ]
        return (
            self._table.spark.read.schema(_SCHEMA)
            .parquet(*bucket_paths)
            .filter(col("key").between(min_key, max_key))
        )

    def obsolete(self) -> list[str]:
        """Return the folders superseded by compaction."""
        return self._table.obsolete()


@dataclass(frozen=True)
class _BucketedTable(VersionedTable):
    """A table whose writes are partitioned as ``buckets=N/bucket=B``, with one sorted file per bucket."""

    keys_per_bucket: int = KEYS_PER_BUCKET

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        n_buckets = 2 ** math.ceil(math.log2(max(df.count() / self.keys_per_bucket, 1)))
        bucketed_df = df.withColumns(
            {"buckets": lit(n_buckets), "bucket": _bucket_id("key", n_buckets)}
        )
        sorted_df = bucketed_df.repartitionById(
            n_buckets, "bucket"
        ).sortWithinPartitions("buckets", "bucket", "key")
        super()._save(sorted_df, folder, ["buckets", "bucket"])

    def _reader(self) -> DataFrameReader:
        return super()._reader().option("recursiveFileLookup", True)


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def _parts(folder: str) -> dict[str, int]:
    """Map each ``NAME=NUMBER`` partition subfolder to its partition value."""
    names = (entry.name for entry in storage.entries(*storage.locate(folder)))
    return {name: int(name.partition("=")[2]) for name in names if "=" in name}
