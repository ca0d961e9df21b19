"""Temporary Spark session config overrides for tests."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Forces small inputs through the same code paths as large tables: no automatic broadcast joins, no partition
# coalescing, and a few dozen rows count as a hot key. The time zone has a large, fractional-hour UTC offset,
# which must not affect any result.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@contextlib.contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
