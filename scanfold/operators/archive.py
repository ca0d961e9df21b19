"""Shared helpers for the operators on archived extractions, results and reviews.

An extraction is keyed by ``(result_id, pos)``. The archive contains duplicate rows and is skewed: a single
bulk-scanned result can account for a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    from_json,
    isnan,
    lit,
    max_by,
    nanvl,
    shiftright,
    struct,
)

from scanfold.functions import json_text
from scanfold.operators.results import flatten_extractions
from scanfold.operators.skew import skew_lookup_join

EXTRACTION_KEY = ["result_id", "pos"]

_BLOCK_BITS = 12


def deduplicate_extractions(extractions: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct extractions with only the key and the given columns. NaN confidence becomes null."""
    cleaned = (
        extractions.withColumn("confidence", confidence())
        if "confidence" in columns
        else extractions
    )
    return cleaned.select(*EXTRACTION_KEY, *columns).distinct()


def partial_counts(extractions: DataFrame, *columns: str) -> DataFrame:
    """Return partial counts of distinct extractions per result and ``columns``. Sum ``n`` to get a group's total.

    Deduplicating first would shuffle every row. A bitmap of positions gives the same exact count
    and allows map-side aggregation before the shuffle.
    """
    buckets = extractions.groupBy(
        "result_id", *columns, position_bitmap_bucket().alias("word")
    )
    return buckets.agg(count_distinct_positions().alias("n")).drop("word")


def position_bitmap_bucket() -> Column:
    """Return the extraction's bitmap bucket. Each bucket covers 64 consecutive positions of a result."""
    return shiftright("pos", 6)


def count_distinct_positions() -> Column:
    """Count the distinct extractions in a group, which must lie within one result and ``position_bitmap_bucket``."""
    return bit_count(bit_or(expr("shiftleft(1L, int(pos & 63))"))).cast("bigint")


def confidence() -> Column:
    """Return the confidence with NaN replaced by null, because Spark sorts NaN above every number."""
    return nanvl("confidence", lit(None))


def is_confident(threshold: float) -> Column:
    """Check that the confidence is at least ``threshold`` and not NaN."""
    return (col("confidence") >= threshold) & ~isnan("confidence")


def has_valid_confidence() -> Column:
    """Check that the confidence is between 0 and 1, inclusive."""
    return col("confidence").between(0.0, 1.0)


def is_identifier() -> Column:
    """Check that the value contains a non-zero digit, which excludes placeholders such as ``N/A`` and ``0000000``."""
    return col("field_value").rlike("[1-9]")


def confidence_sort_key(*extra_columns: Column | str) -> Column:
    """Return a struct that sorts by confidence descending (nulls last), then by position ascending.

    The struct includes the ``pos`` field, followed by ``extra_columns``.
    """
    return struct(
        confidence().isNull().alias("unrated"),
        (-confidence()).alias("doubt"),
        "pos",
        *extra_columns,
    )


def position_salt() -> Column:
    """Return a salt for joins on ``result_id``. A typical result has one salt value, each covering up to 4,096 rows."""
    return shiftright("pos", _BLOCK_BITS)


def join_result_columns(
    extractions: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join extractions to ``results``, which must have one row per ``result_id``."""
    return skew_lookup_join(extractions, results, ["result_id"], position_salt(), how)


def join_review_verdicts(
    extractions: DataFrame,
    reviews: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Deduplicate extractions and join each to ``is_correct`` from its latest review with a non-null verdict."""
    latest_verdict = max_by("is_correct", struct("reviewed_at", "review_id"))
    verdicts = (
        reviews.filter(col("is_correct").isNotNull())
        .groupBy(*EXTRACTION_KEY)
        .agg(latest_verdict.alias("is_correct"))
    )
    # Deduplicate on the join key alone so that the join can reuse the same shuffle.
    deduplicated = (
        extractions.withColumn("confidence", confidence())
        .select(*EXTRACTION_KEY, *columns)
        .dropDuplicates(EXTRACTION_KEY)
    )
    return deduplicated.join(verdicts, EXTRACTION_KEY, how)


def extractions_from_results(results: DataFrame) -> DataFrame:
    """Flatten parsed result files into the archive's extraction schema, using the path as ``result_id``.

    This lets the page, encounter and quality operators run on results that aren't archived yet.
    """
    return flatten_extractions(results).select(
        col("result_path").alias("result_id"),
        "pos",
        "page",
        "label",
        "confidence",
        "pid",
        json_text.get_member_text("record", "value").alias("field_value"),
        from_json("record", "box array<int>", json_text.STRICT_JSON_OPTIONS)[
            "box"
        ].alias("box"),
    )
