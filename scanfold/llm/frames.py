"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    lower,
    named_struct,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from scanfold.functions.columns import ColumnOrName, evaluate_once


def row_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``text``, so that ids need not be unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Add each document's ``key`` and nest its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), evaluate_once(row_key()).alias("key"))


def unwrap_row(wrapped_df: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. The given ``columns`` replace fields of the same name or are appended."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(
            fields
            | {name.lower(): value.alias(name) for name, value in columns.items()}
        ).values()
    )


def normalized_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[a-z\p{L}\p{N}\p{M}]+"), 0
    )


def record(**fields: Column) -> Column:
    """Build a struct that keeps its field names inside lambdas, where Spark may drop aliases."""
    return named_struct(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from a nested value, such as a small model. Spark parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by hash, so the result is independent of partitioning and row order."""
    row_hash = xxhash64(*df.columns)
    sampled = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * size)
    return sampled.distinct().orderBy(row_hash).limit(size)


def bounded_sample_per_label(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Like ``bounded_sample``, but stratified equally over the low-cardinality column ``label_col``.

    Quota left unused by rare labels is redistributed to the others.
    """
    counts = df.groupBy(label_col).count().orderBy("count", label_col).collect()
    quotas = {}
    for i, (label, count) in enumerate(counts):
        quotas[label] = {
            "count": count,
            "quota": max(min(count, size // (len(counts) - i)), 1),
        }
        size -= quotas[label]["quota"]
    stratum = nested_literal(quotas, "map<string, struct<count: bigint, quota: int>>")[
        col(label_col)
    ]
    row_hash = xxhash64(*df.columns)
    sampled = df.filter(
        pmod(row_hash, stratum["count"]) < 2 * stratum["quota"]
    ).distinct()
    ranked = sampled.withColumn(
        "_rank", row_number().over(Window.partitionBy(label_col).orderBy(row_hash))
    )
    return ranked.filter(col("_rank") <= stratum["quota"]).drop("_rank")
