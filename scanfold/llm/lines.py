"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and disclaimers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from scanfold.functions.columns import evaluate_once
from scanfold.llm.frames import wrap_with_key, row_key, unwrap_row
from scanfold.operators.bloom import bloom_left_join, maybe_among
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return every row with repeated lines removed from ``text``, adding ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_chars``
    code points that appears in at least ``min_documents`` documents is kept only in the one with the highest
    ``doc_id``. All other lines keep their content and order, regardless of text length.

    A null or empty text counts as one empty line and is unchanged. Rows that share a ``doc_id`` count as one
    document, and all are returned; a null id sorts below all others. Other columns pass through, but existing
    ``n_lines`` and ``n_dropped`` columns are overwritten. Empty input gives empty output.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    docs_by_line = (
        lines.select("line_hash", "key.doc_id").distinct().groupBy("line_hash")
    )
    line_counts = docs_by_line.agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    repeated_lines = materialize(
        line_counts.filter(col("n_documents") >= min_documents).drop("n_documents")
    )
    dropped_positions = materialize(
        skew_lookup_join(
            maybe_among(lines, repeated_lines, ["line_hash"]),
            repeated_lines,
            ["line_hash"],
            "key",
            "inner",
        )
        .filter(~col("key.doc_id").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )
    joined = bloom_left_join(
        wrap_with_key(docs), dropped_positions, ["key"]
    ).withColumn("lines", _split_lines("row.text"))
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    return unwrap_row(
        joined,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=size("lines").cast("bigint"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    )


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and hash of every line of at least ``min_chars`` code points.

    The hash is 128 bits wide to avoid collisions across trillions of lines.
    """
    texts = docs.select(evaluate_once(row_key()).alias("key"), "text")
    lines = texts.select(
        "key", posexplode(_split_lines("text")).alias("position", "raw")
    )
    stripped = lines.select(
        "key",
        "position",
        evaluate_once(btrim("raw", lit(string.whitespace))).alias("line"),
    )
    long_lines = stripped.select(
        "*", evaluate_once(length("line")).alias("n_chars")
    ).filter(col("n_chars") >= min_chars)
    # For pure ASCII, lower() is equivalent to translate() and much faster.
    lowercased = when(col("n_chars") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return long_lines.select(
        "key",
        "position",
        unhex(substring(sha2(lowercased, 256), 1, 32)).alias("line_hash"),
    )
