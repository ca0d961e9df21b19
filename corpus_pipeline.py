"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve the columns of ``docs``, including extra ones, and
every stage returns an empty DataFrame for empty input. Texts are never truncated.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from scanfold.functions.columns import evaluate_once
from scanfold.llm import decontamination, jaccard, languages, lines
from scanfold.llm.queries import build_packing_manifest, read_table
from scanfold.session import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one of the languages found in a labelled sample.

    Null texts and texts without letters are dropped. A null ``lang`` or ``source`` is treated as missing evidence,
    and duplicate rows are kept or dropped together. Ties between languages are broken alphabetically.
    """
    return languages.filter_by_language(docs, languages.fit_text_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for the modified texts.

    Documents reduced to whitespace are dropped. All others are kept, including duplicate rows and texts that were
    already null or empty. Rows tied for the highest id all keep the line.
    """
    cleaned_df = lines.drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    cleaned_df = cleaned_df.withColumn("text", evaluate_once(col("text")))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("rest.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    filtered_df = cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return filtered_df.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, plus all rows without words.

    Identical rows are deduplicated to one. A row with a null id is kept only if its group has no non-null id.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts never match. Each row is checked on its own text, regardless of its id.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence, including duplicate rows and rows with a null id.

    Null text is treated as empty. Equal-length chunks are interchangeable, so ties don't affect sequence utilization.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(functools.partial(stage, spark, docs, sf_dir))
    return docs
