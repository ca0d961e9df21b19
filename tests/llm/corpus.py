"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = "row key hash number digest node size place lines dropped matches found values _salt _slice a.b".split()


def prose(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], *columns: str) -> DataFrame:
    """Create a DataFrame with an id column followed by string columns, by default ``doc_id`` and ``text``."""
    id_col, *string_cols = columns or ("doc_id", "text")
    schema = pa.schema({id_col: pa.int64(), **dict.fromkeys(string_cols, pa.string())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns, plus a non-comparable map column."""
    conflicting_cols = (
        lit(name).alias(name) for name in (*_CONFLICTING_COLUMNS, *extra_names)
    )
    return df.select("*", *conflicting_cols, create_map(lit("a"), lit(1)).alias("tags"))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    actual = df.toArrow()
    assert len(set(actual.column_names)) == len(actual.column_names)
    assert all(set(actual[name].to_pylist()) == {name} for name in _CONFLICTING_COLUMNS)
