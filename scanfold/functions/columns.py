"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    col,
    explode,
    length,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

ColumnOrName = Column | str

WHITESPACE = " \t\r\n"
UNKNOWN = "unknown"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once no matter how often ``func`` references it."""
    return transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``value`` so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines projected expressions into each filter, but never inlines a generator.
    """
    return explode(F.array(value))


def running(
    values: ColumnOrName, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array; by default, its cumulative sums.

    The offset doubles on each pass (Hillis-Steele), since appending one result at a time would take quadratic time.
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(column(values), scan)


def strip(text: ColumnOrName) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def coalesce_unknown(name: str) -> Column:
    """Replace nulls in the named string column with ``unknown``."""
    return coalesce(name, lit(UNKNOWN)).alias(name)


def join_sorted_numbers(numbers: ColumnOrName) -> Column:
    """Format an array of numbers as a comma-separated string in ascending order."""
    return array_join(sort_array(numbers).cast("array<string>"), ",")


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
