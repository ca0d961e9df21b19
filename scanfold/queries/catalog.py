"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scanfold.queries import (
    documents,
    encounters,
    extractions,
    housekeeping,
    intake,
    ledger,
    monitoring,
    pages,
    pdfs,
    quality,
    results,
    secrets,
)

_TREE_QUERY_MODULES = (
    intake,
    documents,
    ledger,
    results,
    pdfs,
    housekeeping,
    secrets,
    monitoring,
)
_ARCHIVE_QUERY_MODULES = (extractions, pages, encounters, quality)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_TREE_QUERY_MODULES, *_ARCHIVE_QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
