"""Read exported CSV files, preserving each file's header and row order."""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scanfold.functions import csv_text, envelopes
from scanfold.sources.tree import FileTree

_COLUMNS = {
    "page": envelopes.PAGE_FIELD,
    "label": "label",
    "confidence": "confidence",
    "pid": "pid",
    "field_value": "value",
    "document_name": csv_text.DOCUMENT_COLUMN,
}
_NUMERIC_COLUMNS = (envelopes.PAGE_FIELD, "confidence")
_BATCH_ROWS = 10_000
# Parse with regexes because the csv module doesn't report whether a cell was quoted.
_LINE_PATTERN = re.compile(r'(?:[^"\n]++|"[^"]*+")*+\n')
_CELL_PATTERN = re.compile(r'((?:"[^"]*+")++|[^,\n]*+)[,\n]')


def read_csv_rows(
    tree: FileTree, files: DataFrame, path_col: str = "csv_path"
) -> DataFrame:
    """Return one row per CSV record of the files in ``path_col``, keeping the other columns of ``files``.

    Adds ``row_no``, the file's ``header`` and the cells ``page``, ``label``, ``confidence``, ``pid``,
    ``field_value`` and ``document_name``. Empty and missing cells are null. A quoted page or confidence
    is also null, since the original value was a string.
    """
    string_fields = [StructField(name, StringType()) for name in ("header", *_COLUMNS)]
    schema = StructType(
        [*files.schema, StructField("row_no", LongType()), *string_fields]
    )
    return (
        tree.load(files, path_col)
        .mapInArrow(_parse_csv_batches, schema)
        .withColumn("page", envelopes.page_number(col("page").try_cast("double")))
        .withColumn("confidence", col("confidence").try_cast("double"))
    )


def _parse_csv_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    to_string_array = functools.partial(pa.array, type=pa.string())
    for batch in batches:
        files = batch.drop_columns("content")
        parsed_rows = (
            (i, *row)
            for i, content in enumerate(batch["content"])
            for row in _rows(content.as_py())
        )
        while rows := list(itertools.islice(parsed_rows, _BATCH_ROWS)):
            file_indices, row_numbers, *string_cols = zip(*rows)
            yield pa.record_batch(
                [
                    *files.take(list(file_indices)).columns,
                    pa.array(row_numbers, pa.int64()),
                    *map(to_string_array, string_cols),
                ],
                names=[*files.column_names, "row_no", "header", *_COLUMNS],
            )


def _rows(content: bytes | None) -> Iterator[tuple]:
    lines = (
        _CELL_PATTERN.findall(line[0])
        for line in _LINE_PATTERN.finditer((content or b"").decode("utf-8", "replace"))
    )
    column_names = list(map(_unquote_cell, next(lines, [])))
    header = ",".join(column_names)
    parsers = [
        (name, str if name in _NUMERIC_COLUMNS else _unquote_cell)
        for name in _COLUMNS.values()
    ]
    for row_no, line in enumerate(lines, start=1):
        cells = dict(zip(column_names, line))
        yield row_no, header, *[
            parse(cells.get(name, "")) or None for name, parse in parsers
        ]


def _unquote_cell(cell: str) -> str:
    return cell[1:-1].replace('""', '"') if cell.startswith('"') else cell
