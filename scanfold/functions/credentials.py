"""Masking of the API key that the service echoes in ``metadata.apiKey``.

Spark has no function to update a single member of a JSON string, and a regex replacement would also match
``apiKey`` at other paths. A small Arrow UDF therefore locates the member and replaces only its value, leaving
the rest of the response byte-for-byte unchanged.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from scanfold.functions import json_spans
from scanfold.functions.columns import ColumnOrName, column

# The placeholder for a redacted key, and the number of characters kept in a truncated key.
REDACTED_KEY = "hidden"
VISIBLE_PREFIX_LENGTH = 15


def redact_api_key(text: ColumnOrName) -> Column:
    """Replace the API key with ``hidden``. Used for receipts."""
    return _mask_api_key_column(text, visible=0)


def truncate_api_key(text: ColumnOrName) -> Column:
    """Truncate the API key to a prefix long enough to distinguish accounts. Used for results.

    Keys no longer than the prefix are fully redacted instead.
    """
    return _mask_api_key_column(text, visible=VISIBLE_PREFIX_LENGTH)


def is_masked(key: ColumnOrName) -> Column:
    """Check whether an extracted API key is null, redacted or truncated."""
    return column(key).isNull() | column(key).rlike(
        rf"(?s)^(?:{REDACTED_KEY}|.{{{VISIBLE_PREFIX_LENGTH}}}\.\.\.)\z"
    )


def mask_api_key(text: str | None, visible: int) -> str | None:
    """Mask the API key in a JSON string. Input that isn't a valid object with a non-null key is returned unchanged."""
    if not text or ("apiKey" not in text and "\\u" not in text):
        return text
    parts, prev_end = [], 0
    for start, end in json_spans.find_member_spans(text, "metadata", "apiKey"):
        if (key := text[start:end]) != "null":
            secret = json.loads(key) if key.startswith('"') else key
            parts += text[prev_end:start], json.dumps(
                f"{secret[:visible]}..." if 0 < visible < len(secret) else REDACTED_KEY
            )
            prev_end = end
    return "".join([*parts, text[prev_end:]])


def _mask_api_key_column(text: ColumnOrName, visible: int) -> Column:
    @arrow_udf(StringType())
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [mask_api_key(value.as_py(), visible) for value in texts], texts.type
        )

    return mask(text)
