"""Strict JSON parsing inside the JVM.

On its own, ``from_json`` accepts single quotes, ``NaN`` and trailing content after the first value. These functions
accept only exactly one valid JSON object, so that a truncated or concatenated file is not mistaken for a result.

The parser also re-serializes every value that it returns as JSON text. It reformats decimals as doubles, strips the
quotes from strings, and fails beyond 1,000 levels of nesting. Input that may be affected is parsed a second time
through ``protect_json``, which wraps the values at risk in marker strings that ``restored`` removes afterwards.
"""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    translate,
    when,
    zip_with,
)

from scanfold.functions.columns import ColumnOrName, column, let, running

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}

# Keys of the wrapper JSON. They are random so that input cannot close the wrapper and reopen it (JSON injection).
_ITEMS, _END = (f"n{secrets.token_hex(8)}" for _ in range(2))
# Markers that delimit protected text, and placeholders for its quotes and backslashes. Random for the same reason.
_OPEN, _CLOSE, _QUOTE, _BACKSLASH = (f"~{secrets.token_hex(8)}" for _ in range(4))
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_STRING_LITERAL = f'"({_STRING_CONTENT})"'
# Skips keys, string-valued members and integers, then captures a string array element or a non-integer number.
_NEXT_LOSSY_TOKEN = (
    rf'\G((?:[^":\d-]++|:(?:\s*+{_STRING})?+|{_STRING}(?=\s*+:)|-?\d++(?![.eE]))*+)'
    rf"(?:{_STRING_LITERAL}|(-?\d[-+.\deE]*+))"
)
# A decimal round-trips through a double unless it has an exponent, is long or tiny, or has a redundant trailing zero.
_REFORMATTED_NUMBER = r"\d(?:[eE](?<!\\u\w{2,4})[-+]?\d++\s*+[,\]}]|\.(?:(?<=\d{8}\.)|\d{9}|000|\d++(?<=\d0)))"
_MAX_NESTING_DEPTH = 500


def parse_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse the members listed in ``fields_ddl`` (struct DDL), or return null unless ``text`` is one valid object.

    A ``string`` field accepts any non-null value, as serialized by the parser. Any other field is null on a type
    mismatch, which does not affect the remaining fields.
    """

    def unwrap(parsed: Column) -> Column:
        # A corrupt record means either a syntax error or a type mismatch. Only then is a second parse needed.
        is_valid = _is_single_value(parsed) & (
            parsed["fault"].isNull() | is_object(text)
        )
        return when(is_valid, parsed[_ITEMS][0].dropFields(_END))

    return let(_parse_with_sentinel(text, fields_ddl), unwrap)


def parse_object_strict(text: ColumnOrName, fields_ddl: str) -> Column:
    """Like ``parse_object``, but also return null if a member has the wrong type or is too deep to serialize."""
    return let(
        _parse_with_sentinel(text, fields_ddl),
        lambda parsed: when(
            _is_single_value(parsed) & parsed["fault"].isNull(), parsed[_ITEMS][0]
        ),
    )


def is_object(text: ColumnOrName) -> Column:
    """Return whether ``text`` is exactly one valid JSON object. Never null."""
    return let(
        _parse_with_sentinel(text, ""),
        lambda parsed: _is_single_value(parsed) & parsed["fault"].isNull(),
    )


def get_member_text(text: ColumnOrName, *path: str) -> Column:
    """Return the member at ``path`` as text with its original number format; null if absent or not a valid object."""
    return let(
        _get_nested_field(parse_object(text, _schema_for_path(path)), path),
        lambda value: preserve_number_format(value, text, *path),
    )


def preserve_number_format(value: Column, text: ColumnOrName, *path: str) -> Column:
    """Restore the original number format in ``value``, the member text parsed from ``path`` of valid JSON ``text``."""
    reparsed = _get_nested_field(
        from_json(
            _add_markers(text), f"struct<{_schema_for_path(path)}>", STRICT_JSON_OPTIONS
        ),
        path,
    )
    return when(may_hold_a_decimal(value), _remove_markers(reparsed)).otherwise(value)


def may_hold_a_decimal(value: Column) -> Column:
    """Return false only if the parsed member text ``value`` contains no number that the parser reformats."""
    return value.contains(".") | value.contains("Infinity")


def members(text: ColumnOrName) -> Column:
    """Return the top-level members of valid JSON as a string map, preserving number format. Null for non-objects."""
    map_type = "map<string, string>"
    lossless = transform_values(
        from_json(protect_json(text), map_type, STRICT_JSON_OPTIONS),
        lambda _, value: restored(value),
    )
    return coalesce(
        when(
            ~may_reformat_numbers(text), from_json(text, map_type, STRICT_JSON_OPTIONS)
        ),
        lossless,
    )


def member_names(text: ColumnOrName) -> Column:
    """Return the distinct top-level keys of valid JSON, in order. Empty for non-objects."""
    return array_distinct(
        coalesce(
            json_object_keys(text),
            json_object_keys(_stringify_deep_values(text)),
            array(),
        )
    )


def member_types(text: ColumnOrName) -> Column:
    """Return one ``(member, json_type)`` pair for each distinct key of a valid JSON object."""
    # "7" and 7 are indistinguishable once parsed as text, so prefix every string and key with "s" first.
    prefixed = _limit_depth(regexp_replace(text, _STRING_LITERAL, '"s$1"'))

    def infer_types(member_map: Column) -> Column:
        return transform(
            array_distinct(map_keys(member_map)),
            lambda key: struct(
                substr(key, lit(2)).alias("member"),
                _infer_marked_type(member_map[key]).alias("json_type"),
            ),
        )

    return let(
        from_json(prefixed, "map<string, string>", STRICT_JSON_OPTIONS), infer_types
    )


def may_reformat_numbers(text: ColumnOrName) -> Column:
    """Return false only if the parser would serialize every number in an object or array unchanged."""
    return column(text).rlike(_REFORMATTED_NUMBER)


def protect_json(text: ColumnOrName) -> Column:
    """Encode valid JSON so that ``restored`` can recover its values losslessly after parsing."""
    return _limit_depth(_add_markers(text))


def restored(value: Column) -> Column:
    """Decode a member parsed from ``protect_json`` output back to text."""
    return _remove_markers(
        replace(replace(value, lit(_QUOTE), lit('"')), lit(_BACKSLASH), lit("\\"))
    )


def restored_element(value: Column) -> Column:
    """Decode an array element parsed from ``protect_json`` output to JSON text, quoting it if it is a string."""
    quoted = regexp_extract(to_json(array(restored(value))), r"(?s)\[(.*)]", 1)
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_OPEN + _CLOSE), quoted)
        .otherwise(restored(value))
    )


def _add_markers(text: ColumnOrName) -> Column:
    """Wrap each decimal in a marker string, and prefix each string array element with an empty marker pair."""
    return regexp_replace(text, _NEXT_LOSSY_TOKEN, f'$1"{_OPEN}$3{_CLOSE}$2"')


def _remove_markers(value: Column) -> Column:
    return regexp_replace(
        value, f'{_OPEN}{_CLOSE}|"?{_OPEN}(?!{_CLOSE})|{_CLOSE}"?', ""
    )


def _limit_depth(text: Column) -> Column:
    """Cap nesting if needed. ``json_object_keys`` detects this, as it fails at the same depth as the serializer."""
    return let(
        text,
        lambda json_str: when(
            json_object_keys(json_str).isNull(), _stringify_deep_values(json_str)
        ).otherwise(json_str),
    )


def _stringify_deep_values(text: ColumnOrName) -> Column:
    """Convert each array or object deeper than ``_MAX_NESTING_DEPTH`` to one marker string, by counting brackets."""

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def encode_token(token: Column, depth: Column) -> Column:
        escaped = replace(
            replace(token, lit('"'), lit(_QUOTE)), lit("\\"), lit(_BACKSLASH)
        )
        return (
            when(
                (depth == _MAX_NESTING_DEPTH + 1) & token.isin("[", "{"),
                concat(lit(f'"{_OPEN}'), token),
            )
            .when(
                (depth == _MAX_NESTING_DEPTH) & token.isin("]", "}"),
                concat(token, lit(f'{_CLOSE}"')),
            )
            .when(depth > _MAX_NESTING_DEPTH, translate(escaped, "\t\r\n", "   "))
            .otherwise(token)
        )

    tokens = regexp_extract_all(
        text, lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'), 0
    )
    return array_join(
        zip_with(tokens, running(transform(tokens, depth_delta)), encode_token), ""
    )


def _schema_for_path(path: tuple[str, ...]) -> str:
    return (
        f"`{path[0]}`: struct<{_schema_for_path(path[1:])}>"
        if path[1:]
        else f"`{path[0]}`: string"
    )


def _get_nested_field(parsed: Column, path: tuple[str, ...]) -> Column:
    return functools.reduce(lambda value, name: value[name], path, parsed)


def _infer_marked_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_with_sentinel(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse ``text`` as an array element followed by a sentinel, which forces the parser to consume all of it."""
    wrapped = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":true}}]}}'))
    element_ddl = ", ".join(filter(None, [fields_ddl, f"{_END}: boolean"]))
    return from_json(
        wrapped,
        f"{_ITEMS} array<struct<{element_ddl}>>, fault string",
        STRICT_JSON_OPTIONS,
    )


def _is_single_value(parsed: Column) -> Column:
    items = parsed[_ITEMS]
    return get(items, 0).isNotNull() & get(items, 1)[_END].isNotNull()
