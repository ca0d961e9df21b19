"""Column expressions for parsing the extraction service's JSON responses.

A finished job's *envelope* looks like this; any member may be missing or have the wrong type::

    {"id": 7, "state": "completed", "metadata": {"apiKey": "..."},
     "response": {"processedDocument": {"name": "uploads/scan.pdf"},
                  "result": {"METADATA": {"pagesProcessed": 2},
                             "RESULT": [{"OriginDocumentPage": 1, "label": "surgeon",
                                         "confidence": 0.97, "pid": "001", "value": "..."}]}}}

Each element of ``RESULT`` is an *extraction*. Its JSON text is its *record*, and its ``pid`` identifies the
patient *encounter* that the service assigned it to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    forall,
    from_json,
    lit,
    named_struct,
    struct,
    transform,
    when,
)

from scanfold.functions import json_text, paths
from scanfold.functions.columns import ColumnOrName, column, let

PAGE_FIELD = "OriginDocumentPage"
# Minimum confidence for a field to be trusted, unless overridden for a run.
DEFAULT_THRESHOLD = 0.9

_ENVELOPE_SCHEMA = """
    id: string,
    state: string,
    metadata: struct<apiKey: string>,
    response: struct<
        processedDocument: struct<name: string>,
        result: struct<METADATA: struct<pagesProcessed: double>, RESULT: array<string>>>
"""
_PAGE_COUNT_SCHEMA = (
    "response: struct<result: struct<METADATA: struct<pagesProcessed: double>>>"
)
_SUMMARY_SCHEMA = f"""
    state: string,
    response: struct<result: struct<
        METADATA: struct<pagesProcessed: double>, RESULT: array<struct<{PAGE_FIELD}: double, pid: string>>>>
"""
_EXTRACTION_SCHEMA = f"{PAGE_FIELD} double, label string, confidence double, pid string"


def envelope(body: ColumnOrName) -> Column:
    """Parse an envelope in one pass; return null unless ``body`` is a single valid JSON object.

    The struct has ``job_id``, ``state``, ``api_key``, ``document_name``, ``pages_processed`` and
    ``records``, which is null unless ``RESULT`` is an array. Number formatting is preserved, and values may be nested
    to any depth. Envelopes that need special handling for either, or have a mistyped member, are reparsed on a slow path.
    """
    reparsed = from_json(
        json_text.protect_json(body),
        f"struct<{_ENVELOPE_SCHEMA}>",
        json_text.STRICT_JSON_OPTIONS,
    )
    page_count_struct = from_json(
        body, f"struct<{_PAGE_COUNT_SCHEMA}>", json_text.STRICT_JSON_OPTIONS
    )

    def parse_slow(parsed: Column) -> Column:
        records = transform(
            parsed["response"]["result"]["RESULT"], json_text.restored_element
        )
        return _build_envelope_struct(
            parsed, json_text.restored, page_count_struct, records
        )

    def parse_with_fallback(parsed: Column) -> Column:
        records = parsed["response"]["result"]["RESULT"]
        # Parsing strips the quotes from string elements, so one starting with a brace would be mistaken for an object.
        has_brace_string = column(body).contains('"{') | column(body).contains(
            '"\\u007'
        )
        has_only_objects = records.isNull() | (
            ~has_brace_string & forall(records, lambda text: text.startswith("{"))
        )
        use_fast_path = (
            parsed.isNotNull()
            & has_only_objects
            & ~json_text.may_reformat_numbers(body)
        )
        is_valid = parsed.isNotNull() | json_text.is_object(body)
        return when(
            use_fast_path, _build_envelope_struct(parsed, column, parsed, records)
        ).when(is_valid, let(reparsed, parse_slow))

    return let(
        json_text.parse_object_strict(body, _ENVELOPE_SCHEMA), parse_with_fallback
    )


def parse_summary(body: ColumnOrName) -> Column:
    """Parse only page and encounter data, matching ``envelope`` and ``extraction`` at a fraction of their cost.

    The struct has ``state``, ``pages_processed`` and ``records``, each record reduced to its ``page`` and ``pid``.
    Records are serialized and reparsed only if a member is mistyped or may be a reformatted number.
    """

    def build_summary(state: Column, n_pages: Column, records: Column) -> Column:
        return struct(
            state.alias("state"),
            n_pages.alias("pages_processed"),
            records.alias("records"),
        )

    def build_record(page: Column, pid: Column) -> Column:
        return named_struct(lit("page"), page, lit("pid"), pid)

    def parse_slow(full_envelope: Column) -> Column:
        fields = transform(full_envelope["records"], extraction)
        records = transform(
            fields, lambda field: build_record(field["page"], field["pid"])
        )
        return when(
            full_envelope.isNotNull(),
            build_summary(
                full_envelope["state"], full_envelope["pages_processed"], records
            ),
        )

    def parse_fast(parsed: Column) -> Column:
        result = parsed["response"]["result"]
        records = transform(
            result["RESULT"],
            lambda field: build_record(page_number(field[PAGE_FIELD]), field["pid"]),
        )
        needs_reparse = let(
            concat_ws(" ", parsed["state"], result["RESULT"]["pid"]),
            json_text.may_hold_a_decimal,
        )
        n_pages = page_number(result["METADATA"]["pagesProcessed"])
        return when(
            parsed.isNotNull() & ~needs_reparse,
            build_summary(parsed["state"], n_pages, records),
        )

    return coalesce(
        let(json_text.parse_object_strict(body, _SUMMARY_SCHEMA), parse_fast),
        let(envelope(body), parse_slow),
    )


def api_key(text: ColumnOrName) -> Column:
    """Extract ``metadata.apiKey`` from an envelope or a receipt's response."""
    return json_text.get_member_text(text, "metadata", "apiKey")


def pages_processed(body: ColumnOrName) -> Column:
    """Extract an envelope's page count without the cost of parsing its extractions."""
    result = json_text.parse_object(body, _PAGE_COUNT_SCHEMA)["response"]["result"]
    return let(result["METADATA"]["pagesProcessed"], page_number)


def parse_status(parsed: ColumnOrName) -> Column:
    """Classify a parsed envelope as ``malformed``, ``no_result``, ``empty`` or ``ok``."""
    records = column(parsed)["records"]
    return (
        when(column(parsed).isNull(), "malformed")
        .when(records.isNull(), "no_result")
        .when(array_size(records) == 0, "empty")
        .otherwise("ok")
    )


def extraction(record: ColumnOrName) -> Column:
    """Parse a record's ``page``, ``label``, ``confidence`` and ``pid``; each is null if missing or mistyped."""
    return let(
        from_json(record, _EXTRACTION_SCHEMA, json_text.STRICT_JSON_OPTIONS),
        lambda parsed: struct(
            page_number(parsed[PAGE_FIELD]).alias("page"),
            json_text.preserve_number_format(parsed["label"], record, "label").alias(
                "label"
            ),
            parsed["confidence"].alias("confidence"),
            json_text.preserve_number_format(parsed["pid"], record, "pid").alias("pid"),
        ),
    )


def raw_page_number(record: ColumnOrName) -> Column:
    """Extract a record's page as a double, including non-integer values; return null if it isn't numeric."""
    return from_json(record, f"{PAGE_FIELD} double", json_text.STRICT_JSON_OPTIONS)[
        PAGE_FIELD
    ]


def page_number(number: Column) -> Column:
    """Cast a page number or page count to int; return null unless it is an integer that fits in 32 bits."""
    return when(
        (number % 1 == 0) & number.between(-(2**31), 2**31 - 1), number.try_cast("int")
    )


def reading_order_key(fields: Column, position: Column) -> Column:
    """Build a sort key that orders extractions by page, label and descending confidence, each with nulls last."""
    return struct(
        fields["page"].isNull(),
        fields["page"],
        fields["label"].isNull(),
        fields["label"],
        fields["confidence"].isNull(),
        -fields["confidence"],
        position,
    )


def _build_envelope_struct(
    parsed: Column,
    decode: Callable[[Column], Column],
    page_count_struct: Column,
    records: Column,
) -> Column:
    fields = {
        "job_id": decode(parsed["id"]),
        "state": decode(parsed["state"]),
        "api_key": decode(parsed["metadata"]["apiKey"]),
        "document_name": paths.name(
            decode(parsed["response"]["processedDocument"]["name"])
        ),
        "pages_processed": let(
            page_count_struct["response"]["result"]["METADATA"]["pagesProcessed"],
            page_number,
        ),
        "records": records,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))
