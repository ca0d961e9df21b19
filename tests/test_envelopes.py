"""Envelope parsing in Spark matches Python's strict JSON parser. The corrupted inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import lit

from scanfold.functions import envelopes, json_text, states
from scanfold.operators import results
from tests.builders import at, corrupted_envelopes, table
from tests.comparing import parse_strict_json_object, to_sorted_tuples

EDGE_CASE_ENVELOPES = [
    None,
    "",
    "{}",
    ' \r\n{"id": 1}\t',
    '{"id": 1} x',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}]}',
    '{"id": 1,}',
    '{"state":"completed"}],"x":[1',
    '{}],"items":[{"state":"completed"}',
    '{"state":"completed","x":[1',
    "{'id': 1}",
    '{"id": NaN}',
    '{"id": 01}',
    '{"id": "a\tb"}',
    '\ufeff{"id": 1}',
    '[{"id": 1}]',
    '{"id": 1, "id": 1, "fault": "x", "closed": false}',
    '{"other": {"id": tru}, "id": 1}',
    '{"response": {"result": {"RESULT": [1, nul]}}, "id": 1}',
    '{"response": "call back", "metadata": [], "id": 1}',
    '{"response": {"result": {"RESULT": {"a": [1]}, "METADATA": {"pagesProcessed": 3}}}}',
    '{"response": {"result": {"METADATA": {"pagesProcessed": "3"}, "RESULT": [{"a": 1, "a": 1}]}}}',
    '{"response": {"result": {"RESULT": [null, "x", "7", 7, "{}", {}, [1]]}}}',
]


def member(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def test_envelope_parsing_matches_strict_json_parser(spark):
    bodies_df = spark.createDataFrame(
        [(text,) for text in EDGE_CASE_ENVELOPES + corrupted_envelopes(4000)],
        "body string",
    )
    parsed_df = bodies_df.select(
        "body", json_text.is_object("body"), envelopes.envelope("body")
    )
    for body, is_object, parsed in parsed_df.collect():
        expected = parse_strict_json_object(body)
        assert is_object is (expected is not None), body
        assert (parsed is None) is (expected is None), body
        if parsed:
            records = member(expected, "response", "result", "RESULT")
            pages = member(expected, "response", "result", "METADATA", "pagesProcessed")
            assert (parsed.records and list(map(json.loads, parsed.records))) == (
                records if isinstance(records, list) else None
            ), body
            assert parsed.pages_processed == (
                pages if isinstance(pages, int) else None
            ), body


def test_audit_files_matches_audit_of_fully_parsed_results(spark):
    template = '{"state": %s, "response": {"result": {"METADATA": {"pagesProcessed": 5}, "RESULT": [%s]}}}'
    values = [
        "null",
        '""',
        '"7"',
        "7",
        "3.0",
        "1.5",
        "1.50",
        "1e400",
        '"NaN"',
        "true",
        "[2]",
        "[" * 1100 + "]" * 1100,
    ]
    records = [
        f'{{"OriginDocumentPage": {page}, "pid": {pid}}}'
        for page in values
        for pid in values
    ]
    records += [*values, f'{{"OriginDocumentPage": 2, "deep": {values[-1]}}}']
    bodies = [
        template % ('"Completed"', f'{record}, {{"OriginDocumentPage": 1, "pid": 15}}')
        for record in records
    ]
    bodies += [template % (state, "") for state in values] + [
        template % ("null", '{"pid": 1.5}, {"pid": 1.50}')
    ]
    files = [
        (f"/{i}.json", body)
        for i, body in enumerate(
            bodies + EDGE_CASE_ENVELOPES + corrupted_envelopes(2000)
        )
    ]
    files = spark.createDataFrame(files, "path string, body string")
    actual_df = results.audit_files(files)
    expected_df = results.audit_pages(results.parse_results(files))
    assert (
        actual_df.orderBy("result_path").collect()
        == expected_df.orderBy("result_path").collect()
    )


def parsed_results(spark, *records, members=""):
    """Return one parsed result per JSON string, using the string as the contents of its ``RESULT`` array."""
    template = '{%s"response": {"result": {"METADATA": {"pagesProcessed": 2.0}, "RESULT": [\n%s]}}}'
    files = [
        (f"/{i:05d}.json", at(0), template % (members, record))
        for i, record in enumerate(records)
    ]
    return results.parse_results(table(spark, "result_files", files))


def csv_rows(parsed_df):
    csv.field_size_limit(2**30)
    files = to_sorted_tuples(results.csv_files(parsed_df), "result_path", "content")
    return [
        row
        for _, content in files
        for row in csv.DictReader(io.StringIO(content.decode()))
    ]


def test_preserves_number_literals_in_records_fields_and_csv_cells(spark):
    def random_digits(max_length):
        return "".join(rng.choices("0001234599", k=rng.randint(1, max_length)))

    rng = random.Random(1)
    numbers = [
        "1e400",
        "-1E-400",
        "0.12345678901234567890123",
        "12345678.50",
        "1.0e+2",
        "-0.0",
        "9" * 40,
        "2e23",
    ]
    numbers += [
        f"{rng.choice(['', '-'])}{int(random_digits(9))}.{random_digits(10)}"
        for _ in range(3000)
    ]
    records = [
        f'{{"value":{number},"pid":{number},"box":[{number},"x",{{"1.5":"\\""}}]}}'
        for number in numbers
    ]
    parsed_df = parsed_results(spark, *records)
    flattened_rows = to_sorted_tuples(
        results.flatten_extractions(parsed_df), "result_path", "record", "pid"
    )
    assert [row[1:] for row in flattened_rows] == list(zip(records, numbers))
    cells = [
        (row["value"], row["box"].partition(",")[0]) for row in csv_rows(parsed_df)
    ]
    assert cells == [(number, f"[{number}") for number in numbers]


def test_preserves_mixed_type_elements_alongside_number_literals(spark):
    elements = [
        "1.50",
        '"1.50"',
        '"a\\"\\\\\\n"',
        '""',
        "null",
        "true",
        '["",1e5]',
        '{"a":"[1.50,\\"x"}',
        '"{}"',
    ]
    parsed_df = parsed_results(
        spark, ",\n ".join(elements), '"\\u007b}"', members='"id": 7.10, '
    )
    assert to_sorted_tuples(parsed_df, "job_id", "pages_processed", "records") == [
        ("7.10", 2, ['"{}"']),
        ("7.10", 2, elements),
    ]


@pytest.mark.parametrize("depth", [249, 498, 550, 3_000])
def test_parses_deeply_nested_values(spark, depth):
    nested = '[{"k\\\\":' * depth + '[1.50,"]\\""]' + "}]" * depth
    record = f'{{"deep":{nested},"label":"x"}}'
    for parsed_df in parsed_results(spark, record), parsed_results(
        spark, record, members=f'"other": {nested}, '
    ):
        assert to_sorted_tuples(
            parsed_df, "parse_status", "pages_processed", "records"
        ) == [("ok", 2, [record])]
    assert to_sorted_tuples(
        results.flatten_extractions(parsed_df), "label", "member_names"
    ) == [("x", "deep,label")]
    profile = to_sorted_tuples(
        results.extraction_key_profile(parsed_df), "member", "json_type"
    )
    assert (
        profile == [("deep", "array"), ("label", "string")]
        and csv_rows(parsed_df)[0]["deep"] == nested
    )


def test_type_mismatch_in_one_field_does_not_affect_others(spark):
    expected_by_record = {
        '{"OriginDocumentPage": "3", "label": 5, "confidence": 1, "pid": 7}': (
            None,
            "5",
            1.0,
            "7",
        ),
        '{"OriginDocumentPage": 3.0, "confidence": "NaN", "pid": ""}': (
            3,
            None,
            None,
            "",
        ),
        '{"OriginDocumentPage": 2147483648, "confidence": [1], "label": "x"}': (
            None,
            "x",
            None,
            None,
        ),
        '{"OriginDocumentPage": 2.5, "Label": "x"}': (None, None, None, None),
        '[{"label": "x"}]': (None, None, None, None),
    }
    df = spark.createDataFrame(
        [(text,) for text in expected_by_record], "record string"
    )
    assert (
        dict(df.select("record", envelopes.extraction("record")).collect())
        == expected_by_record
    )


def test_member_types_distinguishes_strings_from_other_json_types(spark):
    record = json.dumps(
        {
            "a": "7",
            "b": 7,
            "c": "null",
            "d": None,
            'e"\\': "[\\",
            "": [],
            "s": {},
            "t": "\\n" * 50_000,
        }
    )
    types = spark.range(1).select(json_text.member_types(lit(record))).first()[0]
    expected = [
        "string",
        "number",
        "string",
        "null",
        "string",
        "array",
        "object",
        "string",
    ]
    assert list(map(tuple, types)) == list(zip(json.loads(record), expected))


def test_only_recognised_responses_map_to_terminal_states(spark):
    cases = [
        (404, '{"state": "completed"}', "404error"),
        (500, '{"state": "completed"}', "completed"),
        (None, '{"state": "ERROR"}', "error"),
        (200, '{"State": "completed"}', "inprogress"),
        (200, '{"state": "completed "}', "inprogress"),
        (200, '{"state": 5}', "inprogress"),
        (200, '{"state": "completed", "cut', "inprogress"),
        (None, None, "inprogress"),
    ]
    df = spark.createDataFrame(cases, "http_status int, body string, state string")
    assert df.withColumn("state", states.classify_response()).collect() == cases
