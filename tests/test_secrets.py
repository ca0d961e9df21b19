"""Tests for masking and detecting API keys. All keys and malformed inputs are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scanfold.functions import json_text
from scanfold.functions.credentials import redact_api_key, mask_api_key
from scanfold.operators.secrets import audit_credentials
from scanfold.queries.secrets import redact_credentials
from tests.builders import FAKE_API_KEY, at, corrupted_envelopes, receipt, table
from tests.comparing import parse_strict_json_object, read_table_rows, to_sorted_tuples

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["apiKey", "metadata", "x"]), children),
    max_leaves=8,
)


@given(st.text(), JSON_VALUES, JSON_VALUES, st.sampled_from([None, 2]))
def test_masking_changes_only_metadata_api_key(key, outer_value, inner_value, indent):
    def build_json(metadata_key):
        return json.dumps(
            {
                "a": outer_value,
                "metadata": {"b": inner_value, "apiKey": metadata_key},
                "apiKey": key,
            },
            indent=indent,
        )

    masked = mask_api_key(build_json(key), 15)
    assert masked == build_json(key[:15] + "..." if len(key) > 15 else "hidden")
    assert mask_api_key(masked, 15) == masked
    assert mask_api_key(build_json(key), 0) == build_json("hidden")


@pytest.mark.parametrize(
    "text",
    [
        None,
        "{}",
        '{"metadata": {"apiKey": null}}',
        '{"metadata": {}, "apiKey": "k"}',
        '{"metadata": [{"apiKey": "k"}]}',
        '[{"metadata": {"apiKey": "k"}}]',
        '{"metadata": {"apiKey": "k"}',
        '{"metadata": {"apiKey": "k"}} x',
        '{"metadata": {"apiKey": "k"}, "n": NaN}',
    ],
)
def test_text_without_maskable_key_is_unchanged(text):
    assert mask_api_key(text, 0) == text


def test_corrupted_envelope_is_masked_only_if_still_valid_json():
    for text in corrupted_envelopes(4000):
        metadata = (parse_strict_json_object(text) or {}).get("metadata")
        has_key = isinstance(metadata, dict) and metadata.get("apiKey") is not None
        assert (mask_api_key(text, 0) != text) == has_key, text


def test_escaped_duplicate_and_numeric_keys_are_masked():
    text = '{"metadata": {"api\\u004bey": "one", "apiKey": 1234}, "n": 1.50}'
    assert (
        mask_api_key(text, 0)
        == '{"metadata": {"api\\u004bey": "hidden", "apiKey": "hidden"}, "n": 1.50}'
    )


def test_redacted_logs_differ_only_in_api_keys(spark, data_dir):
    texts = {
        ("receipt", row["attempt_id"]): row["reply"]
        for row in read_table_rows(data_dir, "submit_receipts")
    }
    texts |= {
        ("response", row["seq"]): row["body"]
        for row in read_table_rows(data_dir, "poll_responses")
    }
    rows = to_sorted_tuples(redact_credentials(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(texts)
    for source, row_id, redacted, api_key in rows:
        original = parse_strict_json_object(texts[source, row_id]) or {}
        key = original.get("metadata", {}).get("apiKey")
        if key is None:
            assert (redacted, api_key) == (texts[source, row_id], None)
        else:
            assert api_key == (
                f"{key[:15]}..."
                if source == "response" and len(str(key)) > 15
                else "hidden"
            )
            assert json.loads(redacted) == original | {
                "metadata": original["metadata"] | {"apiKey": api_key}
            }


def test_audit_matches_keys_as_substrings_and_handles_no_keys(spark):
    files = table(
        spark,
        "result_files",
        [("/a.json", at(0), "xxabcabcdxx"), ("/b.json", at(0), "ab cd")],
    )
    replies = [
        json.dumps({"metadata": {"apiKey": key}})
        for key in ("abc", "cabcd", "dx", "zz")
    ]
    receipts = table(
        spark,
        "submit_receipts",
        [receipt(1, "/a.pdf", 1, reply=reply) for reply in replies],
    )
    assert to_sorted_tuples(audit_credentials(files, receipts)) == [
        ("/a.json", 3, False)
    ]
    assert to_sorted_tuples(audit_credentials(files, receipts.limit(0))) == []


def test_parser_and_redactor_agree_on_validity_of_fuzzed_json(spark):
    # These synthetic fragments try to close and reopen any wrapper that a parser may put around its input.
    fragments = [
        *'{}[],:" ',
        '"x":',
        '"items":',
        '"closed":true',
        "{}",
        "1",
        "null",
        "9" * 5000,
        ',"x":[1',
        "]}",
    ]
    prefix = json.dumps({"metadata": {"apiKey": FAKE_API_KEY}})[:-1]
    rng = random.Random(5)
    texts = [
        prefix
        + rng.choice(["}", ',"x":', ',"x":['])
        + "".join(rng.choices(fragments, k=rng.randrange(5)))
        for _ in range(5000)
    ]
    df = spark.createDataFrame(
        zip([*texts, f'{prefix},"n":{"9" * 5000}}}']), "text string"
    )
    validity_df = df.select(
        json_text.is_object("text"), redact_api_key("text") != col("text")
    )
    assert set(map(tuple, validity_df.collect())) == {(False, False), (True, True)}
    assert tuple(validity_df.tail(1)[0]) == (True, True)


@pytest.mark.parametrize("depth", [0, 3, 1100, 100_000])
def test_masks_only_metadata_api_key_at_any_nesting_depth(depth):
    def build_json(key):
        nested = '[{"metadata":' * depth + '{"apiKey": "elsewhere"}' + "}]" * depth
        return f'{{"x":{nested},"metadata":{{"y":{nested},"\\u0061piKey":"{key}"}},"apiKey":"top"}}'

    assert mask_api_key(build_json(FAKE_API_KEY), 15) == build_json(
        f"{FAKE_API_KEY[:15]}..."
    )
    malformed = build_json(FAKE_API_KEY).replace('"elsewhere"}', '"elsewhere"]', 1)
    assert mask_api_key(malformed, 15) == malformed


@given(
    st.lists(
        st.sampled_from(
            [*"{}[],: 0-1.e", '"a"', '"a":', "[" * 6, "]" * 6, "null", '"\\x"', '"\n"']
        )
    )
)
def test_scanner_accepts_same_inputs_as_strict_parser(fragments):
    for prefix, suffix in [("", ""), ('[[{"a":[[[', "]]]}]]")]:
        text = (
            f'{{"metadata":{{"apiKey":"k"}},"x":{prefix}{"".join(fragments)}{suffix}}}'
        )
        assert (mask_api_key(text, 0) != text) == (
            parse_strict_json_object(text) is not None
        )
