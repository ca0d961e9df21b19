"""Test that pseudonyms are format-preserving, valid, consistent for equal values and collision-free."""

from __future__ import annotations

import ipaddress
import re
import string
from datetime import date, datetime, timedelta

import pytest

from scanfold.llm import queries
from scanfold.llm.pseudonyms import pseudonymize
from tests.comparing import sort_rows, read_table_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_cipher import encrypt_digits, encrypt_text

# All PII and keys in this file are synthetic test data.
KEY = "made-up key"
PII_TYPES_BY_VALUE = {
    "Jane.Doe+x7@mail.example.com": "email",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "AT61 1904 3002 3457 3201": "iban",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "5500 0000 0000 0004": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "123-45-6789": "ssn",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "25/12/1980": "date",
    "1899-12-31": "date",
    "0001-01-01": "date",
    "31.12.9999": "date",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}
INVALID_PII_TEXT = "4111111111111112, DE88370400440532013000, 666-45-6789, 2023-02-29, 256.1.1.1, 1.2.3.4.5, x4111111111111111"
CONTEXT_TEMPLATES = (
    "{} BIC GKCCBEBB",
    "{} EUR 50",
    "paid 2024 {}",
    "{} 24 hours",
    "7 {} 0000 0000",
    "{0} {0} {0}",
)
NON_ASCII_EMAILS = ("иван@почта.ru", "Søren.Dvořák@例子.рф", "𠀀𠀁@x.org")
LONG_PHONE = "+49 1511 2345 67890"
SHORT_IP_ADDRESSES = [".".join(f"{i:04d}") for i in range(10_000)]
DATES = [str(date(1900, 1, 1) + timedelta(i)) for i in range(0, 73_170, 61)]
DATES += [
    str(date(year, month, 15))
    for year in (1, 2, 96, 97, 1582, 2101, 9912, 9999)
    for month in range(1, 13)
]
CHAR_CLASS_TABLE = str.maketrans(
    string.digits + string.ascii_letters, "9" * 10 + "a" * 26 + "A" * 26
)


@pytest.fixture(scope="module")
def changed(spark):
    texts = [
        *PII_TYPES_BY_VALUE,
        INVALID_PII_TEXT,
        "😀 " + ", é ".join(PII_TYPES_BY_VALUE) + ".",
        " ".join(SHORT_IP_ADDRESSES),
        ", ".join(DATES),
    ]
    texts += [
        *(
            template.format(value)
            for template in CONTEXT_TEMPLATES
            for value in PII_TYPES_BY_VALUE
        ),
        *NON_ASCII_EMAILS,
        LONG_PHONE,
    ]
    rows = pseudonymize(table(spark, enumerate(texts)), KEY).collect()
    return {texts[row.doc_id]: row for row in rows}


def bare(text):
    return re.sub(r"\W", "", text)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("value", PII_TYPES_BY_VALUE)
def test_pseudonym_is_different_valid_value_with_same_format(changed, value):
    pseudonym = changed[value].text
    pii_type = PII_TYPES_BY_VALUE[value]
    assert pseudonym != value and pseudonym.translate(
        CHAR_CLASS_TABLE
    ) == value.translate(CHAR_CLASS_TABLE)
    assert list(map(tuple, changed[value].spans)) == [(pii_type, 0, len(value))]
    assert pii_type != "card" or passes_luhn(bare(pseudonym))
    assert (
        pii_type != "iban"
        or int(
            "".join(str(int(char, 36)) for char in bare(pseudonym[4:] + pseudonym[:4]))
        )
        % 97
        == 1
    )
    assert pii_type != "ipv4" or ipaddress.ip_address(pseudonym)


def test_pseudonym_is_consistent_across_formats(changed):
    pseudonyms = {value: row.text for value, row in changed.items()}
    assert bare(pseudonyms["4111-1111-1111-1111"]) == pseudonyms["4111111111111111"]
    assert (
        bare(pseudonyms["DE89 3704 0044 0532 0130 00"])
        == pseudonyms["DE89370400440532013000"]
    )
    assert bare(pseudonyms["+1 (202) 555-0143"]) == "1" + bare(
        pseudonyms["202-555-0143"]
    )
    parsed_date = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{parsed_date:%d.%m.%Y}",
        f"{parsed_date:%m/%d/%Y}",
    )


def test_replaces_embedded_values_in_place(changed):
    row = changed["😀 " + ", é ".join(PII_TYPES_BY_VALUE) + "."]
    assert (
        row.text
        == "😀 "
        + ", é ".join(changed[value].text for value in PII_TYPES_BY_VALUE)
        + "."
    )
    assert [row.text[span.start :][: span.length] for span in row.spans] == [
        changed[value].text for value in PII_TYPES_BY_VALUE
    ]


@pytest.mark.parametrize("frame", CONTEXT_TEMPLATES)
def test_pseudonym_is_independent_of_surrounding_text(changed, frame):
    actual = [changed[frame.format(value)].text for value in PII_TYPES_BY_VALUE]
    assert actual == [frame.format(changed[value].text) for value in PII_TYPES_BY_VALUE]


def test_pseudonymizes_non_ascii_letters_and_all_digits_after_country_code(changed):
    cyrillic, mixed_script, non_bmp = (
        changed[value].text for value in NON_ASCII_EMAILS
    )
    assert re.fullmatch(r"(?!иван)[а-џ]{4}@(?!почта)[а-џ]{5}\.ru", cyrillic)
    assert (
        re.fullmatch(r"\w{5}\.\w{6}@(?!例子)[一-鿿]{2}\.рф", mixed_script)
        and "řá" not in mixed_script
    )
    assert re.fullmatch(r"(?!𠀀𠀁)[𠀀-𪛖]{2}@[a-z]\.org", non_bmp)
    assert re.fullmatch(r"\+49 (?!151)\d{4} \d{4} \d{5}", changed[LONG_PHONE].text)


def test_invalid_values_are_unchanged(changed):
    assert (changed[INVALID_PII_TEXT].text, changed[INVALID_PII_TEXT].spans) == (
        INVALID_PII_TEXT,
        [],
    )


def test_distinct_values_do_not_collide(changed):
    addresses = changed[" ".join(SHORT_IP_ADDRESSES)].text.split()
    assert sorted(addresses) == SHORT_IP_ADDRESSES
    assert sum(map(str.__eq__, addresses, SHORT_IP_ADDRESSES)) < 10
    assert len(
        set(map(date.fromisoformat, changed[", ".join(DATES)].text.split(", ")))
    ) == len(DATES)


def test_handles_edge_case_rows_conflicting_columns_and_different_key(spark, changed):
    long_text = prose(0, 200_000) + "@" + "a." * 50_000 + "1" * 50_000
    rows = [(None, None), (1, ""), (1, ""), (2, long_text), (3, "192.0.2.17")]
    result_df = pseudonymize(
        with_conflicting_columns(table(spark, rows), "spans", "new"),
        "another made-up key",
    )
    *unchanged_rows, (_, address) = to_sorted_tuples(result_df, "doc_id", "text")
    assert unchanged_rows == sort_rows(rows[:4]) and address not in (
        "192.0.2.17",
        changed["192.0.2.17"].text,
    )
    assert_conflicting_columns_preserved(result_df)
    assert pseudonymize(table(spark, []), KEY).collect() == []


def in_plain_python(found: re.Match) -> str:
    value = found[0]
    if "@" in value:
        body, _, suffix = value.rpartition(".")
        return (
            "@".join(encrypt_text(part, KEY, "email") for part in body.split("@"))
            + f".{suffix}"
        )
    if value.startswith("+"):
        return "+1 ({}{}{}) {}{}{}-{}{}{}{}".format(
            *encrypt_text(bare(value)[1:], KEY, "phone")
        )
    if value.isdigit():
        body = value[0] + encrypt_text(value[1:-1], KEY, "card")
        return (
            next(filter(passes_luhn, (body + digit for digit in string.digits)))
            if passes_luhn(value)
            else value
        )
    octet_ranges = [
        [range(10), range(10, 100), range(100, 256)][len(octet) - 1]
        for octet in value.split(".")
    ]
    digits = encrypt_digits(
        list(map(range.index, octet_ranges, map(int, value.split(".")))),
        list(map(len, octet_ranges)),
        KEY,
        "ipv4",
    )
    return ".".join(
        str(octet_range[digit]) for octet_range, digit in zip(octet_ranges, digits)
    )


def test_query_matches_python_reference_cipher(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    spark.conf.set(queries.PSEUDONYM_SECRET_CONF, KEY)
    pseudonymized_texts = dict(
        to_sorted_tuples(
            queries.pseudonymized_documents(spark, sample_dir), "doc_id", "text"
        )
    )
    spark.conf.unset(queries.PSEUDONYM_SECRET_CONF)
    for row in read_table_rows(sample_dir, "documents"):
        assert pseudonymized_texts[row["doc_id"]] == pii_pattern.sub(
            in_plain_python, row["text"]
        )
        for value in pii_pattern.findall(row["text"]):
            assert (value in pseudonymized_texts[row["doc_id"]]) == (
                value.isdigit() and not passes_luhn(value)
            )
