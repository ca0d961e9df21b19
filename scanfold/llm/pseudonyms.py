"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is matched by regex, validated, and encoded as mixed-radix digits. A keyed Feistel network
encrypts those digits, and the result is written back in the original format with recomputed check digits.
For a given key, the mapping is deterministic across documents and runs, is collision-free, and needs no
lookup table of original values. As with any random permutation, a value can map to itself, with
probability 1/N, where N is the number of values in its format.
"""

from __future__ import annotations

import functools
import itertools
import math
import unicodedata
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    floor,
    format_string,
    get,
    greatest,
    left,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from scanfold.functions.columns import let, evaluate_once, running
from scanfold.llm.frames import nested_literal, record, unwrap_row

# Maps an array of digits and an array of their radices to encrypted digits in the same radices.
Cipher = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 10
# Dates are permuted within eras of about two centuries, aligned to this start date.
_ERA_START = date(1900, 1, 1)
_ERA_DAYS = 270 * 271
# Date formats and their regexes, in order of precedence.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"(?:0\d|1[0-2])/\d\d/\d{4}",
    "dd/MM/yyyy": r"(?:1[3-9]|[23]\d)/\d\d/\d{4}",
}
# Maps each IBAN length to the countries that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
# Maps each national number length to its country calling codes, for countries with fixed-length numbers.
_PHONE_LENGTHS = {
    8: "45 47 65",
    9: "27 31 33 34 41 48 61 351 420",
    10: "1 7 30 44 52 90 91",
}
# Matches one-, two- and three-digit country calling codes.
_COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"


class _PiiType(NamedTuple):
    pattern: str
    # Returns null for a value that matches the pattern but fails validation.
    pseudonym: Callable[[Column, Cipher], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and list each one's ``kind``, ``start`` and ``length`` in ``spans``.

    Supported kinds are ``email``, ``iban``, ``card``, ``ssn``, ``date``, ``ipv4`` and ``phone``. Numbers with a bad
    check digit and invalid dates or addresses are left unchanged. Pseudonyms preserve length, and ``start`` is a
    zero-based code point offset. The ``key`` appears in the query plan, so treat event logs as equally sensitive.

    Overlapping candidates resolve to the leftmost-longest valid match, so detection and pseudonyms don't depend on
    adjacent text. The exception is a phone number from a country with variable-length numbers, which also consumes
    the digits that follow it. Slash-separated dates are parsed month-first where possible.

    Null or empty text is returned unchanged with no spans, and long text is scanned in full. Rows are processed
    independently, so null IDs, duplicate rows and empty tables need no special handling. Other columns pass
    through, except that an existing ``spans`` column is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    candidates = regexp_extract_all(
        coalesce("text", lit("")), lit(_CANDIDATE_PATTERN), 1
    )
    # The pattern consumes only a candidate's first character, so each gap extends from there to the next candidate.
    gaps, values = col("gaps"), col("values")
    end_offsets = running(transform("candidates", lambda _, i: F.length(gaps[i]) + 1))
    matches_df = (
        docs.select(
            struct("*").alias("row"), evaluate_once(candidates).alias("candidates")
        )
        .withColumn(
            "gaps",
            evaluate_once(
                when(size("candidates") > 0, split("row.text", _CANDIDATE_PATTERN))
            ),
        )
        .withColumn(
            "values",
            evaluate_once(
                zip_with(
                    "candidates",
                    end_offsets,
                    lambda text, end: _longest_valid_match(text, end - 1, key),
                )
            ),
        )
        .withColumn("taken", evaluate_once(_select_non_overlapping(values)))
    )

    def rewrite_segment(last_selected_idx: Column, i: Column) -> Column:
        segment = concat(substring(col("candidates")[i], 1, 1), gaps[i + 1])
        last_match = get(values, last_selected_idx)
        replacement = substr(
            last_match["text"],
            values[i]["start"] - last_match["start"] + 1,
            F.length(segment),
        )
        return coalesce(overlay(segment, replacement, 1), segment)

    def build_span(i: Column) -> Column:
        return record(
            kind=values[i]["kind"],
            start=values[i]["start"],
            length=F.length(values[i]["text"]),
        )

    text = concat_ws(
        "", gaps[0], transform(running("taken", greatest), rewrite_segment)
    )
    text = when(gaps.isNull(), col("row.text")).otherwise(text)
    pseudonymized_df = matches_df.select(
        "row",
        text.alias("text"),
        transform(array_compact("taken"), build_span).alias("spans"),
    )
    return unwrap_row(pseudonymized_df, text=col("text"), spans=col("spans"))


def _longest_valid_match(candidate: Column, start: Column, key: str) -> Column:
    """Return the ``kind``, replacement ``text`` and ``start`` of the candidate's longest valid space-delimited prefix."""

    def try_prefix(acc: Column, n_groups: Column) -> Column:
        prefix = call_function("substring_index", candidate, lit(" "), n_groups)
        return coalesce(acc, let(prefix, lambda value: _build_replacement(value, key)))

    no_match = lit(None).cast("struct<kind: string, text: string>")
    longest_match = aggregate(
        sequence(size(split(candidate, " ")), lit(1)), no_match, try_prefix
    )
    return let(
        longest_match,
        lambda match: record(kind=match["kind"], text=match["text"], start=start),
    )


def _select_non_overlapping(matches: Column) -> Column:
    """Map each match to its index if it is valid and doesn't overlap an earlier selected match, otherwise to null."""

    def mark_match(acc: Column, value: Column) -> Column:
        is_selected = value["kind"].isNotNull() & (value["start"] >= acc["reach"])
        last_end = when(
            is_selected, value["start"] + F.length(value["text"])
        ).otherwise(acc["reach"])
        return record(
            reach=last_end,
            marks=concat(acc["marks"], when(is_selected, "+").otherwise("-")),
        )

    selection_mask = aggregate(
        matches, record(reach=lit(0), marks=lit("")), mark_match
    )["marks"]
    return transform(
        regexp_extract_all(selection_mask, lit("."), 0),
        lambda flag, i: when(flag == "+", i),
    )


def _build_replacement(value: Column, key: str) -> Column:
    """Return the ``kind`` and replacement ``text`` for the first PII type that accepts the value, or null if none does."""

    def try_pii_type(name: str, pii_type: _PiiType) -> Column:
        pseudonym = pii_type.pseudonym(
            value, functools.partial(_feistel_encrypt, key=key, tweak=name)
        )
        replacement = let(
            pseudonym,
            lambda text: when(text.isNotNull(), record(kind=lit(name), text=text)),
        )
        return when(value.rlike(f"^(?:{pii_type.pattern})$"), replacement)

    return coalesce(
        *(try_pii_type(name, pii_type) for name, pii_type in _PII_TYPES.items())
    )


def _feistel_encrypt(digits: Column, radices: Column, key: str, tweak: str) -> Column:
    """Encrypt mixed-radix digits. Each Feistel round shifts alternate digits by a keyed hash of the others."""

    def run_rounds(radices: Column) -> Column:
        def feistel_round(state: Column, round_number: Column) -> Column:
            fixed_digits = F.filter(state, lambda _, i: (i + round_number) % 2 == 0)
            hash_inputs = (
                part.cast("string") for part in (round_number, radices, fixed_digits)
            )

            def shift_digits(round_hash: Column) -> Column:
                def shift_digit(digit: Column, i: Column) -> Column:
                    shift = (
                        (i + round_number)
                        % 2
                        * pmod(xxhash64(i, round_hash), radices[i])
                    )
                    return ((digit + shift) % radices[i]).cast("int")

                return transform(state, shift_digit)

            return let(
                sha2(concat_ws("|", lit(key), lit(tweak), *hash_inputs), 256),
                shift_digits,
            )

        return aggregate(
            sequence(lit(1), lit(_FEISTEL_ROUNDS)),
            digits.cast("array<int>"),
            feistel_round,
        )

    return let(radices, run_rounds)


def _encrypt_alphanumerics(
    text: Column,
    cipher: Cipher,
    find_alphabet: Callable[[Column], Column] | None = None,
) -> Column:
    """Encrypt each letter or digit within its own alphabet (ASCII only by default), preserving other characters."""

    def encode_char(char: Column) -> Column:
        ascii_ranges = (
            when(char.between(first, last), lit([ord(first), ord(last) + 1]))
            for first, last in ("09", "az", "AZ")
        )
        identity_range = array(F.ascii(char), F.ascii(char) + 1)
        alphabet_range = coalesce(
            *ascii_ranges,
            *([find_alphabet(char)] if find_alphabet else []),
            identity_range,
        )
        return let(
            alphabet_range,
            lambda bounds: record(
                zero=bounds[0],
                radix=bounds[1] - bounds[0],
                digit=F.ascii(char) - bounds[0],
            ),
        )

    def encrypt_chars(chars: Column) -> Column:
        digits = cipher(chars["digit"], chars["radix"])
        hex_code_points = zip_with(
            chars["zero"],
            digits,
            lambda start, digit: lpad(F.hex(start + digit), 8, "0"),
        )
        return decode(unhex(array_join(hex_code_points, "")), "UTF-32")

    return let(transform(split(text, ""), encode_char), encrypt_chars)


@functools.cache
def alphabet_starts() -> list[int]:
    """Return the first code point of each alphabet.

    An alphabet is a contiguous range of code points in one category, or of letters with alternating case.
    Categories are pinned to Unicode 3.2 so that pseudonyms stay stable across Unicode versions.
    """
    categories = [
        unicodedata.ucd_3_2_0.category(chr(code_point)) for code_point in range(0x40000)
    ]
    windows = zip([None, *categories], categories, [*categories[1:], None])
    merged_categories = [
        "L" if current in ("Lu", "Ll") and current not in (before, after) else current
        for before, current, after in windows
    ]
    return [
        0,
        *itertools.accumulate(
            len(list(run)) for _, run in itertools.groupby(merged_categories)
        ),
    ]


def _find_alphabet_range(char: Column) -> Column:
    """Find the half-open code point range of a letter's alphabet by binary search."""
    starts = nested_literal(alphabet_starts(), "array<int>")

    def advance(idx: Column, step: Column) -> Column:
        return when(get(starts, idx + step) <= F.ascii(char), idx + step).otherwise(idx)

    steps = nested_literal(
        [2**power for power in reversed(range(len(alphabet_starts()).bit_length()))],
        "array<int>",
    )
    return when(
        char.rlike(r"\p{L}"), F.slice(starts, aggregate(steps, lit(0), advance) + 1, 2)
    )


def _strip_separators(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Z]", "")


def _rewrite_preserving_separators(
    value: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Strip separators, apply ``rewrite`` and restore them, so that formatting doesn't affect the pseudonym."""

    def restore_separators(rewritten: Column) -> Column:
        def char_at(char: Column, i: Column) -> Column:
            return when(_strip_separators(char) == "", char).otherwise(
                substring(rewritten, F.length(_strip_separators(left(value, i + 1))), 1)
            )

        return when(
            rewritten.isNotNull(), array_join(transform(split(value, ""), char_at), "")
        )

    return let(let(_strip_separators(value), rewrite), restore_separators)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Encrypt letters and digits before the top-level domain. Addresses that share a domain still share one afterwards."""
    body, tld = (regexp_extract(value, r"(.*)(\..*)", group) for group in (1, 2))
    encrypted_parts = transform(
        split(body, "@"),
        lambda part: _encrypt_alphanumerics(part, cipher, _find_alphabet_range),
    )
    return concat(array_join(encrypted_parts, "@"), tld)


def _luhn_sum(digits: Column) -> Column:
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 0, digit).otherwise(doubled_digit_sums[digit]),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Encrypt a card number, preserving its first digit (the major industry identifier)."""

    def append_check_digit(body: Column) -> Column:
        return concat(
            body, ((10 - _luhn_sum(concat(body, lit("0")))) % 10).cast("string")
        )

    def rewrite(digits: Column) -> Column:
        body = concat(
            substring(digits, 1, 1),
            _encrypt_alphanumerics(substring(digits, 2, F.length(digits) - 2), cipher),
        )
        return when(_luhn_sum(digits) == 0, let(body, append_check_digit))

    return _rewrite_preserving_separators(value, rewrite)


def _modulo_97(chars: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(split(chars, ""), lit(0), update_remainder)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Encrypt an IBAN, preserving its country code."""

    def rewrite(chars: Column) -> Column:
        country = substring(chars, 1, 2)
        account = substr(chars, lit(5))

        def format_iban(encrypted_account: Column) -> Column:
            return format_string(
                "%s%02d%s",
                country,
                98 - _modulo_97(concat(encrypted_account, country, lit("00"))),
                encrypted_account,
            )

        length_by_country = {
            code: length
            for length, codes in _IBAN_LENGTHS.items()
            for code in codes.split()
        }
        has_valid_length = coalesce(
            nested_literal(length_by_country, "map<string, int>")[country]
            == F.length(chars),
            lit(True),
        )
        is_valid = has_valid_length & (
            _modulo_97(concat(account, substring(chars, 1, 4))) == 1
        )
        return when(is_valid, let(_encrypt_alphanumerics(account, cipher), format_iban))

    return _rewrite_preserving_separators(value, rewrite)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Map a valid SSN to a valid SSN. All-zero fields and area numbers 666 and 900-999 are never issued."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(encrypted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            encrypted[0] + 1 + (encrypted[0] >= 665).cast("int"),
            encrypted[1] + 1,
            encrypted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(cipher(digits, lit([898, 99, 9999])), format_ssn))


def build_date_eras() -> list[dict[str, int]]:
    """Split years 1 to 9999 into eras, each with its ``first`` day and its day count factored as ``height * width``."""
    start = (date.min - _ERA_START).days
    end = (date.max - _ERA_START).days + 1
    eras = []
    for era_start, era_end in itertools.pairwise(
        [start, *range(start + -start % _ERA_DAYS, end, _ERA_DAYS), end]
    ):
        n_days = era_end - era_start
        height = next(
            divisor
            for divisor in range(math.isqrt(n_days), 0, -1)
            if n_days % divisor == 0
        )
        eras.append({"first": era_start, "height": height, "width": n_days // height})
    return eras


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Encrypt a date within its era. A given date maps to the same date in every format."""
    epoch = lit(_ERA_START)
    eras = nested_literal(
        build_date_eras(), "array<struct<first: int, height: int, width: int>>"
    )

    def with_matching_format(func: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(pattern), func(fmt))
                for fmt, pattern in _DATE_FORMATS.items()
            )
        )

    def encrypt_day(day: Column) -> Column:
        era = get(
            eras,
            (floor(day / _ERA_DAYS) - build_date_eras()[0]["first"] // _ERA_DAYS).cast(
                "int"
            ),
        )
        offset, width = day - era["first"], era["width"]

        def format_date(encrypted: Column) -> Column:
            encrypted_date = date_add(
                epoch, era["first"] + encrypted[0] * width + encrypted[1]
            )
            return with_matching_format(lambda fmt: date_format(encrypted_date, fmt))

        digits = array(floor(offset / width), offset % width)
        return when(
            offset >= 0, let(cipher(digits, array(era["height"], width)), format_date)
        )

    return let(
        datediff(with_matching_format(lambda fmt: try_to_date(value, fmt)), epoch),
        encrypt_day,
    )


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def encrypt_octets(octets: Column) -> Column:
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        digits = cipher(
            transform(octets, lambda octet: octet - lower_bound(octet)), radices
        )
        encrypted_octets = zip_with(
            octets,
            digits,
            lambda octet, digit: (lower_bound(octet) + digit).cast("string"),
        )
        return when(array_max(octets) <= 255, array_join(encrypted_octets, "."))

    return let(split(value, r"\.").cast("array<int>"), encrypt_octets)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Encrypt a phone number, preserving only the country code and a trunk prefix (0) that follows it.

    Excluding them from encryption gives a number the same pseudonym whether or not they are present.
    """

    def rewrite(digits: Column) -> Column:
        prefix = when(
            value.startswith("+"), regexp_extract(digits, f"^(?:{_COUNTRY_CODE})0?", 0)
        ).otherwise("")
        pseudonym = concat(
            prefix, _encrypt_alphanumerics(substr(digits, F.length(prefix) + 1), cipher)
        )
        return when(F.length(digits).between(8, 15), pseudonym)

    return _rewrite_preserving_separators(value, rewrite)


_PHONE_SEPARATOR = r"(?:[ .-]| ?\(|\) ?)?"
_PHONE_PATTERNS = (
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    *(
        rf"\+(?:{codes.replace(' ', '|')})(?:{_PHONE_SEPARATOR}0)?(?:{_PHONE_SEPARATOR}\d){{{n}}}"
        for n, codes in _PHONE_LENGTHS.items()
    ),
    rf"\+[1-9](?:{_PHONE_SEPARATOR}\d){{7,14}}",
)
# PII types and their regexes, in order of precedence. Card numbers don't start like a year (19xx or 20xx).
_PII_TYPES = {
    "email": _PiiType(
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}(?:[A-Za-z]{2,24}|\p{L}{2,24})",
        _pseudonymize_email,
    ),
    "iban": _PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": _PiiType(
        r"\d{13,19}|(?!19|20)\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": _PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": _PiiType("|".join(_DATE_FORMATS.values()), _pseudonymize_date),
    "ipv4": _PiiType(
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymize_ipv4
    ),
    "phone": _PiiType("|".join(_PHONE_PATTERNS), _pseudonymize_phone),
}
# Boundary lookarounds: a match can't be part of a longer word or number, except that a time may follow a date.
_BEFORE = r"(?<![A-Za-z\d])(?<!\d\.)"
_AFTER = r"(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))"
_NUMERIC_PII_PATTERN = "|".join(
    pii_type.pattern for name, pii_type in _PII_TYPES.items() if name != "email"
)
_CANDIDATE_PATTERN = rf"{_BEFORE}(?=({_PII_TYPES['email'].pattern}|(?=[A-Z\d(+])(?:{_NUMERIC_PII_PATTERN})){_AFTER})."
