"""Redact API keys before storage and detect keys that leaked into stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    split,
    substr,
    when,
)

from scanfold.functions import credentials, envelopes
from scanfold.functions.columns import evaluate_once
from scanfold.operators.skew import skew_lookup_join


def redact_logs(receipts: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate and redact receipt replies and response bodies, returning ``source``, ``row_id`` and ``redacted``.

    ``api_key`` is parsed again from the redacted text. If it is still unmasked, the row is kept with both
    ``redacted`` and ``api_key`` set to null.
    """
    replies = receipts.select(col("attempt_id").alias("row_id"), "reply").distinct()
    bodies = responses.select(col("seq").alias("row_id"), "body").distinct()
    masked = replies.select(
        lit("receipt").alias("source"),
        "row_id",
        credentials.redact_api_key("reply").alias("redacted"),
    ).union(
        bodies.select(lit("response"), "row_id", credentials.truncate_api_key("body"))
    )
    parsed = masked.withColumn("api_key", evaluate_once(envelopes.api_key("redacted")))
    is_masked = credentials.is_masked("api_key")
    return parsed.withColumns(
        {name: when(is_masked, col(name)) for name in ("redacted", "api_key")}
    )


def audit_credentials(result_files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find result files that contain, anywhere in their text, a full API key seen in a receipt's reply.

    Testing every file against every key would be a cross join. A key can only occur within a token made of
    characters used in keys, so the key-length substrings of those tokens are equi-joined to the keys instead. Only
    the keys' distinct lengths and ASCII characters are collected to the driver, never the keys themselves.
    """
    keys = (
        receipts.select(evaluate_once(envelopes.api_key("reply")).alias("key"))
        .filter(col("key") != "")
        .distinct()
    )
    token_pattern, key_sizes = _build_key_pattern_and_sizes(keys)
    tokens = result_files.select(
        col("path").alias("result_path"),
        envelopes.api_key("body")
        .endswith("...")
        .eqNullSafe(True)
        .alias("looks_masked"),
        array_distinct(regexp_extract_all("body", lit(token_pattern), 0))
        .cast("array<binary>")
        .alias("runs"),
    )
    substrings = (
        tokens.select("result_path", "looks_masked", explode_outer("runs").alias("run"))
        .withColumn("size", explode(lit(key_sizes).cast("array<int>")))
        .filter(length("run") >= col("size"))
        .withColumn("start", explode(sequence(lit(1), length("run") - col("size") + 1)))
        .select(
            "result_path", "looks_masked", substr("run", "start", "size").alias("key")
        )
        .distinct()
    )
    return (
        skew_lookup_join(
            substrings,
            keys.select(col("key").cast("binary")),
            ["key"],
            "result_path",
            "inner",
        )
        .groupBy("result_path", "looks_masked")
        .agg(count("*").alias("n_keys"))
        .select("result_path", "n_keys", "looks_masked")
    )


def _build_key_pattern_and_sizes(keys: DataFrame) -> tuple[str, list[int]]:
    """Return a regex matching tokens that could contain a key, and the distinct key sizes in bytes."""
    non_ascii_code = 128
    char_codes, key_sizes, min_length = (
        keys.select("key", explode(array_distinct(split("key", ""))).alias("character"))
        .agg(
            collect_set(least(F.ascii("character"), lit(non_ascii_code))),
            collect_set(octet_length("key")),
            F.min(length("key")),
        )
        .first()
    )
    char_class = "".join(
        r"\x80-\x{10ffff}" if code == non_ascii_code else rf"\x{code:02x}"
        for code in sorted(char_codes)
    )
    return (f"[{char_class}]{{{min_length},}}+" if char_codes else "(?!)"), sorted(
        key_sizes
    )
