"""Queries that run the text operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import logging
import os
import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    length,
    lit,
    lpad,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    translate,
    when,
)

from scanfold.functions.columns import let
from scanfold.llm import (
    decontamination,
    jaccard,
    languages,
    licenses,
    lines,
    packing,
    pseudonyms,
    secrets,
    sharding,
    tokens,
    warc,
)
from scanfold.llm.frames import record
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize, new_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
N_SHARDS = 24
SEQUENCE_LENGTH = 4096
END_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"
PSEUDONYM_SECRET_CONF = "spark.scanfold.pseudonyms.secret"

_DEMO_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum ID among its near-duplicates (Jaccard >= 0.8)."""
    return jaccard.find_similar_groups(read_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 shards balanced by row count, with its stored size and checksum."""
    content = coalesce("text", lit("")).cast("binary")
    metadata_cols = (length(content).cast("bigint") + 8).alias("size"), crc32(
        content
    ).alias("text_crc32")
    metadata_df = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *metadata_cols)
    )
    return sharding.assign_shards(metadata_df, N_SHARDS).select(
        *metadata_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents_df, benchmark_df)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the paragraphs that look like license notices."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(
        documents_df, licenses.fit_license_model(documents_df)
    ).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each record's payload size and digest, resolving revisits."""
    archive_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    headers = col("headers")
    records_df = materialize(
        warc.read_archives(spark, archive_dir).select(
            headers["warc-page-id"].cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            _hex_to_base32(F.sha1("payload")).alias("payload_digest"),
            "record_type",
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    originals_df = records_df.filter("record_type != 'revisit'")
    revisits_df = records_df.filter("record_type = 'revisit'")
    payload_lookup_df = originals_df.select(
        "response", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisit_refs_df = revisits_df.select("page_id", "record_type", "response")
    resolved_df = skew_lookup_join(
        revisit_refs_df, payload_lookup_df.distinct(), ["response"], "page_id"
    )
    return originals_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32: every ten hex digits become eight, then map to the RFC 4648 alphabet."""

    def to_base32_digits(hex_digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )

    letters = string.ascii_uppercase
    return translate(
        let(sha1, to_base32_digits), string.digits + letters[:22], letters + "234567"
    )


DEDUPLICATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, position, line, translate(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split)),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (keeper IS NULL OR keeper = doc_id), ''))
        AS kept_sha256
FROM lines LEFT JOIN repeated USING (key) GROUP BY doc_id"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of dropped boilerplate lines, and SHA-256 of the remaining text."""
    deduplicated_df = lines.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_sha256 = sha2(coalesce("text", lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", text_sha256.alias("kept_sha256")
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    Documents have no host, so ``source`` is used instead. Their ``lang`` column labels the text model's training sample.
    """
    documents_df = read_table(spark, data_dir, "documents")
    page_features_df = languages.extract_page_features(
        read_table(spark, data_dir, "pages")
    )
    doc_features_df = documents_df.select("doc_id", "text", col("source").alias("host"))
    features_df = doc_features_df.unionByName(
        page_features_df, allowMissingColumns=True
    )
    predictions_df = languages.identify_languages(
        features_df, languages.fit_text_model(documents_df)
    )
    has_single_language = ~col("language").isin(languages.UNDETERMINED, languages.MIXED)
    return predictions_df.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "share",
        has_single_language.alias("keep"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into 4,096-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token IDs with their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"
    chunks_df = tokens.tokenize_and_chunk(docs, tokenizer_path, END_ID, SEQUENCE_LENGTH)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the spans that were replaced.

    The key is read from the session config ``spark.scanfold.pseudonyms.secret``. If it is unset, a public demo key
    is used, and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set, so these pseudonyms protect nothing", PSEUDONYM_SECRET_CONF
        )
    pseudonymized_df = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("spans").alias("n_replaced"), "spans"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts of live, example and placeholder secrets.

    Spans of the three base kinds cover the full match, including an assignment's label; other spans cover only the
    value. The base kinds also get their own counts and digest, because they depend only on the text. A document's
    source is treated as its owner, and the document itself as a repository.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def build_span(secret: Column) -> Column:
        start = when(secret.kind.isin(*base_kinds), secret.match_start).otherwise(
            secret.start
        )
        rank = array_position(lit([rule.kind for rule in secrets.RULES]), secret.kind)
        return record(start=start, rank=rank, end=secret.end, kind=secret.kind)

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, build_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    verdicts = secrets.LIVE, secrets.EXAMPLE, secrets.PLACEHOLDER
    return secrets.scan_secrets(
        read_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in verdicts
        ),
    )
