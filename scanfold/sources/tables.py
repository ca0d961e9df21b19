"""Schemas and readers for the input tables: a packed file tree, the service logs and the results archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The tree's non-JSON files. Paths are unique; listed_size may be stale.
    "scan_files": "path string, modified_at timestamp, listed_size bigint, content binary",
    # The tree's JSON files, one row per file. Paths are unique.
    "result_files": "path string, modified_at timestamp, body string",
    # The text ledger of pending jobs, one "JOB_ID PATH" line per row.
    "ledger_lines": "line_no bigint, line string",
    # One row per document submission attempt. Rows with the same attempt_id are duplicates.
    "submit_receipts": """
        attempt_id bigint, path string, submitted_at timestamp, service string, model string,
        threshold double, upload_location struct<url: string, fields: struct<key: string, policy: string>>,
        upload_status int, submit_status int, reply string""",
    # One row per job poll response. Rows with the same seq are duplicates.
    "poll_responses": "seq bigint, job_id string, ts timestamp, http_status int, body string",
    # One row per archived result.
    "past_results": "result_id bigint, document_path string, model string, pages_processed int, completed_at timestamp",
    # The archived extractions. Rows with the same result_id and pos are duplicates.
    "past_extractions": """
        result_id bigint, pos bigint, page int, label string, confidence double, pid string,
        field_value string, box array<int>""",
    # Manual reviews of archived extractions; is_correct is null while undecided.
    "field_reviews": "review_id bigint, result_id bigint, pos bigint, reviewed_at timestamp, is_correct boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet``, a file or a folder. The explicit schema avoids inferring it from footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)
