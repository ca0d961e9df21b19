"""Queries that redact API keys from logs and detect leaked keys in stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import secrets
from scanfold.queries import sql_terms as sql
from scanfold.queries.inputs import read_logs
from scanfold.sources.tables import read_tables
from scanfold.sources.workspace import Workspace


def redact_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the receipt and response logs with API keys masked, and return each stored text with its masked key."""
    masked_logs = Workspace.in_scratch(spark, "redact").table("masked_logs")
    return masked_logs.replace(secrets.redact_logs(*read_logs(spark, data_dir)))


def credential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored results that still contain an unmasked API key."""
    return secrets.audit_credentials(
        *read_tables(spark, data_dir, "result_files", "submit_receipts")
    )


CREDENTIAL_AUDIT_SQL = f"""
WITH {sql.RESULTS_CTE},
known AS (
    SELECT DISTINCT ({sql.as_json_object("reply")}) ->> '$.metadata.apiKey' AS key FROM submit_receipts WHERE key <> '')
SELECT result_path, count(*) AS n_keys,
       bool_or(ends_with(envelope ->> '$.metadata.apiKey', '...') IS TRUE) AS looks_masked
FROM results JOIN known ON contains(body, key) GROUP BY result_path
"""
