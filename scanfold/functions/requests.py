"""Request payloads for submitting documents to the extraction service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, to_json

from scanfold.functions import paths
from scanfold.functions.columns import ColumnOrName, column
from scanfold.functions.envelopes import DEFAULT_THRESHOLD

# The service's default model and its placeholder job name.
DEFAULT_MODEL = "base-medrec-anesthesia"
DEFAULT_JOB_NAME = "customername_job_x"


@dataclass(frozen=True)
class RequestSettings:
    """Request settings for a run. The service returns only fields with a confidence of at least ``threshold``."""

    service: str
    model: str = DEFAULT_MODEL
    threshold: float = DEFAULT_THRESHOLD
    job_name: str = DEFAULT_JOB_NAME

    def __post_init__(self) -> None:
        if not (self.service or "").strip():
            raise ValueError("a service name is required")
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the confidence threshold must be from 0 to 1, not {self.threshold}"
            )


def request_json(settings: RequestSettings, data_key: ColumnOrName) -> Column:
    """Build the JSON request for a row with ``path``, ``size_bytes`` and ``md5``, uploaded under ``data_key``."""
    # The service API defines these keys and constant values. It expects a bare file extension as "mimeType".
    document = {
        "name": paths.name("path"),
        "dataType": lit("blob"),
        "encodingType": lit("base64/utf-8"),
        "mimeType": paths.extension("path"),
        "model": lit(settings.model),
        "confidenceInterval": lit(float(settings.threshold)),
        "isPerformOCR": lit(True),
        "sizeBytes": col("size_bytes"),
        "md5Sum": col("md5"),
        "dataKey": column(data_key),
    }
    request = _build_struct(
        {"service": lit(settings.service), "document": _build_struct(document)}
    )
    return to_json(
        _build_struct({"name": lit(settings.job_name), "request": request}),
        {"ignoreNullFields": "false"},
    )


def _build_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
