"""Validate archived extractions, storing those that can be tabulated and quarantining the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scanfold.operators.extractions import check_extractions
from scanfold.sources.workspace import Workspace


class ValidationResult(NamedTuple):
    """Deduplicated extractions, split into disjoint valid and quarantined sets. ``quarantine`` adds ``reasons``."""

    valid: DataFrame
    quarantine: DataFrame


def validate_extractions(
    extractions: DataFrame, results: DataFrame, workspace: Workspace
) -> ValidationResult:
    """Split extractions into the valid and quarantine partitions of ``checked_extractions`` in a single write."""
    disposition = when(col("reasons") == "", "valid").otherwise("quarantine")
    checked = check_extractions(extractions, results).withColumn(
        "disposition", disposition
    )
    stored = workspace.table("checked_extractions").replace(
        checked, partition_by=["disposition"]
    )
    valid, quarantine = (
        stored.filter(col("disposition") == partition).drop("disposition")
        for partition in ValidationResult._fields
    )
    return ValidationResult(valid.drop("reasons"), quarantine)
