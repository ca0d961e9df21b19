"""Operators for patient encounters. An encounter is the extractions of one result that share a non-null ``pid``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    size,
    struct,
    when,
)

from scanfold.functions.columns import join_sorted_numbers, strip
from scanfold.functions.envelopes import DEFAULT_THRESHOLD
from scanfold.operators import archive
from scanfold.operators.linking import connected_components_by_key
from scanfold.operators.skew import with_group_aggregates, with_running_sums
from scanfold.session import materialize

ENCOUNTER_KEY = ["result_id", "pid"]

# Maps each encounter record column to its source label.
RECORD_FIELDS = {
    "patient_name": "patient_name",
    "birth_date": "birth_date",
    "record_number": "record_number",
    "service_date": "service_date",
    "procedure_name": "procedure",
}
IDENTITY_LABELS = ("patient_name", "birth_date", "record_number")
LINKING_LABELS = ("record_number", "account_number")


def pages_by_pid(extractions: DataFrame) -> DataFrame:
    """Return the pages and extraction count of each encounter.

    Only the distinct page numbers listed in the output row are collected per encounter.
    """
    return (
        archive.partial_counts(_filter_with_pid(extractions), "pid", "page")
        .groupBy(*ENCOUNTER_KEY)
        .agg(collect_set("page").alias("pages"), F.sum("n").alias("n_extractions"))
        .select(
            *ENCOUNTER_KEY,
            join_sorted_numbers("pages").alias("pages"),
            size("pages").cast("bigint").alias("n_pages"),
            "n_extractions",
        )
    )


def encounter_page_runs(extractions: DataFrame) -> DataFrame:
    """Split each encounter into runs of consecutive pages. Multiple runs mean it was scanned out of order."""
    pages = (
        _filter_with_pid(extractions)
        .filter(col("page").isNotNull())
        .select(*ENCOUNTER_KEY, "page")
        .distinct()
    )
    # Gaps and islands: each page emits a start boundary at ``page`` and an end boundary at ``page + 1``.
    # Boundaries inside a run occur twice and are filtered out.
    boundaries = (
        pages.withColumn("closes", explode(lit([0, 1])))
        .groupBy(
            *ENCOUNTER_KEY, (col("page").cast("bigint") + col("closes")).alias("edge")
        )
        .agg(count("*").alias("n_pages"), F.sum(1 - col("closes")).alias("opens"))
        .filter(col("n_pages") == 1)
        .drop("n_pages")
    )
    runs = materialize(
        with_running_sums(
            boundaries,
            ENCOUNTER_KEY,
            ["edge"],
            source=_filter_with_pid(extractions),
            run_no="opens",
        )
        .groupBy(*ENCOUNTER_KEY, "run_no")
        .agg(
            F.min("edge").cast("int").alias("first_page"),
            (F.max("edge") - 1).cast("int").alias("last_page"),
        )
    )
    return with_group_aggregates(runs, ENCOUNTER_KEY, "run_no", n_runs=F.max("run_no"))


def build_encounter_records(
    extractions: DataFrame,
    fields: Mapping[str, str] = RECORD_FIELDS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build one record per encounter with its page range and each field's most confident non-blank value.

    Values with a confidence below ``threshold`` are ignored.
    """
    is_usable = archive.is_confident(threshold) & (strip("field_value") != "")
    candidate = when(
        is_usable & col("label").isin(*fields.values()),
        archive.confidence_sort_key("field_value"),
    )

    def best_value(label: str) -> Column:
        return strip(F.min(when(col("label") == label, col("reading")))["field_value"])

    return (
        _filter_with_pid(extractions)
        .select(*ENCOUNTER_KEY, "page", "label", candidate.alias("reading"))
        .groupBy(*ENCOUNTER_KEY)
        .agg(
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            *(best_value(label).alias(name) for name, label in fields.items()),
        )
        .withColumn("n_missing", sum(col(name).isNull().cast("int") for name in fields))
    )


def encounter_field_conflicts(
    extractions: DataFrame,
    labels: Sequence[str] = IDENTITY_LABELS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find encounters with conflicting confident values for a label, ignoring case and surrounding whitespace."""
    normalized = (
        _filter_with_pid(extractions)
        .filter(
            col("label").isin(*labels)
            & archive.is_confident(threshold)
            & (strip("field_value") != "")
        )
        .withColumn("value", lower(strip("field_value")))
    )
    return (
        archive.partial_counts(normalized, "pid", "label", "value")
        .groupBy(*ENCOUNTER_KEY, "label", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy(*ENCOUNTER_KEY, "label")
        .agg(
            count("*").alias("n_values"),
            F.sum("n").alias("n_readings"),
            F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
        .filter(col("n_values") > 1)
    )


def link_encounters(
    extractions: DataFrame,
    labels: Sequence[str] = LINKING_LABELS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Group encounters into patients by transitively linking shared identifiers.

    Each group is identified by its minimum encounter key.
    """
    is_linkable = (
        col("label").isin(*labels)
        & archive.is_confident(threshold)
        & archive.is_identifier()
    )
    key = when(is_linkable, struct("label", strip("field_value").alias("value")))
    identifiers = materialize(
        _filter_with_pid(extractions)
        .select(*ENCOUNTER_KEY, key.alias("key"))
        .distinct()
    )
    member = concat_ws(":", length("pid"), "pid", "result_id").alias("member")
    components = connected_components_by_key(
        identifiers.filter(col("key").isNotNull()).select(member, "key")
    )
    encounters = (
        identifiers.select(*ENCOUNTER_KEY)
        .distinct()
        .select(*ENCOUNTER_KEY, member)
        .join(components, "member", "left")
        .select(*ENCOUNTER_KEY, "member", coalesce("leader", "member").alias("patient"))
    )
    groups = with_group_aggregates(
        encounters,
        ["patient"],
        "member",
        root=F.min(struct(*ENCOUNTER_KEY)),
        group_size=count("*"),
    )
    return groups.select(
        *ENCOUNTER_KEY,
        *(col("root")[name].alias(f"root_{name}") for name in ENCOUNTER_KEY),
        "group_size",
    )


def _filter_with_pid(extractions: DataFrame) -> DataFrame:
    return extractions.filter(col("pid").isNotNull())
