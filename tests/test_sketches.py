"""Tests that sketch-based estimates stay within their error bounds."""

from __future__ import annotations

import bisect
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from scanfold.operators import sketches
from scanfold.queries import quality
from tests.builders import at
from tests.comparing import read_archived_extractions, to_sorted_tuples


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_archived_extractions(data_dir):
        if row["label"] is not None and row["rated"]:
            bisect.insort(
                groups[row.get("model") or "unknown", row["label"]], row["confidence"]
            )
    rows = to_sorted_tuples(quality.approx_confidence_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for model, label, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = [
                rank
                for rank, value in enumerate(groups[model, label], start=1)
                if value == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_patient_counts_are_within_five_percent(spark, data_dir):
    record_numbers_by_month = defaultdict(list)
    for row in read_archived_extractions(data_dir):
        is_record_number = row["label"] == "record_number" and re.search(
            "[1-9]", row["field_value"] or ""
        )
        if (
            is_record_number
            and (row["confidence"] or 0) >= 0.9
            and "completed_at" in row
        ):
            record_numbers_by_month[row["completed_at"].date().replace(day=1)].append(
                row["field_value"].strip(" \t\r\n")
            )
    rows = to_sorted_tuples(quality.approx_distinct_patients(spark, data_dir))
    seen_record_numbers = set()
    assert [row[:2] for row in rows] == sorted(
        (month, len(values)) for month, values in record_numbers_by_month.items()
    )
    for month, _, patients, patients_to_date in rows:
        seen_record_numbers.update(record_numbers_by_month[month])
        assert patients == pytest.approx(
            len(set(record_numbers_by_month[month])), rel=0.05, abs=2
        )
        assert patients_to_date == pytest.approx(
            len(seen_record_numbers), rel=0.05, abs=2
        )


def assert_frequent_values(rows: list[tuple], counts: dict[str, Counter]) -> None:
    for label, value, estimate, n_label in rows:
        assert n_label == counts[label].total()
        assert (
            counts[label][value]
            >= 0.005 * n_label
            >= abs(estimate - counts[label][value])
        )
    required = {
        (label, value)
        for label, counter in counts.items()
        for value in counter
        if 100 * counter[value] >= counter.total()
    }
    assert required <= {row[:2] for row in rows}


def test_frequent_values_are_all_found(spark, data_dir):
    counts = defaultdict(Counter)
    for row in read_archived_extractions(data_dir):
        if row["label"] is not None and (
            value := (row["field_value"] or "").strip(" \t\r\n")
        ):
            counts[row["label"]][value] += 1
    assert_frequent_values(
        to_sorted_tuples(quality.approx_frequent_values(spark, data_dir)), counts
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 100 == 0, "1%")
        .when(id_col % 250 == 1, "0.4%")
        .otherwise(id_col.cast("string"))
    )
    extractions = spark.range(400_000).select(
        lit(1).alias("result_id"),
        col("id").alias("pos"),
        lit("record_number").alias("label"),
        lit(1.0).alias("confidence"),
        value_col.alias("field_value"),
    )
    ((_, frequent_value, estimate, n_label),) = to_sorted_tuples(
        sketches.frequent_values(extractions)
    )
    assert frequent_value == "1%" and abs(estimate - 4000) <= 0.005 * n_label
    results = spark.createDataFrame(
        [(1, at(0))], "result_id int, completed_at timestamp"
    )
    assert sketches.distinct_patients(
        extractions, results
    ).first().patients == pytest.approx(394_402, rel=0.05)
