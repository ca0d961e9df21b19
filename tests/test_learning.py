"""Tests that calibration matches isotonic regression and the error model outperforms the service's confidence."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scanfold.operators import error_model
from scanfold.queries import quality
from scanfold.sources.tables import read_tables
from tests.comparing import (
    read_archived_extractions,
    assert_same_rows,
    to_sorted_tuples,
)

ARCHIVE_TABLES = ("past_extractions", "past_results", "field_reviews")


def reference_isotonic_regression(
    n_reviewed: list[int], n_correct: list[int]
) -> list[float]:
    """Fit a weighted isotonic regression with the max-min formula.

    Each fitted value is the maximum over interval starts of the minimum mean over interval ends.
    """
    cum_reviewed = np.cumsum([0, *n_reviewed])
    cum_correct = np.cumsum([0, *n_correct])
    fitted = np.zeros(len(n_reviewed))
    for start in range(len(n_reviewed)):
        means = (cum_correct[start + 1 :] - cum_correct[start]) / (
            cum_reviewed[start + 1 :] - cum_reviewed[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted.tolist()


def test_calibration_matches_reference_isotonic_regression(spark, data_dir):
    verdicts = defaultdict(lambda: defaultdict(list))
    for row in read_archived_extractions(data_dir):
        if row["rated"] and row["verdict"] is not None and row.get("model") is not None:
            verdicts[row["model"]][row["confidence"]].append(row["verdict"])
    expected = []
    for model, by_confidence in verdicts.items():
        confidences = sorted(by_confidence)
        n_reviewed = [len(by_confidence[confidence]) for confidence in confidences]
        n_correct = [sum(by_confidence[confidence]) for confidence in confidences]
        fitted = reference_isotonic_regression(n_reviewed, n_correct)
        expected += [
            (model, *point) for point in zip(confidences, n_reviewed, n_correct, fitted)
        ]
    assert_same_rows(
        to_sorted_tuples(quality.calibrate_confidence(spark, data_dir)), expected
    )


def scored_extractions(spark, data_dir: str) -> list[dict]:
    scores = to_sorted_tuples(quality.predict_extraction_errors(spark, data_dir))
    dated_rows = [
        row for row in read_archived_extractions(data_dir) if "completed_at" in row
    ]
    post_cutoff = {
        (row["result_id"], row["pos"]): row
        for row in dated_rows
        if row["completed_at"] >= quality.TRAINING_CUTOFF
    }
    assert [score[:2] for score in scores] == sorted(post_cutoff)
    return [
        post_cutoff[result_id, pos] | {"p_wrong": p_wrong}
        for result_id, pos, p_wrong in scores
    ]


def test_every_post_cutoff_extraction_gets_a_probability(spark, data_dir):
    assert all(0 <= row["p_wrong"] <= 1 for row in scored_extractions(spark, data_dir))


def test_error_model_outperforms_confidence_on_held_out_reviews(spark, data_root):
    scored = scored_extractions(spark, f"{data_root}/sf0.1")
    held_out = [row for row in scored if row["rated"] and row["verdict"] is not None]
    model_brier_score = np.mean(
        [(row["p_wrong"] - (not row["verdict"])) ** 2 for row in held_out]
    )
    baseline_brier_score = np.mean(
        [(row["confidence"] - row["verdict"]) ** 2 for row in held_out]
    )
    assert len(held_out) >= 2000 and model_brier_score <= 0.95 * baseline_brier_score


def test_post_cutoff_reviews_do_not_leak_into_scores(spark, sample_dir):
    extractions, results, reviews = read_tables(spark, sample_dir, *ARCHIVE_TABLES)
    training_results = results.filter(
        col("completed_at") < lit(quality.TRAINING_CUTOFF)
    )
    scores_with_all_reviews, scores_with_training_reviews = (
        to_sorted_tuples(
            error_model.predict_extraction_errors(
                extractions, results, reviews_df, quality.TRAINING_CUTOFF
            )
        )
        for reviews_df in (
            reviews,
            reviews.join(training_results, "result_id", "left_semi"),
        )
    )
    assert_same_rows(scores_with_all_reviews, scores_with_training_reviews)


@pytest.mark.parametrize("kept", ["false", "is_correct"])
def test_falls_back_to_confidence_without_both_classes(spark, odd_dir, kept):
    extractions, results, reviews = read_tables(spark, odd_dir, *ARCHIVE_TABLES)
    high_confidence_df = extractions.filter("confidence = 0.99")
    scores = error_model.predict_extraction_errors(
        high_confidence_df, results, reviews.filter(kept), quality.TRAINING_CUTOFF
    )
    assert_same_rows(to_sorted_tuples(scores.select("p_wrong").distinct()), [(0.01,)])


def test_rarest_of_300_labels_affects_score(spark):
    def make_extraction(result_id, pos, label, is_correct=None):
        return result_id, pos, "forms", f"label {label}", 0.9, "x 1", is_correct

    schema = """
        result_id long, pos long, model string, label string, confidence double, field_value string,
        is_correct boolean"""
    common_rows = [
        make_extraction(label, pos, label, pos >= label % 2 * 8)
        for label in range(299)
        for pos in range(12)
    ]
    rare_rows = [make_extraction(299, pos, 299, False) for pos in range(3)]
    model = error_model.train_error_model(
        spark.createDataFrame(common_rows + rare_rows, schema)
    )
    test_df = spark.createDataFrame(
        [make_extraction(1000, 0, 299), make_extraction(1000, 1, "unseen")], schema
    )
    (*_, rare_score), (*_, unseen_score) = to_sorted_tuples(
        error_model.score_extractions(model, test_df)
    )
    assert rare_score > unseen_score + 0.1
