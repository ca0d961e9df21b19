"""Extraction quality queries: exact metrics, approximate statistics and models trained on reviews."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import calibration, error_model, quality, sketches
from scanfold.queries import sql_terms as sql
from scanfold.sources.tables import read_table, read_tables

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

_MODELLED = f"""{sql.EXTRACTIONS_CTE},
modelled AS (
    SELECT extractions.*, coalesce(model, 'unknown') AS model
    FROM extractions LEFT JOIN past_results USING (result_id))"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields, pages and encounters retained at each confidence threshold, per model."""
    return quality.threshold_sweep(
        *read_tables(spark, data_dir, "past_extractions", "past_results")
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {_MODELLED},
trials AS (SELECT *, unnest([0.5, 0.7, 0.8, 0.9, 0.95, 0.99]::DOUBLE[]) AS threshold FROM modelled)
SELECT model, threshold, count(*) FILTER (confidence >= threshold) AS n_kept, n_kept / count(*) AS kept_share,
       count(DISTINCT (result_id, page)) FILTER (confidence >= threshold AND page IS NOT NULL) AS n_pages,
       count(DISTINCT (result_id, pid)) FILTER (confidence >= threshold AND pid IS NOT NULL) AS n_encounters
FROM trials GROUP BY model, threshold
"""


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize confidence and reviewed accuracy per model and label."""
    return quality.model_scorecard(
        *read_tables(
            spark, data_dir, "past_extractions", "past_results", "field_reviews"
        )
    )


MODEL_SCORECARD_SQL = f"""
WITH {_MODELLED}, {sql.VERDICTS_CTE}
SELECT model, label, count(*) AS n_extractions, count(*) FILTER (confidence >= 0.9) AS n_confident,
       avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence,
       count(is_correct) AS n_reviewed, avg(is_correct::INT) AS accuracy
FROM modelled LEFT JOIN verdicts USING (result_id, pos) WHERE label IS NOT NULL GROUP BY model, label
"""


def confidence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each model's confidence distribution (Kolmogorov-Smirnov distance)."""
    return quality.confidence_drift(
        *read_tables(spark, data_dir, "past_extractions", "past_results")
    )


CONFIDENCE_DRIFT_SQL = f"""
WITH {sql.EXTRACTIONS_CTE},
rated AS (
    SELECT model, date_trunc('month', timezone('UTC', completed_at))::DATE AS seen_in, confidence
    FROM extractions JOIN past_results USING (result_id) WHERE model IS NOT NULL AND confidence BETWEEN 0 AND 1),
months AS (
    SELECT model, seen_in AS month, count(*) AS n, avg((confidence >= 0.9)::INT) AS confident_share,
           lag(seen_in) OVER calendar AS previous, lag(count(*)) OVER calendar AS previous_n
    FROM rated GROUP BY model, seen_in WINDOW calendar AS (PARTITION BY model ORDER BY seen_in)),
gaps AS (
    SELECT months.*, abs(sum((seen_in = month)::INT) OVER upward / n
                         - sum((seen_in = previous)::INT) OVER upward / previous_n) AS gap
    FROM months JOIN rated ON months.model = rated.model AND seen_in IN (month, previous)
    WINDOW upward AS (PARTITION BY months.model, month ORDER BY confidence))
SELECT model, month, n, confident_share, max(gap) AS distance FROM gaps GROUP BY ALL
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 unreviewed low-confidence extractions per label, ranked by ascending confidence."""
    return quality.review_queue(
        *read_tables(
            spark, data_dir, "past_extractions", "field_reviews", "past_results"
        )
    )


REVIEW_QUEUE_SQL = f"""
WITH {sql.EXTRACTIONS_CTE}, {sql.VERDICTS_CTE}
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY confidence, result_id, pos))::INT AS queue_no,
       result_id, pos, page, confidence, document_path
FROM extractions ANTI JOIN verdicts USING (result_id, pos) LEFT JOIN past_results USING (result_id)
WHERE label IS NOT NULL AND confidence < 0.9 QUALIFY queue_no <= 100
"""


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per model and label, to help choose thresholds."""
    return sketches.confidence_quantiles(
        *read_tables(spark, data_dir, "past_extractions", "past_results")
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct patient counts."""
    return sketches.distinct_patients(
        *read_tables(spark, data_dir, "past_extractions", "past_results")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that account for at least 1% of their label's values."""
    return sketches.frequent_values(read_table(spark, data_dir, "past_extractions"))


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's confidence scores to the probability that an extraction is correct."""
    tables = read_tables(
        spark, data_dir, "past_extractions", "past_results", "field_reviews"
    )
    return calibration.calibrate_confidence(*tables)


def learn_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each label's lowest confidence threshold that gives at least 95% accuracy on reviewed fields."""
    return calibration.learn_label_thresholds(
        *read_tables(spark, data_dir, "past_extractions", "field_reviews")
    )


LEARN_LABEL_THRESHOLDS_SQL = f"""
WITH {sql.EXTRACTIONS_CTE}, {sql.VERDICTS_CTE},
candidates AS (
    SELECT label, confidence, count(*) OVER downward AS kept, sum(is_correct::INT) OVER downward AS correct,
           kept >= 10 AND 100 * correct >= 95 * kept AS qualifies
    FROM extractions JOIN verdicts USING (result_id, pos) WHERE label IS NOT NULL AND confidence BETWEEN 0 AND 1
    WINDOW downward AS (PARTITION BY label ORDER BY confidence DESC))
SELECT label, count(*) AS n_reviewed, min(confidence) FILTER (qualifies) AS threshold,
       coalesce(max(kept) FILTER (qualifies), 0) AS n_kept,
       arg_max(correct / kept, kept) FILTER (qualifies) AS kept_accuracy
FROM candidates GROUP BY label
"""


def predict_extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability of each extraction since ``TRAINING_CUTOFF``, training on earlier reviews."""
    tables = read_tables(
        spark, data_dir, "past_extractions", "past_results", "field_reviews"
    )
    return error_model.predict_extraction_errors(*tables, TRAINING_CUTOFF)
