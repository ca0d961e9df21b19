"""Predict extraction errors from the service's confidence and additional categorical features.

The categorical features (the ``trait`` column) are the model, the label, whether the confidence is valid, the
punctuation in the value and, for single-word values such as ``N/A``, the word itself. Each category seen in
reviewed extractions is target encoded as its log odds of an error relative to the overall log odds, with a
prior that smooths rare categories. A logistic regression combines the confidence with the summed encodings of
each feature kind. Cardinality is unbounded, so the category counts stay in a DataFrame.
"""

from __future__ import annotations

import math
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from scanfold.functions.columns import strip, total
from scanfold.operators import archive
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize

# Smoothing pseudo-count: each category starts with this many reviews at the overall error rate.
PRIOR_STRENGTH = 10

_FEATURE_KINDS = ("model", "label", "rated", "word", "symbol")


class ErrorModel(NamedTuple):
    """Review and error counts per category, the overall error rate, and the fitted regression."""

    tallies: DataFrame
    error_rate: float
    # Indices of the features that varied in training. A constant feature would make the regression singular.
    used: list[int]
    regression: GeneralizedLinearRegressionModel


def predict_extraction_errors(
    extractions: DataFrame, results: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on results completed before ``cutoff`` and score the extractions of those completed at or after it."""
    is_older = col("is_older")
    is_reviewed = col("is_correct").isNotNull()
    result_splits = results.select(
        "result_id", "model", (col("completed_at") < lit(cutoff)).alias("is_older")
    )
    with_verdicts = archive.join_review_verdicts(
        extractions, reviews, ["label", "confidence", "field_value"], "left"
    )
    dataset = materialize(
        archive.join_result_columns(with_verdicts, result_splits, "inner").filter(
            is_reviewed | ~is_older
        )
    )
    scoring_set = dataset.filter(~is_older).drop("is_correct")
    return score_extractions(train_error_model(dataset.filter(is_older)), scoring_set)


def train_error_model(reviewed: DataFrame) -> ErrorModel | None:
    """Fit the model on deduplicated extractions with ``model`` and ``is_correct`` columns.

    Returns None unless both classes are present.
    """
    n_examples, n_wrong = reviewed.agg(count("*"), count_if(~col("is_correct"))).first()
    if not 0 < n_wrong < n_examples:
        return None
    categories = _extract_categorical_features(
        reviewed, (~col("is_correct")).cast("int")
    )
    category_counts = materialize(
        categories.groupBy("kind", "trait").agg(
            count("*").alias("n"), F.sum("wrong").alias("n_wrong")
        )
    )
    # Dividing by n_examples makes the L2 penalty a fixed prior on each weight, so it weakens as reviews accumulate.
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="wrong",
        predictionCol="p_wrong",
        regParam=PRIOR_STRENGTH / n_examples,
        tol=1e-3,
    )
    error_rate = n_wrong / n_examples
    examples = materialize(
        _target_encode_features(categories, category_counts, error_rate)
    )
    variance_checks = (
        F.min(col("features")[i]) < F.max(col("features")[i])
        for i in range(len(_FEATURE_KINDS) + 1)
    )
    feature_indices = [
        i
        for i, has_variance in enumerate(examples.agg(*variance_checks).first())
        if has_variance
    ]
    return ErrorModel(
        category_counts,
        error_rate,
        feature_indices,
        regression.fit(_assemble_feature_vectors(examples, feature_indices)),
    )


def score_extractions(model: ErrorModel | None, extractions: DataFrame) -> DataFrame:
    """Return the key and a non-null ``p_wrong`` for each distinct extraction.

    Without a model, ``p_wrong`` falls back to one minus the confidence.
    """
    if model is None:
        return extractions.select(
            *archive.EXTRACTION_KEY, (1 - _imputed_confidence()).alias("p_wrong")
        )
    features = _target_encode_features(
        _extract_categorical_features(extractions, lit(None).cast("int")),
        model.tallies,
        model.error_rate,
    )
    return model.regression.transform(
        _assemble_feature_vectors(features, model.used)
    ).select(*archive.EXTRACTION_KEY, "p_wrong")


def _extract_categorical_features(extractions: DataFrame, target: Column) -> DataFrame:
    """Return one row per extraction and category, with ``doubt``, the error log odds implied by the confidence."""
    value = strip("field_value")
    # A single word with no digits 1-9 is a checkbox answer or a placeholder, so its text is used as the category.
    word = when(value.rlike(r"[\s1-9]"), " ").otherwise(lower(value))
    scalar_features = (
        col("model"),
        lower(strip("label")),
        archive.has_valid_confidence().cast("string"),
        word,
    )
    symbols = array_distinct(regexp_extract_all(value, lit(r"[^\p{L}\p{N} ]"), 0))
    categories = concat(
        array(*(concat_ws("=", lit(""), feature) for feature in scalar_features)),
        coalesce(symbols, array()),
    )
    smoothed_confidence = 0.001 + 0.998 * _imputed_confidence()
    exploded = extractions.select(
        *archive.EXTRACTION_KEY,
        log((1 - smoothed_confidence) / smoothed_confidence).alias("doubt"),
        target.alias("wrong"),
        posexplode(categories).alias("kind", "trait"),
    )
    return exploded.withColumn(
        "kind", least("kind", lit(_FEATURE_KINDS.index("symbol")))
    )


def _target_encode_features(
    categories: DataFrame, category_counts: DataFrame, error_rate: float
) -> DataFrame:
    """Apply leave-one-out target encoding, so that rare categories don't leak a reviewed extraction's own verdict."""
    n = coalesce("n", lit(0)) - col("wrong").isNotNull().cast("int") + PRIOR_STRENGTH
    n_wrong = (
        coalesce("n_wrong", lit(0))
        - coalesce("wrong", lit(0))
        + PRIOR_STRENGTH * error_rate
    )
    log_odds_ratio = log(n_wrong / (n - n_wrong)) - math.log(
        error_rate / (1 - error_rate)
    )
    encodings = (
        total(when(col("kind") == kind, log_odds_ratio))
        for kind in range(len(_FEATURE_KINDS))
    )
    return (
        skew_lookup_join(
            categories,
            category_counts,
            ["kind", "trait"],
            struct(*archive.EXTRACTION_KEY),
        )
        .groupBy(*archive.EXTRACTION_KEY, "doubt", "wrong")
        .agg(array("doubt", *encodings).alias("features"))
    )


def _assemble_feature_vectors(df: DataFrame, feature_indices: list[int]) -> DataFrame:
    selected_features = array(*(col("features")[i] for i in feature_indices)).cast(
        "array<double>"
    )
    return df.withColumn("features", array_to_vector(selected_features))


def _imputed_confidence() -> Column:
    return when(archive.has_valid_confidence(), col("confidence")).otherwise(0.5)
