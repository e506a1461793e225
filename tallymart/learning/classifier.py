"""Logistic regression on column expressions, with holdout evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.learning.scores import QualityMetrics, linear_score, round_to_grid
from tallymart.scratch import materialize

_SCORE_STEP = 0.0001


def fit_probability(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: str,
    grid_step: float = 0.1,
) -> Column:
    """Fit a boolean ``label`` on non-null ``features`` and return a probability expression.

    Features should be on a scale where rounding to ``grid_step`` has little impact, such as a log
    scale. Rows that are equal after rounding are aggregated into one weighted example, so each
    optimiser iteration scans a small table instead of the full training set.
    """
    binned = [
        round_to_grid(value, grid_step).alias(name) for name, value in features.items()
    ]
    examples = materialize(
        train_df.groupBy(*binned, F.col(label).cast("double").alias("label")).count()
    )
    total, positives = examples.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not total or positives in (0, total):
        return F.lit(((positives or 0) + 1) / ((total or 0) + 2))

    regression = LogisticRegression(
        weightCol="count", regParam=1 / total, maxIter=50, tol=1e-5
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    return 1 / (
        1 + F.exp(-linear_score(features.values(), model.coefficients, model.intercept))
    )


def classifier_quality(
    scored: DataFrame, label: str, probability: str
) -> QualityMetrics:
    """Return the row count, ROC AUC, mean predicted probability and observed positive rate.

    Scores are aggregated into at most 10,001 bins, and only those are collected to the driver.
    """
    bins = sorted(
        scored.groupBy(round_to_grid(F.col(probability), _SCORE_STEP))
        .agg(F.count_if(label), F.count_if(~F.col(label)))
        .collect()
    )
    positives = negatives = concordant = score_sum = 0
    for score, bin_positives, bin_negatives in bins:
        concordant += bin_positives * (negatives + bin_negatives / 2)
        score_sum += score * (bin_positives + bin_negatives)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    total = positives + negatives
    return {
        "rows": total,
        "area_under_roc": (
            concordant / (positives * negatives) if positives * negatives else None
        ),
        "mean_probability": score_sum / total if total else None,
        "true_share": positives / total if total else None,
    }
