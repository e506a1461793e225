"""Helpers for applying fitted models and storing their scores and quality metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.sinks.tables import Table

log = logging.getLogger(__name__)

QualityMetrics = dict[str, float | None]


def round_to_grid(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step`` using floats, which are much faster than decimals."""
    return F.rint(value / step) * step


def linear_score(
    features: Iterable[Column], weights: Iterable[float], intercept: float
) -> Column:
    """Return a fitted linear model as a column expression that Spark compiles into the query."""
    return sum(
        (x * float(w) for x, w in zip(features, weights, strict=True)), F.lit(intercept)
    )


def store_scores(
    table: Table, scores: DataFrame, evaluate: Callable[[DataFrame], QualityMetrics]
) -> DataFrame:
    """Overwrite ``table`` with the holdout scores and return the stored rows.

    Quality metrics are logged and recorded in the table's progress metadata as ``holdout_quality``.
    """
    stored = table.replace(scores, holdout_quality=None).read()
    metrics = evaluate(stored)
    table.note(holdout_quality=metrics)
    log.info("Holdout quality of %s: %s", table.path, metrics)
    return stored
