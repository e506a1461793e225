"""A four-week forecast of the daily order count."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.learning.scores import QualityMetrics, linear_score, store_scores
from tallymart.operators.calendar import fill_missing_dates
from tallymart.plans.staging import read_orders
from tallymart.scratch import materialize
from tallymart.sinks.warehouse import Warehouse

HORIZON_DAYS = 28

_YEAR_DAYS = 365.25
_HALF_LIFE_DAYS = 180
_OUTLIER_WIDTH = 4


def forecast_orders(
    orders: DataFrame,
    history_start: date,
    start: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual distinct order counts for each day of the horizon from ``start``.

    The log count is regressed on trend, day of week and yearly seasonality, with recent days
    weighted more heavily. A second fit downweights outliers with large residuals in the first fit,
    such as promotions and closures.
    """
    day = F.col("date_day")
    end = start + timedelta(horizon_days - 1)
    counts = (
        orders.filter(F.col("order_date").between(history_start, end))
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(F.count_distinct("order_id").alias("actual_orders"))
    )
    daily_counts = materialize(fill_missing_dates(counts, history_start, end))

    days_ahead = F.datediff(day, F.lit(start))
    years = days_ahead / _YEAR_DAYS
    features = [
        years,
        *[(F.weekday(day) == weekday).cast("double") for weekday in range(6)],
        *[
            fn(2 * math.pi * harmonic * years)
            for harmonic in (1, 2)
            for fn in (F.sin, F.cos)
        ],
    ]
    history = daily_counts.filter(day < start).withColumn(
        "label", F.log1p("actual_orders")
    )
    decay = F.pow(F.lit(2), days_ahead / _HALF_LIFE_DAYS)
    error = F.abs(F.col("label") - _fit(history, features, decay))
    median_error = history.agg(F.median(error)).first()[0] or 1
    log_forecast = _fit(
        history, features, decay / (1 + (error / (_OUTLIER_WIDTH * median_error)) ** 4)
    )
    return daily_counts.filter(day >= start).withColumn(
        "forecast_orders", F.greatest(F.expm1(log_forecast), F.lit(0.0))
    )


def forecast_quality(forecast: DataFrame) -> QualityMetrics:
    """Return the mean absolute error and the mean actual order count."""
    error = F.abs(F.col("forecast_orders") - F.col("actual_orders"))
    metrics = forecast.agg(
        F.avg(error).alias("mean_absolute_error"),
        F.avg("actual_orders").alias("mean_orders"),
    )
    return metrics.first().asDict()


def daily_orders_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    history_start: date = defaults.HISTORY_START,
    start: date = defaults.FORECAST_START,
) -> DataFrame:
    """Forecast the dashboard's daily order count and evaluate it against actuals."""
    forecast = forecast_orders(read_orders(spark, source_dir), history_start, start)
    table = Warehouse(spark, output_dir).table("daily_orders_forecast")
    return store_scores(table, forecast, forecast_quality)


def _fit(history: DataFrame, features: list[Column], weight: Column) -> Column:
    vector = array_to_vector(F.array(*features))
    examples = history.withColumns({"features": vector, "weight": weight})
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4).fit(
        examples
    )
    return linear_score(features, model.coefficients, model.intercept)
