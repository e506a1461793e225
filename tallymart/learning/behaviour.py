"""Repeat purchase prediction and customer segmentation based on order history."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.learning.classifier import classifier_quality, fit_probability
from tallymart.learning.clustering import fit_clusters, standardize
from tallymart.learning.scores import store_scores
from tallymart.operators.rows import filter_not_null
from tallymart.plans.staging import read_orders
from tallymart.scratch import materialize
from tallymart.sinks.warehouse import Warehouse

HORIZON_DAYS = 90
SEGMENTS = 5

_RECENT_DAYS = (30, 90, 365)


def build_customer_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build per-customer features from orders before ``cutoff``, labelled over the horizon."""
    age = F.datediff(F.lit(cutoff), "order_date")
    past_age = F.when(age > 0, age)
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .filter(age > -horizon_days)
        .groupBy("customer_id")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            F.count(past_age).alias("orders"),
            *[
                F.count_if(past_age <= days).alias(f"orders_{days}")
                for days in _RECENT_DAYS
            ],
            F.bool_or(age <= 0).alias("ordered_again"),
        )
        .filter(F.col("orders") > 0)
    )


def predict_repeats(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's probability of ordering within the horizon starting at ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known
    before ``cutoff``.
    """
    train_df = build_customer_features(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    feature_cols = train_df.drop("customer_id", "ordered_again").columns
    probability = fit_probability(
        train_df, {c: F.log1p(c) for c in feature_cols}, "ordered_again"
    )
    return build_customer_features(orders, cutoff, horizon_days).select(
        "customer_id", "ordered_again", probability.alias("probability")
    )


def repeat_purchase_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    holdout_start: date = defaults.HOLDOUT_START,
) -> DataFrame:
    """Predict which customers order again in the 90 days from ``holdout_start``."""
    return store_scores(
        Warehouse(spark, output_dir).table("repeat_purchase_chances"),
        predict_repeats(read_orders(spark, source_dir), holdout_start),
        partial(classifier_quality, label="ordered_again", probability="probability"),
    )


def segment_customers(
    orders: DataFrame, today: date, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster customers by k-means on their standardised log recency, tenure and order count.

    Segments are numbered from the most to the least recently active.
    """
    customers = materialize(
        filter_not_null(orders, "order_id", "customer_id")
        .filter(F.col("order_date") <= today)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
            F.datediff(F.lit(today), F.min("order_date")).alias("tenure_days"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    features = standardize(customers, [F.log1p(name) for name in customers.columns[1:]])
    return customers.withColumn(
        "segment", fit_clusters(customers, features, num_segments)
    )


def customer_segments(
    spark: SparkSession, source_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Assign customers to five segments by recency, tenure and order frequency."""
    return segment_customers(read_orders(spark, source_dir), today)
