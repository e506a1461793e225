"""Risk models for payment failures and order returns."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.learning.classifier import classifier_quality, fit_probability
from tallymart.learning.scores import store_scores
from tallymart.operators.joins import SaltedJoin
from tallymart.operators.rows import filter_not_null
from tallymart.operators.sizes import with_accurate_size
from tallymart.plans.staging import (
    PAYMENT_METHODS,
    RETURN_STATES,
    current_orders,
    current_payments,
    read_payments,
)
from tallymart.scratch import materialize
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source

# Pseudo-count of orders used to smooth each customer's return rate towards the global rate.
_PRIOR_ORDERS = 10


def score_charges(payments: DataFrame, holdout_start: date) -> DataFrame:
    """Fit failure risk on the method and amount of current payments and score the holdout set."""
    charges = materialize(
        filter_not_null(payments, "created_at")
        .filter((F.col("amount") > 0) & F.col("state").isin("completed", "failed"))
        .select(
            "payment_id",
            "payment_method",
            _log_amount(F.col("amount")).alias("size"),
            (F.col("state") == "failed").alias("failed"),
            (F.col("created_at") >= holdout_start).alias("held_out"),
        )
    )
    features = {"size": F.col("size")} | {
        method: F.col("payment_method").eqNullSafe(method).cast("int")
        for method in PAYMENT_METHODS
    }
    risk = fit_probability(charges.filter(~F.col("held_out")), features, "failed")
    return charges.filter("held_out").select("payment_id", "failed", risk.alias("risk"))


def payment_failure_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    holdout_start: date = defaults.HOLDOUT_START,
) -> DataFrame:
    """Predict the failure probability of charges created on or after ``holdout_start``."""
    payments = current_payments(read_source(spark, source_dir, "raw_payment"))
    return store_scores(
        Warehouse(spark, output_dir).table("payment_failure_risks"),
        score_charges(payments, holdout_start),
        partial(classifier_quality, label="failed", probability="risk"),
    )


def score_orders(
    orders: DataFrame, payments: DataFrame, holdout_start: date
) -> DataFrame:
    """Fit return risk on finished orders before ``holdout_start`` and score the holdout set.

    The features are the order amount, payment methods and the customer's leave-one-out return rate
    on training orders. Refunds are excluded to avoid target leakage.
    """
    finished = materialize(
        filter_not_null(orders, "order_date")
        .filter(F.col("state").isin("completed", *RETURN_STATES))
        .join(_max_charges_by_method(payments), "order_id", "left")
        .fillna(0.0, [*PAYMENT_METHODS, "other"])
        .withColumn("returned", F.col("state").isin(*RETURN_STATES))
        .withColumn("training", F.col("order_date") < holdout_start)
    )
    is_train = F.col("training")
    is_returned = F.col("returned")
    aggs = [F.count("*").alias("orders"), F.count_if(is_returned).alias("returns")]
    total_orders, total_returns = finished.filter(is_train).agg(*aggs).first()
    global_rate = (total_returns + 1) / (total_orders + 2)
    customer_stats = with_accurate_size(
        finished.filter(is_train).groupBy("customer_id").agg(*aggs)
    )

    other_orders = F.zeroifnull(F.col("orders") - is_train.cast("int"))
    other_returns = F.zeroifnull(
        F.col("returns") - (is_train & is_returned).cast("int")
    )
    return_rate = (other_returns + _PRIOR_ORDERS * global_rate) / (
        other_orders + _PRIOR_ORDERS
    )
    total_charged = sum(F.col(method) for method in (*PAYMENT_METHODS, "other"))
    features = {
        "customer_odds": F.log(return_rate / (1 - return_rate)),
        "size": _log_amount(total_charged),
        "unpaid": (total_charged == 0).cast("int"),
    } | {f"by_{method}": (F.col(method) > 0).cast("int") for method in PAYMENT_METHODS}

    customer_join = SaltedJoin("customer_id", finished)
    train_df = customer_join.join(finished.filter(is_train), customer_stats, "left")
    risk = fit_probability(train_df, features, "returned")
    holdout_df = customer_join.join(finished.filter(~is_train), customer_stats, "left")
    return holdout_df.select("order_id", "returned", risk.alias("risk"))


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    holdout_start: date = defaults.HOLDOUT_START,
) -> DataFrame:
    """Predict the return probability of orders dated on or after ``holdout_start``."""
    orders = current_orders(read_source(spark, source_dir, "raw_orders"))
    return store_scores(
        Warehouse(spark, output_dir).table("return_risks"),
        score_orders(orders, read_payments(spark, source_dir), holdout_start),
        partial(classifier_quality, label="returned", probability="risk"),
    )


def _max_charges_by_method(payments: DataFrame) -> DataFrame:
    """Return each order's maximum charge per method, so retries and duplicates count only once."""
    method = F.col("payment_method")
    amount = F.col("amount").cast("double")
    category = F.when(method.isin(*PAYMENT_METHODS), method).otherwise("other")
    return (
        payments.filter(amount > 0)
        .groupBy("order_id")
        .agg(
            *[
                F.max(F.when(category == m, amount)).alias(m)
                for m in (*PAYMENT_METHODS, "other")
            ]
        )
    )


def _log_amount(amount: Column) -> Column:
    return F.log1p(amount.cast("double"))
