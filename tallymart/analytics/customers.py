"""Customer cohort retention and RFM (recency, frequency, monetary value) scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import month_of
from tallymart.functions.money import TOTAL_TYPE, ratio, total
from tallymart.operators.quantiles import exact_quantiles
from tallymart.operators.rows import filter_not_null
from tallymart.plans.staging import (
    current_orders,
    current_payments,
    is_settled,
    read_customers,
    read_orders,
)
from tallymart.scratch import materialize
from tallymart.sources.catalog import read_source

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month."""
    month = F.col("order_month")
    active_count = F.col("active_customers")
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .select("customer_id", month_of("order_date").alias("order_month"))
        .distinct()
        .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", F.months_between(month, "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max(active_count).over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", ratio(active_count, "cohort_size"))
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer retention by month of first order."""
    return compute_cohort_retention(
        read_customers(spark, source_dir), read_orders(spark, source_dir)
    )


def score_customers(orders: DataFrame, payments: DataFrame, today: date) -> DataFrame:
    """Compute recency, frequency and lifetime amount from current rows, with quintile scores.

    A score is 1 plus one point for each full 20% of customers who rank strictly lower. Counting
    the quintile bounds below the value is equivalent, so twelve bounds replace three global sorts.
    """
    paid_by_order = (
        payments.filter(is_settled())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    customers = materialize(
        filter_not_null(orders, "customer_id")
        .filter(F.col("order_date") <= today)
        .join(paid_by_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            total("paid").alias("lifetime_amount"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "amount_score": F.col("lifetime_amount"),
    }
    unpivoted = customers.select(
        [metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()]
    ).unpivot([], list(metrics), "score", "merit")
    quintiles = exact_quantiles(unpivoted, ["score"], "merit", _QUINTILES)
    bounds = {name: values for name, *values in quintiles.collect()}
    return customers.withColumns(
        {
            name: sum(
                [(metric > bound).cast("int") for bound in bounds.get(name, [])],
                F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def customer_value_scores(
    spark: SparkSession, source_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and lifetime amount paid."""
    orders = current_orders(read_source(spark, source_dir, "raw_orders"))
    payments = current_payments(read_source(spark, source_dir, "raw_payment"))
    return score_customers(orders, payments, today)
