"""Approximations from small, mergeable sketches for metrics that are costly to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import month_of
from tallymart.operators.rows import filter_not_null
from tallymart.plans.staging import read_orders
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
_PERCENTS = (50, 90, 99)


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customer ids for each order date."""
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week, month and year by merging the daily sketches."""
    period_starts = [
        F.trunc("order_date", grain).alias(grain) for grain in ("week", "month", "year")
    ]
    return (
        sketches.select(
            "row_count", "sketch", F.col("order_date").alias("day"), *period_starts
        )
        .unpivot(["row_count", "sketch"], None, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``daily_customer_sketches`` and estimate customers per period from that table alone."""
    table = Warehouse(spark, output_dir).table("daily_customer_sketches")
    return estimate_customers_by_period(
        table.replace(build_daily_sketches(read_orders(spark, source_dir))).read()
    )


def estimate_quantiles(raw_payments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 payment amounts in cents, per month and payment method."""
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in _PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(raw_payments, "amount")
        .groupBy(month_of("created").alias("created_month"), "payment_method")
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[i].alias(f"p{percent}_cents")
                for i, percent in enumerate(_PERCENTS)
            ],
        )
    )


def approx_payment_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate payment amount percentiles by month and payment method."""
    return estimate_quantiles(read_source(spark, source_dir, "raw_payment"))
