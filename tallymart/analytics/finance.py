"""Finance reports on payments: reported amounts, amounts by payment method, and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import month_of
from tallymart.functions.money import amount_or_zero, reported_amount, total
from tallymart.operators.joins import lookup_join
from tallymart.plans.staging import (
    COUPON_DISCOUNT,
    PAYMENT_METHODS,
    current_orders,
    current_payments,
    is_settled,
    read_orders,
    read_payments,
)
from tallymart.sources.catalog import read_source


def scaled_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payment's dollar amount and its reported amount at 2, 1 and 0 decimal places."""
    amounts = [
        reported_amount("amount", decimals=n).alias(f"amount_{n}") for n in (2, 1, 0)
    ]
    payments = read_payments(spark, source_dir)
    return payments.select("payment_id", F.col("amount").alias("dollars"), *amounts)


def pivot_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Pivot each current order's settled amounts by method, grouping unknown methods as other."""
    method = F.col("payment_method")
    conditions = {f"{name}_amount": method == name for name in PAYMENT_METHODS}
    conditions["other_amount"] = method.isNull() | ~method.isin(*PAYMENT_METHODS)
    conditions["total_amount"] = F.lit(True)
    settled_totals = (
        payments.filter(is_settled())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            *[
                F.sum(F.when(condition, F.col("amount"))).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    return orders.join(settled_totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.zeroifnull("payment_count").alias("payment_count"),
        *[amount_or_zero(name).alias(name) for name in conditions],
    )


def order_payment_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exactly one row per order, with a settled amount column for each payment method."""
    orders = current_orders(read_source(spark, source_dir, "raw_orders"))
    return pivot_payments(
        orders, current_payments(read_source(spark, source_dir, "raw_payment"))
    )


def compute_discount_cost(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute gross amount, coupon discount and net amount of the order facts by order month."""
    is_coupon = F.col("payment_method") == "coupon"
    payment_totals = payments.groupBy("order_id").agg(
        F.count_if(is_coupon).alias("coupons"),
        F.sum("amount").alias("gross"),
        F.sum(F.when(is_coupon, F.col("amount"))).alias("by_coupon"),
    )
    gross = total("gross")
    discount = total("by_coupon") * COUPON_DISCOUNT
    return (
        lookup_join(orders, payment_totals, "order_id")
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            F.zeroifnull(F.sum("coupons")).alias("coupon_payments"),
            gross.alias("gross_amount"),
            discount.cast("decimal(28,4)").alias("discount_amount"),
            (gross - discount).cast("decimal(28,4)").alias("net_amount"),
        )
    )


def coupon_discount_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the monthly cost of applying the coupon discount defined in staging."""
    return compute_discount_cost(
        read_orders(spark, source_dir), read_payments(spark, source_dir)
    )
