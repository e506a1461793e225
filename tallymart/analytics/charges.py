"""Payment anomaly reports: duplicate charges, failed payments and refund overruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.money import TOTAL_TYPE
from tallymart.operators.joins import filter_above_group_min
from tallymart.operators.ordered import OrderedGroups
from tallymart.operators.rows import filter_not_null
from tallymart.plans.staging import (
    current_payments,
    is_settled,
    is_settled_charge,
    stage_payments,
)
from tallymart.sources.catalog import read_source

_DUPLICATE_CHARGE_KEY = ("order_id", "payment_method", "amount", "created_at")


def find_duplicate_charges(raw_payments: DataFrame) -> DataFrame:
    """Return settled charges that match a lower-id charge on order, method, amount and date."""
    charges = filter_not_null(
        current_payments(raw_payments).filter(is_settled_charge()),
        *_DUPLICATE_CHARGE_KEY,
    )
    probe = stage_payments(raw_payments)
    return (
        filter_above_group_min(
            charges,
            _DUPLICATE_CHARGE_KEY,
            "payment_id",
            "original_payment_id",
            probe=probe,
        )
        .withColumn("amount", F.col("amount").cast("decimal(24,2)"))
        .select("payment_id", "original_payment_id", "order_id", "created_at", "amount")
    )


def duplicate_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate charges, ignoring redeliveries of the same payment record."""
    return find_duplicate_charges(read_source(spark, source_dir, "raw_payment"))


def find_recoveries(raw_payments: DataFrame) -> DataFrame:
    """Match each failed payment to its order's next settled charge, sorted by date and then id."""
    is_failed = F.col("state") == "failed"
    attempts = (
        current_payments(raw_payments)
        .filter(is_failed | is_settled_charge())
        .select("payment_id", "order_id", "created_at", is_failed.alias("failed"))
    )
    successful_charge = F.when(~F.col("failed"), F.struct("payment_id", "created_at"))
    recovery = F.when(
        F.isnotnull("order_id") & F.isnotnull("created_at"), F.col("next_success")
    )
    return (
        OrderedGroups(raw_payments, ["order_id"], ["created_at", "payment_id"])
        .scan(attempts, after={"next_success": successful_charge})
        .filter("failed")
        .select(
            "payment_id",
            "order_id",
            F.col("created_at").alias("failed_on"),
            recovery["payment_id"].alias("recovery_payment_id"),
            F.datediff(recovery["created_at"], "created_at").alias("days_to_recover"),
        )
    )


def failed_payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the recovery charge and days to recovery for each failed payment."""
    return find_recoveries(read_source(spark, source_dir, "raw_payment"))


def find_refund_overruns(raw_payments: DataFrame) -> DataFrame:
    """Return settled refunds that leave their order's running ``balance`` negative.

    Current settled payments are sorted by date, then charges before refunds, then id.
    Payments with a null order id, date or amount cannot be sequenced and are excluded.
    """
    columns = ("payment_id", "order_id", "created_at", "amount")
    settled = filter_not_null(
        current_payments(raw_payments).filter(is_settled()), *columns
    )
    transactions = settled.select(*columns, (F.col("amount") < 0).alias("is_refund"))
    balance = (F.col("earlier") + F.col("amount")).cast(TOTAL_TYPE)
    return (
        OrderedGroups(
            raw_payments, ["order_id"], ["created_at", "is_refund", "payment_id"]
        )
        .scan(transactions, sums={"earlier": F.col("amount")})
        .filter(F.col("is_refund") & (balance < 0))
        .withColumns(
            {"amount": F.col("amount").cast("decimal(24,2)"), "balance": balance}
        )
        .select(*columns, "balance")
    )


def refund_overruns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report refunds that exceeded the order's balance, even if a later charge offset them."""
    return find_refund_overruns(read_source(spark, source_dir, "raw_payment"))
