"""Revenue ledger reports: payment reconciliation, receivables aging and restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import month_of
from tallymart.functions.money import TOTAL_TYPE, amount_or_zero, total
from tallymart.incremental.current import filter_active_entries
from tallymart.operators.rows import get_latest_rows, union_all, filter_not_null
from tallymart.plans.staging import current_payments, is_settled
from tallymart.sources.catalog import read_source

# Maps each aging bucket to its maximum age in days (inclusive).
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}


def sum_paid_and_booked(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Sum settled payments and ledger entries per order.

    A total is null if its source has no rows for the order. Aggregating a union avoids a join.
    """
    paid = payments.filter(is_settled()).select(
        "order_id", amount_or_zero("amount").alias("paid")
    )
    booked = entries.select("order_id", amount_or_zero("amount").alias("booked"))
    return (
        filter_not_null(union_all([paid, booked]), "order_id")
        .groupBy("order_id")
        .agg(
            F.sum("paid").cast(TOTAL_TYPE).alias("paid_amount"),
            F.sum("booked").cast(TOTAL_TYPE).alias("booked_amount"),
        )
    )


def reconcile(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Return orders whose settled payment and ledger totals differ or exist in only one source."""
    paid = F.col("paid_amount")
    booked = F.col("booked_amount")
    status = F.when(booked.isNull(), "only_paid").when(paid.isNull(), "only_booked")
    return (
        sum_paid_and_booked(payments, entries)
        .filter(~paid.eqNullSafe(booked))
        .select(
            "order_id",
            status.otherwise("differs").alias("status"),
            paid,
            booked,
            (amount_or_zero(paid) - amount_or_zero(booked))
            .cast(TOTAL_TYPE)
            .alias("difference"),
        )
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile current payments against active revenue ledger entries for each order."""
    return reconcile(*_current_payments_and_entries(spark, source_dir))


def age_receivables(payments: DataFrame, entries: DataFrame, today: date) -> DataFrame:
    """Aggregate booked but unpaid revenue as of ``today`` into aging buckets by entry date.

    Rows dated after ``today`` are excluded. An order's settled payments (net of refunds) and
    negative entries are applied to its entries in FIFO order, with undated entries first. An order
    is counted in every bucket in which it has an open entry.
    """
    amount = amount_or_zero("amount")
    day = F.col("revenue_date")
    booked = entries.filter(day.isNull() | (day <= today)).select(
        "order_id",
        day,
        F.greatest(amount, F.lit(0)).alias("owed"),
        F.greatest(-amount, F.lit(0)).alias("credit"),
    )
    within_cutoff = F.col("created_at").isNull() | (F.col("created_at") <= today)
    paid = payments.filter(is_settled() & within_cutoff).select(
        "order_id", amount.alias("credit"), F.lit(True).alias("is_payment")
    )
    # Each order has at most one row per day, so window partition size is bounded by the date range.
    order_window = Window.partitionBy("order_id")
    outstanding = F.sum("owed").over(order_window.orderBy(day)) - F.sum("credit").over(
        order_window
    )
    age = F.datediff(F.lit(today), day)
    age_band = F.when(age.isNull(), "undated")
    for name, max_days in AGE_BANDS.items():
        age_band = age_band.when(age <= max_days, name)
    return (
        filter_not_null(union_all([booked, paid]), "order_id")
        .groupBy("order_id", day)
        .agg(
            *[total(c).alias(c) for c in ("owed", "credit")],
            F.count("is_payment").alias("paid"),
        )
        .select(
            "order_id",
            age_band.otherwise("older").alias("age_band"),
            F.least("owed", outstanding).alias("open"),
            (F.sum("paid").over(order_window) == 0).alias("never_paid"),
        )
        .filter(F.col("open") > 0)
        .groupBy("order_id", "age_band", "never_paid")
        .agg(F.sum("open").alias("open"))
        .groupBy("age_band")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("never_paid").alias("never_paid"),
            total("open").alias("open_amount"),
        )
    )


def receivables_aging(
    spark: SparkSession, source_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Report booked but unpaid revenue by aging bucket."""
    return age_receivables(*_current_payments_and_entries(spark, source_dir), today)


def compute_restatements(revenue: DataFrame) -> DataFrame:
    """Compute each revenue month's booked amount as of every load month that changed it.

    Each version of an entry adds its amount in the load month it takes effect and is reversed in
    that of the next version. Rows with a null load timestamp form a null month, which sorts first.
    """
    min_date = F.lit(date.min.isoformat()).cast("date")
    entries = revenue.withColumn(
        "load_month", F.coalesce(month_of("load_timestamp"), min_date)
    )
    load_month = F.col("load_month")
    amount = amount_or_zero("amount")
    next_load_month = F.lead(load_month).over(
        Window.partitionBy("revenue_id").orderBy(load_month)
    )
    versions = get_latest_rows(entries, ["revenue_id", "load_month"], "load_timestamp")
    deltas = filter_active_entries(
        versions.withColumn("until", next_load_month)
    ).select(
        month_of("revenue_date").alias("revenue_month"),
        F.stack(F.lit(2), load_month, amount, "until", -amount).alias(
            "load_month", "change"
        ),
    )
    cumulative_window = Window.partitionBy("revenue_month").orderBy(load_month)
    return (
        filter_not_null(deltas, "load_month")
        .groupBy("revenue_month", F.nullif(load_month, min_date).alias("load_month"))
        .agg(total("change").alias("change"))
        .filter(F.col("change") != 0)
        .withColumn(
            "booked_amount", F.sum("change").over(cumulative_window).cast(TOTAL_TYPE)
        )
    )


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report changes to monthly revenue from late-arriving entries, corrections and deletions."""
    return compute_restatements(read_source(spark, source_dir, "revenue"))


def _current_payments_and_entries(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    payments = current_payments(read_source(spark, source_dir, "raw_payment"))
    ledger = get_latest_rows(
        read_source(spark, source_dir, "revenue"), "revenue_id", "load_timestamp"
    )
    return payments, filter_active_entries(ledger)
