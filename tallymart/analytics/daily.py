"""Daily time series for dashboards.

Each report first aggregates orders to a few metrics per day in parallel. Windows that span all
dates process only these aggregates, so their input size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import day_of, month_of
from tallymart.functions.money import TOTAL_TYPE, total
from tallymart.operators.calendar import FIRST_DAY, LAST_DAY, fill_missing_dates
from tallymart.operators.rows import get_latest_rows, filter_not_null
from tallymart.plans.marts import aggregate_report
from tallymart.plans.staging import RETURN_STATES, StagedTables, read_orders, read_shop
from tallymart.sources.catalog import read_source

ACTIVITY_WINDOWS = (1, 7, 28)
DAYS_IN_52_WEEKS = 364


def summarize_days(
    tables: StagedTables, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Aggregate distinct orders, customers, returned orders and reported amount by order date."""
    day = F.col("order_date").alias("date_day")
    order_id = F.col("order_id")
    order_metrics = (
        aggregate_report(tables)
        .groupBy(order_id, day)
        .agg(
            F.bool_or(F.col("state").isin(*RETURN_STATES)).alias("returned"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("date_day")
        .agg(
            F.count(order_id).alias("orders"),
            F.count(F.when(F.col("returned"), order_id)).alias("returned_orders"),
            total("amount").alias("amount"),
        )
    )
    customer_counts = tables.orders.groupBy(day).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    metric_columns = ["orders", "customers", "returned_orders", "amount"]
    return fill_missing_dates(
        order_metrics.join(customer_counts, "date_day").select(
            "date_day", *metric_columns
        ),
        first,
        last,
    )


def daily_orders(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report daily orders, customers, returns and reported amount, including days with no orders."""
    return summarize_days(read_shop(spark, source_dir), first, last)


def accumulate_revenue(
    tables: StagedTables, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Sum the reported amount by payment date, and add rolling and cumulative totals."""
    daily_amounts = fill_missing_dates(
        aggregate_report(tables, by=["created_at"])
        .groupBy(F.col("created_at").alias("date_day"))
        .agg(total("amount").alias("amount")),
        first,
        last,
    )
    date_window = Window.orderBy("date_day")
    sum_windows = {
        "last_7_days": date_window.rowsBetween(-6, 0),
        "last_28_days": date_window.rowsBetween(-27, 0),
        "month_to_date": date_window.partitionBy(month_of("date_day")),
        "running_total": date_window,
    }
    return daily_amounts.withColumns(
        {
            name: F.sum("amount").over(window).cast(TOTAL_TYPE)
            for name, window in sum_windows.items()
        }
        | {"year_ago": F.lag("amount", DAYS_IN_52_WEEKS).over(date_window)}
    )


def cumulative_revenue(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return rolling, month-to-date, cumulative and year-ago reported amounts for each day."""
    return accumulate_revenue(read_shop(spark, source_dir), first, last)


def count_active_customers(
    orders: DataFrame,
    window_sizes: Sequence[int] = ACTIVITY_WINDOWS,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Compute exact distinct counts of customers with an order in each rolling N-day window.

    Each customer is attributed only to their most recent order date, until their next order.
    This turns the distinct counts into sums over a small histogram of order dates and gaps.
    """
    max_days = max(window_sizes)
    day = F.col("order_date")
    next_order_date = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    active_counts = [
        F.sum(F.when(F.col("age") < n, F.col("count"))).alias(f"active_{n}")
        for n in window_sizes
    ]
    return fill_missing_dates(
        filter_not_null(orders, "customer_id")
        .filter(day.between(first - timedelta(max_days), last))
        .select("customer_id", day)
        .distinct()
        .select(
            day, F.least(F.datediff(next_order_date, day), F.lit(max_days)).alias("gap")
        )
        .groupBy(day, "gap")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add(day, F.col("age")).alias("date_day"))
        .agg(*active_counts),
        first,
        last,
    )


def active_customers_rolling(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report rolling 1-, 7- and 28-day active customer counts for each day."""
    return count_active_customers(
        read_orders(spark, source_dir), first=first, last=last
    )


def count_orders_by_state(raw_orders: DataFrame, first: date, last: date) -> DataFrame:
    """Count orders by state at the end of each day, using the latest row loaded as of that day.

    Each order emits +1 on the day it enters a state and -1 on the day it leaves, which avoids
    exploding orders across the days in between. The window sees at most one row per order per day.
    """
    day = F.col("date_day")
    load_date = day_of("_etl_loaded_at")
    versions = raw_orders.filter(load_date <= last).select(
        "id",
        F.greatest(load_date, F.lit(first)).alias("date_day"),
        "state",
        "_etl_loaded_at",
    )
    state_intervals = get_latest_rows(
        versions, ["id", "date_day"], "_etl_loaded_at"
    ).withColumn("left_on", F.lead(day).over(Window.partitionBy("id").orderBy(day)))
    deltas = state_intervals.select(
        "state",
        F.stack(F.lit(2), day, F.lit(1), F.col("left_on"), F.lit(-1)).alias(
            "date_day", "change"
        ),
    )
    state_window = Window.partitionBy("state").orderBy(day)
    return (
        filter_not_null(deltas, "date_day")
        .groupBy("state", day)
        .agg(F.sum("change").alias("change"))
        .withColumn("orders", F.sum("change").over(state_window))
        .withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead(day).over(state_window), 1), F.lit(last)),
        )
        .filter(F.col("orders") > 0)
        .select(
            F.explode(F.sequence(day, "until")).alias("date_day"), "state", "orders"
        )
    )


def orders_by_state_daily(
    spark: SparkSession, source_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Report end-of-day order counts by state (e.g. pending returns) through ``today``."""
    return count_orders_by_state(
        read_source(spark, source_dir, "raw_orders"), FIRST_DAY, today
    )
