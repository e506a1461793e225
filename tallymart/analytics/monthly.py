"""Monthly dashboard reports over the reporting table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_of
from tallymart.functions.money import TOTAL_TYPE, ratio, total
from tallymart.operators.rows import filter_not_null
from tallymart.operators.sizes import materialize_if_large
from tallymart.operators.subtotals import compute_subtotals
from tallymart.plans.marts import aggregate_report
from tallymart.plans.staging import StagedTables, read_shop
from tallymart.scratch import materialize

CUBE_DIMENSIONS = ("order_month", "state", "payment_method")


def summarize_returns(tables: StagedTables) -> DataFrame:
    """Aggregate returns, pending returns and returned amount by order month and payment method."""
    order_id = F.col("order_id")
    returned = F.col("returned")
    in_returned_state = F.col("state").eqNullSafe("returned")
    metrics = {
        "orders": F.count(order_id),
        "returned_orders": F.count(F.when(returned, order_id)),
        "pending_orders": F.count(F.when(F.col("pending") & ~returned, order_id)),
        "return_rate": ratio(
            F.count(F.when(F.col("pending") | returned, order_id)), F.count(order_id)
        ),
        "returned_amount": total("returned_amount"),
    }
    return (
        aggregate_report(tables, by=["payment_method"])
        .groupBy(
            order_id, month_of("order_date").alias("order_month"), "payment_method"
        )
        .agg(
            F.bool_or(in_returned_state).alias("returned"),
            F.bool_or(F.col("state").eqNullSafe("return_pending")).alias("pending"),
            F.sum(F.when(in_returned_state, F.col("charged"))).alias("returned_amount"),
        )
        .groupBy("order_month", "payment_method")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def return_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report return counts and amounts. An order is counted under each of its payment methods."""
    return summarize_returns(read_shop(spark, source_dir))


def build_cube(tables: StagedTables) -> DataFrame:
    """Compute row count, distinct orders and customers, and amount for every cube grouping set.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state, 1 for method.
    """
    report = materialize(
        aggregate_report(tables, by=["payment_method"])
        .withColumn("order_month", month_of("order_date"))
        .drop("order_date", "charged")
    )
    cube = compute_subtotals(
        report,
        groupings=[
            dims
            for size in (3, 2, 1, 0)
            for dims in combinations(CUBE_DIMENSIONS, size)
        ],
        sums={"report_rows": F.sum("report_rows"), "amount": F.sum("amount")},
        distinct_ids={"orders": "order_id", "customers": "customer_id"},
    )
    return cube.withColumns(
        {
            "report_rows": F.zeroifnull("report_rows"),
            "amount": F.col("amount").cast(TOTAL_TYPE),
        }
    ).select(
        "rolled_up", *CUBE_DIMENSIONS, "report_rows", "orders", "customers", "amount"
    )


def order_metrics_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report dashboard totals for every combination of month, order state and payment method."""
    return build_cube(read_shop(spark, source_dir))


def split_new_and_returning(tables: StagedTables) -> DataFrame:
    """Aggregate known customers and amounts by month, as new (first order month) or returning."""
    month = F.col("order_month")
    is_new = F.col("is_new")
    monthly_totals = (
        _customer_months(tables)
        .join(
            tables.customers.select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
        .withColumn(
            "is_new", month == F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(month)
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
            total(F.when(is_new, F.col("amount"))).alias("new_amount"),
            total(F.when(~is_new, F.col("amount"))).alias("returning_amount"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    amount = F.col("new_amount") + F.col("returning_amount")
    month_window = Window.orderBy(month)
    is_consecutive = F.lag(month).over(month_window) == F.add_months(month, -1)
    previous_amount = F.when(is_consecutive, F.lag(amount).over(month_window))
    return monthly_totals.withColumn(
        "growth", ratio(amount - previous_amount, previous_amount)
    )


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report new and returning customers by month, with month-over-month growth in amount."""
    return split_new_and_returning(read_shop(spark, source_dir))


def rank_customers(tables: StagedTables, top: int) -> DataFrame:
    """Return each month's ``top`` customers by reported amount, breaking ties by lowest id.

    Each task computes a local top N per month, so only those rows are shuffled for ranking.
    """
    amounts = materialize_if_large(filter_not_null(_customer_months(tables), "amount"))
    month_totals = amounts.groupBy("order_month").agg(
        F.sum("amount").alias("month_total")
    )
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("amount"), "customer_id"
    )
    return (
        amounts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .join(month_totals, "order_month")
        .withColumn("month_share", ratio("amount", "month_total"))
        .select("order_month", "position", "customer_id", "amount", "month_share")
    )


def top_customers_monthly(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's top customers by reported amount and their share of the monthly total."""
    return rank_customers(read_shop(spark, source_dir), top)


def _customer_months(tables: StagedTables) -> DataFrame:
    return (
        filter_not_null(aggregate_report(tables), "customer_id", "order_date")
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    )
