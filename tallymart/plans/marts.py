"""The customer dimension, the order fact table and the reporting table that joins them.

Standard SQL join semantics apply: duplicate keys fan out and null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import REPORTING_FACTOR, reported_amount
from tallymart.operators.joins import lookup_join, skew_join
from tallymart.operators.sizes import (
    fits_broadcast,
    is_large,
    with_accurate_size,
    spread,
    estimate_task_count,
)
from tallymart.operators.sums import sum_by_keys
from tallymart.plans.staging import StagedTables
from tallymart.quality.contracts import Contract
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "state",
    "payment_id",
    "payment_method",
    "amount",
    "created_at",
    "discount_percent",
)

REPORT_CONTRACT = Contract(
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "order_date": "date",
        "state": "string",
        "payment_id": "bigint",
        "payment_method": "string",
        "amount": "decimal(16,2)",
        "created_at": "date",
        "first_order_date": "date",
        "most_recent_order_date": "date",
    },
    not_null=("order_id", "customer_id"),
)


def fact_table(warehouse: Warehouse, name: str = "fct_orders") -> Table:
    """Return an order fact table with the partition layout shared by all writers.

    Within each order date period, rows awaiting payment get their own partition, since they
    are the only rows that a later load removes.
    """
    # discount_percent is the only column that is non-null for every payment. A null order_id
    # can never match a payment.
    awaiting_payment = "discount_percent IS NULL AND order_id IS NOT NULL"
    return warehouse.dated_table(name, "order_date", awaiting_payment=awaiting_payment)


def report_table(warehouse: Warehouse, name: str = "order_analytics") -> Table:
    """Return a reporting table partitioned by order date period, the layout all writers share."""
    return warehouse.dated_table(name, "order_date")


def customer_activity(orders: DataFrame) -> DataFrame:
    """Return the first and latest order dates and count of non-null order ids per customer id."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
    )


def with_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join order activity to customers, defaulting to null dates and 0 orders."""
    names = customers.select("customer_id", "first_name", "last_name")
    return lookup_join(names, activity, "customer_id").fillna(0, ["number_of_orders"])


def customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer row with its first and latest order dates and order count."""
    return with_activity(customers, customer_activity(orders))


def with_payments(
    orders: DataFrame, payments: DataFrame, order_probe: DataFrame | None = None
) -> DataFrame:
    """Left join payments to orders, regardless of payment state."""
    return skew_join(
        orders, payments.drop("state"), "order_id", "left", left_probe=order_probe
    )


def order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one fact row per order row and payment, including unpaid orders."""
    return with_payments(spread(orders), payments, order_probe=orders).select(
        *FACT_COLUMNS
    )


def report_from_marts(
    facts: DataFrame, dimension: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the report from stored facts, probing ``customers`` for the dimension's hot keys."""
    return _select_report_columns(_with_customers(facts, dimension, customers))


def report_rows(staged: StagedTables) -> DataFrame:
    """Build the report directly from the staging tables.

    If customers can be broadcast, they are joined last to avoid shuffling their names.
    Otherwise they are joined first, so that the shuffle happens before payments fan out orders.
    """
    customers, orders, payments = staged
    dimension = customer_dimension(customers, orders)
    if fits_broadcast(customers):
        return report_from_marts(order_facts(orders, payments), dimension, customers)
    enriched_orders = _with_customers(orders, dimension, customers)
    return _select_report_columns(
        with_payments(enriched_orders, payments, order_probe=orders)
    )


def aggregate_report(staged: StagedTables, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the report to one row per order row and value of the payment columns in ``by``.

    ``report_rows`` counts the underlying rows, ``amount`` sums their reported amounts and
    ``charged`` sums the positive ones. Use this for reports that only count and sum: payments
    are aggregated before the join, and only duplicate customer ids are joined.
    """
    amount = F.col("amount")
    num_tasks = (
        estimate_task_count(staged.orders, staged.payments)
        if is_large(staged.payments)
        else None
    )
    payments = staged.payments.select(
        "order_id",
        *by,
        F.lit(1).alias("payments"),
        amount,
        F.when(amount > 0, amount).alias("charged"),
    )
    payment_totals = sum_by_keys(payments, ["order_id", *by], num_tasks)
    duplicate_ids = (
        staged.customers.groupBy("customer_id").count().filter(F.col("count") > 1)
    )
    fan_out = F.coalesce("count", F.lit(1))
    multiplier = fan_out * REPORTING_FACTOR
    orders = lookup_join(
        staged.orders, with_accurate_size(duplicate_ids), "customer_id"
    )
    return lookup_join(
        orders, payment_totals, "order_id", probe=staged.orders, tasks=num_tasks
    ).select(
        *staged.orders.columns,
        *by,
        (fan_out * F.coalesce("payments", F.lit(1))).alias("report_rows"),
        *[(F.col(name) * multiplier).alias(name) for name in ("amount", "charged")],
    )


def _with_customers(
    orders: DataFrame, dimension: DataFrame, customers: DataFrame
) -> DataFrame:
    return skew_join(orders, dimension, "customer_id", "left", right_probe=customers)


def _select_report_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", reported_amount("amount")).select(
        *REPORT_CONTRACT.columns
    )
