"""Staging models that convert the raw shop tables to warehouse column names and units.

Staging does not filter or deduplicate. Invalid rows are kept so the quality checks can find them.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.keys import surrogate_key
from tallymart.functions.money import cents_to_dollars
from tallymart.operators.joins import distinct_keys, semi_join
from tallymart.operators.rows import get_latest_rows, union_all
from tallymart.operators.sizes import is_large
from tallymart.sources.catalog import read_source

# Accepted values for order states and payment methods.
ORDER_STATES = ("placed", "shipped", "completed", "returned", "return_pending")
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

RETURN_STATES = ("returned", "return_pending")

# Discount rate for coupon payments.
COUPON_DISCOUNT = Decimal("0.05")


class StagedTables(NamedTuple):
    """The three staging tables that every order model is built from."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame

    def around(self, *candidate_dfs: DataFrame) -> StagedTables:
        """Prefilter orders and payments to the ``order_id`` values in ``candidate_dfs``.

        The result may include other orders: filtering is skipped when neither table is large.
        """
        if not (is_large(self.orders) or is_large(self.payments)):
            return self
        ids = distinct_keys(
            union_all(df.select("order_id") for df in candidate_dfs), "order_id"
        )
        return StagedTables(
            self.customers, semi_join(self.orders, ids), semi_join(self.payments, ids)
        )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Stage customers, adding the surrogate key ``surr_col`` from their first and last names.

    Customers with the same name share a key.
    """
    return raw_customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        surrogate_key("first_name", "last_name").alias("surr_col"),
    )


def stage_orders(raw_orders: DataFrame, load_time_as: str | None = None) -> DataFrame:
    """Rename the order columns, keeping the load time only if ``load_time_as`` gives an alias."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        "state",
        *([F.col("_etl_loaded_at").alias(load_time_as)] if load_time_as else []),
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Convert payment amounts to dollars and add the coupon discount rate without applying it."""
    discount = F.when(F.col("payment_method") == "coupon", COUPON_DISCOUNT).otherwise(0)
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        "order_id",
        "payment_method",
        "state",
        F.col("created").alias("created_at"),
        cents_to_dollars("amount").alias("amount"),
        discount.cast("decimal(10,2)").alias("discount_percent"),
    )


def read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and stage the customers."""
    return stage_customers(read_source(spark, source_dir, "raw_customers"))


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and stage the orders."""
    return stage_orders(read_source(spark, source_dir, "raw_orders"))


def read_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and stage the payments."""
    return stage_payments(read_source(spark, source_dir, "raw_payment"))


def read_shop(spark: SparkSession, source_dir: str) -> StagedTables:
    """Read and stage the customers, orders and payments."""
    return StagedTables(
        *[
            read(spark, source_dir)
            for read in (read_customers, read_orders, read_payments)
        ]
    )


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per order and stage the result."""
    return stage_orders(get_latest_rows(raw_orders, "id", "_etl_loaded_at"))


def current_payments(raw_payments: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per payment and stage the result."""
    return stage_payments(get_latest_rows(raw_payments, "id", "_batched_at"))


def has_unlisted_state() -> Column:
    """Return whether the order state is outside the accepted values; null for a null state."""
    return ~F.col("state").isin(*ORDER_STATES)


def has_unlisted_method() -> Column:
    """Return whether the payment method is outside the accepted values; null for a null method."""
    return ~F.col("payment_method").isin(*PAYMENT_METHODS)


def is_settled() -> Column:
    """Return whether a raw or staged payment is a completed charge or refund."""
    return F.col("state") == "completed"


def is_settled_charge() -> Column:
    """Return whether a raw or staged payment is completed and has a positive amount."""
    return is_settled() & (F.col("amount") > 0)
