"""The warehouse's 31 data quality checks, and jobs that list the failing records."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.rows import union_all
from tallymart.plans.marts import customer_dimension, report_table, aggregate_report
from tallymart.plans.staging import (
    ORDER_STATES,
    PAYMENT_METHODS,
    StagedTables,
    has_unlisted_method,
    has_unlisted_state,
    read_payments,
    read_shop,
)
from tallymart.quality import checks
from tallymart.quality.declared import (
    Check,
    Relation,
    accepted_values,
    not_null,
    positive_amount,
    run_checks,
    unique,
)
from tallymart.scratch import materialize
from tallymart.session import run_in_parallel
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source

# These checks run on the pre-aggregated reporting table, so counts are weighted by report_rows.
STATE_CHECK = accepted_values(
    "order_analytics", "state", ORDER_STATES, weight="report_rows", store_failures=True
)
METHOD_CHECK = accepted_values(
    "order_analytics", "payment_method", PAYMENT_METHODS, weight="report_rows"
)
AMOUNT_CHECK = positive_amount("order_analytics", "amount", per="order_id")

CHECKS = (
    *unique("raw_customers", "id"),
    *not_null("raw_customers", "id"),
    *unique("raw_orders", "id"),
    *not_null("raw_orders", "id"),
    *unique("stg_customers", "customer_id", "surr_col"),
    *not_null("stg_customers", "customer_id", "first_name", "last_name", "surr_col"),
    *unique("stg_orders", "order_id"),
    *not_null("stg_orders", "order_id", "customer_id", "order_date", "state"),
    *unique("stg_payments", "payment_id"),
    *not_null("stg_payments", "payment_id", "order_id", "payment_method", "state"),
    *not_null("stg_payments", "created_at", "amount", "discount_percent"),
    *unique("dim_customers", "customer_id"),
    *not_null(
        "dim_customers", "customer_id", "first_name", "last_name", "number_of_orders"
    ),
    STATE_CHECK,
    METHOD_CHECK,
    AMOUNT_CHECK,
)

# Each entry is (child table, foreign key, parent table, parent key).
RELATIONSHIPS = (
    ("raw_orders", "user_id", "raw_customers", "id"),
    ("raw_payment", "order_id", "raw_orders", "id"),
    ("claims", "patient_id", "patients", "patient_id"),
    ("claims", "provider_id", "providers", "provider_id"),
)


def dq_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Run every check on the sources and on models built from the current source data.

    With ``stored``, check the reporting table published in ``output_dir`` instead of rebuilding it.
    """
    warehouse = Warehouse(spark, output_dir)
    relations = _checked_relations(spark, source_dir)
    if stored:
        published = report_table(warehouse).read()
        relations["order_analytics"] = published.withColumn("report_rows", F.lit(1))
    return run_checks(relations, CHECKS, warehouse)


def dq_store_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every check and write its failures to a separate table under ``failures``.

    Each run overwrites these tables. The returned counts are read back from them.
    """
    suite = [replace(check, store_failures=True) for check in CHECKS]
    return run_checks(
        _checked_relations(spark, source_dir), suite, Warehouse(spark, output_dir)
    )


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate values that fail the uniqueness checks, cast to strings."""
    relations = _checked_views(spark, source_dir)
    return union_all(
        checks.repeated_values(relations[check.relation], check.column).select(
            F.lit(check.relation).alias("relation"),
            F.lit(check.column).alias("column_name"),
            F.col("value").cast("string"),
            "n_records",
        )
        for check in CHECKS
        if check.name == "unique"
    )


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the staged payments that contain nulls, once per null column."""
    payments = read_payments(spark, source_dir)
    return checks.null_rows(payments, *payments.columns)


def dq_accepted_values(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the reporting table's invalid states and payment methods; store the state failures."""
    shop = read_shop(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    # The report only needs to be built for the invalid orders or payments.
    inputs_by_check = {
        STATE_CHECK: shop._replace(orders=shop.orders.filter(has_unlisted_state())),
        METHOD_CHECK: shop._replace(
            payments=shop.payments.filter(has_unlisted_method())
        ),
    }

    def find_failures(check: Check, tables: StagedTables) -> DataFrame:
        invalid_df = tables.orders if check is STATE_CHECK else tables.payments
        failures = check.failures(
            _aggregated_report(tables.around(invalid_df)), warehouse
        )
        return failures.select(F.lit(check.column).alias("column_name"), "*")

    return union_all(
        run_in_parallel(
            spark, [partial(find_failures, *args) for args in inputs_by_check.items()]
        )
    )


def dq_negative_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders with a negative total amount in the reporting table."""
    shop = read_shop(spark, source_dir)
    return checks.negative_totals(
        aggregate_report(shop.around(_refunds(shop))), "amount", "order_id"
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned foreign keys, whose rows a join would silently drop or pad with nulls."""
    read = partial(read_source, spark, source_dir)
    return union_all(
        checks.find_orphan_keys(
            read(relation), foreign_key, read(parent), parent_key
        ).select(
            F.lit(relation).alias("relation"),
            F.lit(foreign_key).alias("column_name"),
            F.col("value").alias("missing_id"),
            "n_records",
        )
        for relation, foreign_key, parent, parent_key in RELATIONSHIPS
    )


def _checked_views(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    shop = read_shop(spark, source_dir)
    return {
        "raw_customers": read_source(spark, source_dir, "raw_customers"),
        "raw_orders": read_source(spark, source_dir, "raw_orders"),
        "stg_customers": shop.customers,
        "stg_orders": shop.orders,
        "stg_payments": shop.payments,
        "dim_customers": customer_dimension(shop.customers, shop.orders),
    }


def _checked_relations(spark: SparkSession, source_dir: str) -> dict[str, Relation]:
    build_report = partial(_report_failure_candidates, read_shop(spark, source_dir))
    return _checked_views(spark, source_dir) | {"order_analytics": build_report}


def _report_failure_candidates(shop: StagedTables) -> DataFrame:
    """Materialize the subset of the reporting table that could fail one of its three checks."""
    candidates = shop.around(
        shop.orders.filter(has_unlisted_state()),
        shop.payments.filter(has_unlisted_method()),
        _refunds(shop),
    )
    return materialize(_aggregated_report(candidates))


def _aggregated_report(shop: StagedTables) -> DataFrame:
    report = aggregate_report(shop, by=["payment_method"])
    return report.select("order_id", "state", "payment_method", "amount", "report_rows")


def _refunds(shop: StagedTables) -> DataFrame:
    return shop.payments.filter(F.col("amount") < 0)
