"""Publish the reporting table with contract enforcement, with a daily audit, or as CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import month_of
from tallymart.functions.money import TOTAL_TYPE, amount_or_zero
from tallymart.operators.rows import union_all
from tallymart.plans.marts import (
    REPORT_CONTRACT,
    report_rows,
    report_table,
    aggregate_report,
)
from tallymart.plans.staging import (
    StagedTables,
    has_unlisted_method,
    has_unlisted_state,
    read_shop,
)
from tallymart.quality.contracts import ContractError, SchemaMismatch
from tallymart.scratch import materialize
from tallymart.sinks.exports import export_csv, read_csv
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_BAD_PERCENT = 10


def publish_order_analytics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``order_analytics``, enforcing its contract, and return the published rows.

    Rows with a null order or customer id go to ``order_analytics_quarantine``.
    """
    warehouse = Warehouse(spark, output_dir)
    return REPORT_CONTRACT.publish_apart(
        report_rows(read_shop(spark, source_dir)).withColumn(
            "fit", REPORT_CONTRACT.is_met()
        ),
        report_table(warehouse),
        report_table(warehouse, "order_analytics_quarantine"),
    ).read()


def try_publish_builds(builds: Mapping[str, DataFrame], target: Table) -> DataFrame:
    """Try to publish each build in turn, reporting the target's row count and total after each.

    The ``outcome`` is 'published', 'schema_refused' or 'null_refused'.
    """
    attempts = []
    for attempt, (name, df) in enumerate(builds.items(), start=1):
        try:
            REPORT_CONTRACT.publish(df, target)
            outcome = "published"
        except ContractError as error:
            outcome = (
                "schema_refused"
                if isinstance(error, SchemaMismatch)
                else "null_refused"
            )
            log.warning("The build %r was refused: %s", name, error)
        target_df = target.read_or_empty(
            like=df.select(amount_or_zero(F.lit(0)).alias("amount"))
        )
        attempts.append(
            target_df.agg(
                F.lit(attempt).alias("attempt"),
                F.lit(name).alias("candidate"),
                F.lit(outcome).alias("outcome"),
                F.count("*").alias("target_rows"),
                F.sum("amount").cast(TOTAL_TYPE).alias("target_amount"),
            )
        )
    return union_all(attempts)


def audit_days(
    staged: StagedTables, max_bad_percent: int = MAX_BAD_PERCENT
) -> DataFrame:
    """Count bad report rows per day, marking null dates and days over the threshold as 'held'.

    A row is bad if it violates the contract or has an invalid state or payment method.
    """
    is_bad = ~REPORT_CONTRACT.is_met() | has_unlisted_state() | has_unlisted_method()
    exceeds_threshold = F.col("bad_rows") * 100 > F.col("total_rows") * max_bad_percent
    status = F.when(F.col("order_date").isNull() | exceeds_threshold, "held").otherwise(
        "published"
    )
    return (
        aggregate_report(staged, by=["payment_method"])
        .groupBy("order_date")
        .agg(
            F.sum("report_rows").alias("total_rows"),
            F.sum(F.when(is_bad, F.col("report_rows")).otherwise(0)).alias("bad_rows"),
        )
        .withColumn("status", status)
    )


def publish_audited_days(
    staged: StagedTables,
    target: Table,
    quarantine_table: Table,
    max_bad_percent: int = MAX_BAD_PERCENT,
) -> DataFrame:
    """Publish valid rows from days that pass the audit, and write the rest to ``quarantine_table``.

    Returns the audit results, with each day's row count read back from ``target``.
    """
    audit = materialize(audit_days(staged, max_bad_percent))
    # Safe to broadcast: there is one row per day, regardless of order volume.
    daily_status = F.broadcast(audit.select("order_date", "status"))
    audited_df = report_rows(staged).join(daily_status, "order_date", "left")
    is_publishable = (F.col("status") == "published") & REPORT_CONTRACT.is_met()
    REPORT_CONTRACT.publish_apart(
        audited_df.withColumn("fit", is_publishable).drop("status"),
        target,
        quarantine_table,
    )

    published_counts = (
        target.read().groupBy("order_date").agg(F.count("*").alias("published_rows"))
    )
    return audit.join(published_counts, "order_date", "left").fillna(
        0, ["published_rows"]
    )


def audited_daily_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_bad_percent: int = MAX_BAD_PERCENT,
) -> DataFrame:
    """Publish passing days to ``order_analytics``; write the rest to ``order_analytics_held``."""
    warehouse = Warehouse(spark, output_dir)
    return publish_audited_days(
        read_shop(spark, source_dir),
        report_table(warehouse),
        report_table(warehouse, "order_analytics_held"),
        max_bad_percent,
    )


def export_by_month(report: DataFrame, path: str) -> str:
    """Export the report as CSV partitioned by order month, with null dates under 'undated'."""
    month = F.coalesce(month_of("order_date").cast("string"), F.lit("undated"))
    export_df = REPORT_CONTRACT.conform(report).withColumn("order_month", month)
    return export_csv(export_df, path, "order_month")


def order_analytics_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the reporting table as CSV for the dashboard, and read the export back."""
    report = report_rows(read_shop(spark, source_dir))
    export_dir = export_by_month(
        report, Warehouse(spark, output_dir).path("order_analytics_csv")
    )
    return read_csv(spark, export_dir, report.schema)
