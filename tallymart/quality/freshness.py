"""Source freshness checks: compare the age of each source's latest load with its threshold."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import timestamp_literal, seconds_between
from tallymart.operators.rows import union_all
from tallymart.sources.catalog import SOURCES, read_source


def freshness(
    df: DataFrame,
    load_time_column: str,
    warn_after: timedelta,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one status row: 'warn' if the latest load is older than ``warn_after`` or missing."""
    threshold = int(warn_after.total_seconds())
    age = seconds_between("max_loaded_at", timestamp_literal(as_of))
    return df.agg(
        F.max(load_time_column).cast("timestamp_ntz").alias("max_loaded_at")
    ).select(
        "max_loaded_at",
        age.alias("age_seconds"),
        F.lit(threshold).cast("bigint").alias("warn_after_seconds"),
        F.when(age <= threshold, "pass").otherwise("warn").alias("status"),
    )


def check_freshness(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check every source with a freshness threshold, as of now by default. Warnings don't raise."""
    as_of = as_of or datetime.now(UTC)
    return union_all(
        freshness(
            read_source(spark, source_dir, name),
            source.load_time,
            source.warn_after,
            as_of,
        ).select(F.lit(name).alias("source_name"), "*")
        for name, source in SOURCES.items()
        if source.warn_after
    )


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check source freshness as of the reporting date's check time."""
    return check_freshness(spark, source_dir, defaults.CHECK_TIME)
