"""Date spine helpers for daily reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# First and last day of the warehouse's calendar.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2026, 12, 31)


def date_spine(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return one ``date_day`` row per day from ``first`` to ``last``, inclusive."""
    day_offsets = spark.range(0, max(0, (last - first).days + 1), numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day")
    )


def fill_missing_dates(
    daily_df: DataFrame, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Join metrics (one row per ``date_day``) to the date spine, zero-filling missing values."""
    metric_cols = [
        F.coalesce(name, F.lit(0).cast(dtype)).alias(name)
        for name, dtype in daily_df.drop("date_day").dtypes
    ]
    spine = date_spine(daily_df.sparkSession, first, last)
    return spine.join(daily_df, "date_day", "left").select("date_day", *metric_cols)
