"""Source load monitoring: daily volume anomalies and ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import day_of, month_of
from tallymart.operators.rows import union_all, filter_not_null
from tallymart.sources.catalog import SOURCES, read_source

BASELINE_WEEKS = 4
LAG_PERCENTILES = {"median_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}


def read_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``source_name``, ``load_date`` and ``business_date`` for each loaded row.

    Sources without a business date column are skipped.
    """
    return union_all(
        filter_not_null(read_source(spark, source_dir, name), source.load_time).select(
            F.lit(name).alias("source_name"),
            day_of(source.load_time).alias("load_date"),
            F.col(source.business_date).alias("business_date"),
        )
        for name, source in SOURCES.items()
        if source.business_date
    )


def flag_volume_anomalies(loads: DataFrame) -> DataFrame:
    """Compare each source's daily row count with the same weekday's mean over the prior four weeks.

    A day is 'high' above twice that baseline and 'low' below half. Days without loads count as 0.
    """
    load_date = F.col("load_date")
    window = Window.partitionBy("source_name").orderBy(load_date)
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    prior_counts = [
        F.lag(row_count, 7 * week).over(window) for week in range(1, BASELINE_WEEKS + 1)
    ]
    return (
        loads.groupBy("source_name", load_date)
        .count()
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead(load_date).over(window), 1), load_date),
        )
        .select(
            "source_name",
            "count",
            F.posexplode(F.sequence(load_date, "quiet_until")).alias(
                "days_since_load", "load_date"
            ),
        )
        .select(
            "source_name",
            load_date,
            F.when(F.col("days_since_load") == 0, F.col("count"))
            .otherwise(0)
            .alias("row_count"),
        )
        .withColumn("baseline", sum(prior_counts) / BASELINE_WEEKS)
        .withColumn(
            "status",
            F.when(row_count > 2 * baseline, "high")
            .when(row_count < baseline / 2, "low")
            .when(baseline.isNotNull(), "normal"),
        )
    )


def load_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the days on which a source's load volume was unusually high or low."""
    return flag_volume_anomalies(read_loads(spark, source_dir))


def measure_lags(loads: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from business date to load, per source and load month.

    Lags are whole days, so their histogram stays small regardless of the row count.
    """
    month_window = Window.partitionBy("source_name", "load_month")
    histogram = (
        filter_not_null(loads, "business_date")
        .groupBy(
            "source_name",
            month_of("load_date").alias("load_month"),
            F.datediff("load_date", "business_date").alias("lag"),
        )
        .count()
        .withColumn("within", F.sum("count").over(month_window.orderBy("lag")))
        .withColumn("row_count", F.sum("count").over(month_window))
    )
    return histogram.groupBy("source_name", "load_month", "row_count").agg(
        *[
            F.min(
                F.when(F.col("within") * 100 >= F.col("row_count") * p, F.col("lag"))
            ).alias(name)
            for name, p in LAG_PERCENTILES.items()
        ]
    )


def load_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each source's ingestion lag, to help set freshness thresholds and backfill ranges."""
    return measure_lags(read_loads(spark, source_dir))
