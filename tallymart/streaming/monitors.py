"""Streaming data quality and freshness monitors.

Both keep four state rows per day of load time, regardless of input volume. They therefore need no
watermark, and late-arriving rows are always counted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import seconds_between
from tallymart.plans.staging import has_unlisted_method
from tallymart.sinks.warehouse import Warehouse, rewrite
from tallymart.sources.catalog import SOURCES
from tallymart.streaming.job import StreamJob
from tallymart.streaming.replay import replay

# Spark writes a state file for every shuffle partition in every batch.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


class PaymentChecks(StreamJob):
    """Counts payments with nulls or invalid methods in 24-hour windows that slide by six hours.

    Rows are pre-aggregated into six-hour tumbling windows, which are summed into sliding windows.
    """

    name = "live_payment_checks"
    sources = ("raw_payment",)
    output_mode = "complete"
    stream_settings = _SMALL_STATE_CONF
    length, step = "24 hours", "6 hours"

    def transform(self, df: DataFrame) -> DataFrame:
        has_null = reduce(or_, [F.col(name).isNull() for name in df.columns])
        return df.groupBy(F.window("_batched_at", self.step).start.alias("slot")).agg(
            F.count("*").alias("row_count"),
            F.count_if(has_null).alias("null_rows"),
            F.count_if(has_unlisted_method()).alias("bad_method_rows"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.window("slot", self.length, self.step).start.alias(
            "window_start"
        )
        sums = [F.sum(name).alias(name) for name in batch_df.drop("slot").columns]
        rewrite(self.table, batch_df.groupBy(window_start).agg(*sums))


class LoadSessions(StreamJob):
    """Sessionizes revenue loads at gaps above the freshness threshold, and records each gap.

    Loads are pre-aggregated into tumbling windows as long as the threshold. A session gap cannot
    fit inside a window, so sessions can be derived from each window's first and last load. This
    avoids shuffling the whole feed into a single task.
    """

    name = "live_load_sessions"
    sources = ("revenue",)
    output_mode = "complete"
    stream_settings = _SMALL_STATE_CONF
    limit = SOURCES["revenue"].warn_after

    def transform(self, df: DataFrame) -> DataFrame:
        load_window = F.window(
            "load_timestamp", f"{int(self.limit.total_seconds())} seconds"
        )
        return df.groupBy(load_window).agg(
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
            F.count("*").alias("row_count"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_spec = Window.orderBy("first_load")
        is_new_session = (
            F.col("first_load") - F.lag("last_load").over(window_spec) > self.limit
        )
        gap_seconds = seconds_between(
            "last_load", F.lead("first_load").over(window_spec)
        )
        sessions = (
            batch_df.withColumn("after_gap", is_new_session)
            .withColumn("session", F.count_if("after_gap").over(window_spec))
            .groupBy("session")
            .agg(
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
                F.sum("row_count").alias("row_count"),
            )
            .withColumn("gap_seconds", gap_seconds)
            .drop("session")
        )
        rewrite(self.table, sessions)


def stream_dq_monitor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay payments through the data quality checks and return the counts per window."""
    return replay(PaymentChecks(Warehouse(spark, output_dir)), source_dir)


def stream_freshness_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the revenue feed and return its load sessions and the gaps between them."""
    return replay(LoadSessions(Warehouse(spark, output_dir)), source_dir)
