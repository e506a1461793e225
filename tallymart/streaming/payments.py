"""Streaming jobs for the payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.incremental.merge import upsert_latest, find_new_rows
from tallymart.plans.staging import stage_payments
from tallymart.sinks.warehouse import Warehouse
from tallymart.streaming.job import StreamJob, append_once
from tallymart.streaming.replay import replay


class StagedPayments(StreamJob):
    """Stages payments as their files arrive, appending each row exactly once."""

    name = "live_staged_payments"
    sources = ("raw_payment",)

    def transform(self, df: DataFrame) -> DataFrame:
        return stage_payments(df)


class DeduplicatedPayments(StreamJob):
    """Deduplicates payment rows, regardless of how far apart the duplicates arrive.

    Each batch is deduplicated against the target table, which avoids unbounded streaming state.
    Duplicates share an ID, so a batch is compared only with existing rows that have matching IDs.
    """

    name = "live_distinct_payments"
    sources = ("raw_payment",)
    key = "id"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(self.table, find_new_rows(self.table, batch_df, "id"), batch_id)


class CurrentPayments(StreamJob):
    """Upserts the latest record for each payment and quarantines rows with a null ID."""

    name = "live_current_payments"
    sources = ("raw_payment",)
    key = "id"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.quarantine = self.add_table(f"{self.name}_quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(self.quarantine, batch_df.filter(F.col("id").isNull()), batch_id)
        upsert_latest(self.table, batch_df, "id", "_batched_at")


def stream_stg_payments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay payments through the staging job and return the staged table."""
    return replay(StagedPayments(Warehouse(spark, output_dir)), source_dir)


def stream_payment_dedup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay payments, dropping redelivered rows, and return the deduplicated table."""
    return replay(DeduplicatedPayments(Warehouse(spark, output_dir)), source_dir)


def stream_payment_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay payments through the upsert job and return the latest record for each payment."""
    return replay(CurrentPayments(Warehouse(spark, output_dir)), source_dir)
