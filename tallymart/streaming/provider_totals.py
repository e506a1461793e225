"""Provider statistics from the claim feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.claims.statistics import finalize_statistics, aggregate_by_provider_name
from tallymart.incremental.merge import add_up
from tallymart.sinks.warehouse import Warehouse, rewrite
from tallymart.sources.catalog import read_source
from tallymart.streaming.job import StreamJob, append_once
from tallymart.streaming.replay import replay


class ProviderTotals(StreamJob):
    """Maintains the claim total, average and count per provider name.

    Each batch appends partial aggregates (exact sums and counts) for only the names it contains.
    They are merged on read, so the average is rounded only once, and compacted periodically.
    """

    name = "live_provider_totals"
    sources = ("claims",)
    static_sources = ("providers",)

    def __init__(self, warehouse: Warehouse, providers: DataFrame) -> None:
        super().__init__(warehouse)
        self.providers = providers

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            self.table, aggregate_by_provider_name(batch_df, self.providers), batch_id
        )

    def tidy(self) -> None:
        rewrite(self.table, self._sums())

    def result(self) -> DataFrame:
        return finalize_statistics(self._sums())

    def _sums(self) -> DataFrame:
        return add_up(self.table.read(), ["provider_name"])


def stream_claim_provider_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay claims and return the live statistics per provider name."""
    providers = read_source(spark, source_dir, "providers")
    return replay(ProviderTotals(Warehouse(spark, output_dir), providers), source_dir)
