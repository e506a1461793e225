"""Base class and helpers for streaming jobs.

Spark's checkpoint records the files in each micro-batch and replays an uncommitted batch on
restart. Each table commits its last batch ID atomically with the data, so a batch is applied
exactly once even if it is written to several tables. No job drops late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymart.incremental.progress import is_due
from tallymart.operators.rows import union_all
from tallymart.scratch import short_lived_results
from tallymart.session import settings
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse, compact
from tallymart.sources.catalog import stream_source

# How often to compact the small files that accumulate with each micro-batch.
BATCHES_PER_COMPACTION = 200


class StreamJob:
    """Incrementally updates the warehouse table ``name`` from the file streams in ``sources``.

    DataFrames for any ``static_sources`` are passed to the constructor after the warehouse. If
    ``key`` is set, the table is range-partitioned by it. ``tables`` lists all output tables.
    """

    name: str
    sources: tuple[str, ...]
    static_sources: tuple[str, ...] = ()
    key: str | None = None
    output_mode = "append"
    stream_settings: Mapping[str, str] = {}

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.tables: list[Table] = []
        self.table = self.add_table(self.name, self.key)

    def add_table(self, name: str, key: str | None = None) -> Table:
        """Register and return an output table for this job."""
        table = (
            self.warehouse.keyed_table(name, key) if key else self.warehouse.table(name)
        )
        self.tables.append(table)
        return table

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds ``store``, given one stream per source."""
        return union_all(streams)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. On restart, this is called again for an interrupted batch."""
        append_once(self.table, batch_df, batch_id)

    def caught_up(self) -> None:
        """Hook called whenever all available files are processed, which may take many batches."""

    def tidy(self) -> None:
        """Compact small files in the output tables without changing the results."""
        for table in self.tables:
            compact(table)

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def catch_up(self, input_dir: str) -> StreamingQuery:
        """Process all new files in ``<input_dir>/<source>``, then stop.

        A backlog is split into batches of bounded size. Returns the terminated query.
        """
        query = self._start(input_dir, every=None)
        query.awaitTermination()
        self.caught_up()
        return query

    def follow(self, input_dir: str, every: str) -> StreamingQuery:
        """Process the backlog, then keep running at trigger interval ``every``, e.g. '1 minute'."""
        self.catch_up(input_dir)
        return self._start(input_dir, every)

    def _start(self, input_dir: str, every: str | None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_results(self.spark):
                self.store(batch_df, batch_id)
                if every:
                    self.caught_up()
                if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
                    self.tidy()

        streams = [
            stream_source(self.spark, input_dir, name, not every)
            for name in self.sources
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        # A streaming query captures the session configuration when it starts.
        with settings(self.spark, self.stream_settings):
            return writer.start()


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if the table has already committed it."""
    if is_due(table, batch_id):
        table.append(df, batch_id=batch_id)
