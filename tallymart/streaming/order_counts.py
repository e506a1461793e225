"""Streaming daily order counts, either updated indefinitely or finalized after a grace period."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import day_of, timestamp_literal
from tallymart.incremental.merge import add_up, merge, find_new_rows
from tallymart.incremental.progress import is_due
from tallymart.operators.rows import union_all, filter_not_null
from tallymart.scratch import materialize
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse, rewrite
from tallymart.streaming.job import StreamJob, append_once
from tallymart.streaming.replay import replay

GRACE_DAYS = 7

_INITIAL_WATERMARK = date(1600, 1, 1)


class DailyOrderCounts(StreamJob):
    """Counts rows and distinct orders per order date and state; late rows update past days.

    A second table tracks every (order date, state, ID) combination seen so far. Each batch counts
    only new combinations, which makes the distinct count additive across batches.
    """

    name = "live_daily_orders"
    sources = ("raw_orders",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.seen = self.add_table(f"{self.name}_seen", key="id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_due(self.seen, batch_id):
            return
        dated_orders = filter_not_null(batch_df, "order_date")
        keys = ["order_date", "state"]
        order_keys = filter_not_null(dated_orders, "id").select(*keys, "id")
        new_order_keys = materialize(find_new_rows(self.seen, order_keys, "id"))
        counts = (
            union_all([dated_orders, new_order_keys.withColumn("first", F.lit(True))])
            .groupBy(*keys)
            .agg(
                F.count_if(F.col("first").isNull()).alias("row_count"),
                F.count("first").alias("orders"),
                F.max("_etl_loaded_at").alias("last_loaded_at"),
            )
        )
        if is_due(self.table, batch_id):
            combine_counts = partial(add_up, keys=keys, last_loaded_at=F.max)
            merge(
                self.table, materialize(counts), keys, combine_counts, batch_id=batch_id
            )
        self.seen.append(new_order_keys, batch_id=batch_id)


class DailyClose(StreamJob):
    """Closes each order date once load time has advanced more than ``grace_days`` past it.

    A closed day's counts are appended once and never change. A row goes to the late-row table if
    its order date is null, it was loaded after the grace period, or its day is already closed.
    Days close only after the backlog is processed, so results do not depend on batch size.

    The watermark is based on load time, because a single mistyped order date could otherwise close
    years of future dates. Load times after ``present`` (by default, the file's arrival time) do
    not advance it.
    """

    name = "closed_order_days"
    sources = ("raw_orders",)

    def __init__(
        self,
        warehouse: Warehouse,
        grace_days: int = GRACE_DAYS,
        present: datetime | None = None,
    ) -> None:
        super().__init__(warehouse)
        self.grace_days = grace_days
        self.present = present
        self.late_rows = self.add_table(f"{self.name}_late_rows")
        self.open_orders = self.add_table(f"{self.name}_open_orders")

    def transform(self, df: DataFrame) -> DataFrame:
        arrival_time = F.unix_micros("_metadata.file_modification_time")
        arrival_time = F.timestamp_add(
            "MICROSECOND", arrival_time, timestamp_literal(datetime(1970, 1, 1))
        )
        return df.withColumn(
            "present", timestamp_literal(self.present) if self.present else arrival_time
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_due(self.open_orders, batch_id):
            return
        order_date = F.col("order_date")
        loaded_at = F.col("_etl_loaded_at")
        cutoff_date = F.greatest(
            F.date_sub(day_of(loaded_at), self.grace_days), self._open_from()
        )
        is_on_time = order_date.isNotNull() & (order_date >= cutoff_date)
        append_once(
            self.late_rows, batch_df.filter(~is_on_time).drop("present"), batch_id
        )

        batch_max_date = (
            batch_df.filter(loaded_at <= F.col("present"))
            .agg(day_of(F.max(loaded_at)))
            .first()[0]
        )
        max_load_date = max(
            _get_progress_date(self.open_orders, "clock"),
            batch_max_date or _INITIAL_WATERMARK,
        )
        on_time_counts = (
            batch_df.filter(is_on_time)
            .groupBy(order_date, "id")
            .agg(F.count("*").alias("row_count"))
        )
        self.open_orders.append(
            on_time_counts, batch_id=batch_id, clock=str(max_load_date)
        )

    def caught_up(self) -> None:
        if not self.open_orders.exists():
            return
        order_date = F.col("order_date")
        watermark = _get_progress_date(self.open_orders, "clock") - timedelta(
            self.grace_days
        )
        if (
            watermark > _get_progress_date(self.table, "open_from")
            or not self.table.exists()
        ):
            orders_to_close = self._pending().filter(order_date < watermark)
            self.table.append(
                _count_daily_orders(orders_to_close), open_from=str(watermark)
            )
            rewrite(self.open_orders, self._pending())

    def result(self) -> DataFrame:
        """Return ``status``, ``orders``, ``row_count`` and ``late_rows`` for each order date."""
        daily_counts = union_all(
            [
                self.table.read(),
                _count_daily_orders(self._pending()),
                self.late_rows.read().select("order_date", F.lit(1).alias("late_rows")),
            ]
        )
        order_date = F.col("order_date")
        status = F.when(order_date.isNull(), "undated").when(
            order_date >= self._open_from(), "open"
        )
        counts = [
            F.zeroifnull(F.sum(c)).alias(c)
            for c in ("orders", "row_count", "late_rows")
        ]
        return daily_counts.groupBy(order_date).agg(
            status.otherwise("closed").alias("status"), *counts
        )

    def _open_from(self) -> Column:
        return F.lit(_get_progress_date(self.table, "open_from"))

    def _pending(self) -> DataFrame:
        return self.open_orders.read().filter(F.col("order_date") >= self._open_from())


def stream_daily_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay orders and return the dashboard's live counts by day and state."""
    return replay(DailyOrderCounts(Warehouse(spark, output_dir)), source_dir)


def stream_daily_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    grace_days: int = GRACE_DAYS,
    present: datetime = defaults.CHECK_TIME,
) -> DataFrame:
    """Replay orders through the daily close and return each day's status and counts."""
    return replay(
        DailyClose(Warehouse(spark, output_dir), grace_days, present), source_dir
    )


def _get_progress_date(table: Table, name: str) -> date:
    return date.fromisoformat(table.progress.get(name, str(_INITIAL_WATERMARK)))


def _count_daily_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date").agg(
        F.count_distinct("id").alias("orders"), F.sum("row_count").alias("row_count")
    )
