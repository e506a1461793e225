"""Streaming jobs that join orders with payments, regardless of arrival order.

Spark's stream-stream outer join requires a watermark and evicts state older than it. A payment may
arrive any time before or after its order, so these jobs persist their join state in tables instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import day_of, timestamp_literal
from tallymart.incremental.facts import OrderFacts
from tallymart.incremental.merge import Change, read_rows_by_key
from tallymart.incremental.progress import Batch, is_due
from tallymart.operators.joins import distinct_keys
from tallymart.operators.rows import union_all, select_not_null, filter_not_null
from tallymart.plans.staging import is_settled_charge, stage_orders
from tallymart.scratch import materialize
from tallymart.sinks.warehouse import Warehouse
from tallymart.streaming.job import StreamJob, append_once
from tallymart.streaming.replay import replay

DAYS_TO_PAY = 7


class LiveOrderFacts(StreamJob):
    """Incrementally updates the order fact table to match a full refresh of all ingested data."""

    name = "live_fct_orders"
    sources = ("raw_orders", "raw_payment")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.facts = OrderFacts(warehouse, self.name)
        self.table, self.tables = self.facts.table, self.facts.tables

    def transform(self, *streams: DataFrame) -> DataFrame:
        structs = [F.struct("*").alias(source) for source in self.sources]
        return union_all(
            df.select(struct) for df, struct in zip(streams, structs, strict=True)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        source_dfs = {
            name: filter_not_null(batch_df, name).select(f"{name}.*")
            for name in self.sources
        }
        if batch_id:
            source_dfs = {name: materialize(df) for name, df in source_dfs.items()}
        self.facts.take(Batch(batch_id, source_dfs, starts_over=batch_id == 0))


class UnpaidOrders(StreamJob):
    """Tracks orders that have no settled charge within seven days of the order date.

    Orders that are not yet due are stored too, so they become alerts without any new input. An
    on-time payment that is ingested late removes its order from the table. Both sides are
    deduplicated by order and date before the join, so orders with many payments do not cause skew.
    """

    name = "live_unpaid_orders"
    sources = ("raw_orders", "raw_payment")
    key = "order_id"

    def __init__(self, warehouse: Warehouse, today: date | None = None) -> None:
        super().__init__(warehouse)
        self.today = today
        self.charge_days = self.add_table(f"{self.name}_charge_days", self.key)

    def transform(self, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
        orders = stage_orders(raw_orders).select("order_id", "order_date")
        charges = raw_payments.filter(is_settled_charge()).select("order_id", "created")
        return filter_not_null(union_all([orders, charges]), "order_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_charges = select_not_null(batch_df, "order_id", "created").distinct()
        due_date = F.date_add("order_date", DAYS_TO_PAY).alias("due_date")
        new_orders = filter_not_null(batch_df, "order_date").select(
            "order_id", "order_date", due_date
        )
        if not self.table.exists():
            self.table.replace(
                _find_unpaid_orders(new_orders, new_charges), batch_id=batch_id
            )
        elif is_due(self.table, batch_id):
            existing_orders = materialize(
                read_rows_by_key(self.table, distinct_keys(batch_df, "order_id"))
            )
            # Existing orders have already been checked against the existing charges.
            existing_charges = read_rows_by_key(
                self.charge_days, distinct_keys(new_orders, "order_id")
            )
            unpaid_orders = _find_unpaid_orders(
                existing_orders.union(new_orders), existing_charges.union(new_charges)
            )
            Change(existing_orders, unpaid_orders).apply(self.table, batch_id=batch_id)
        append_once(self.charge_days, new_charges, batch_id)

    def result(self) -> DataFrame:
        """Return open alerts: unpaid orders due before ``today`` (by default, the current date)."""
        today = F.lit(self.today) if self.today else day_of(timestamp_literal())
        return self.table.read().filter(F.col("due_date") < today)


def stream_fct_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay orders and payments as two streams and return the live fact table."""
    return replay(LiveOrderFacts(Warehouse(spark, output_dir)), source_dir)


def stream_unpaid_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Replay orders and payments as two streams and return the open alerts as of ``today``."""
    return replay(UnpaidOrders(Warehouse(spark, output_dir), today), source_dir)


def _find_unpaid_orders(orders: DataFrame, charge_days: DataFrame) -> DataFrame:
    paid_on_time = [
        F.col("order_id") == F.col("paid_order"),
        F.col("created").between(F.col("order_date"), F.col("due_date")),
    ]
    return orders.distinct().join(
        charge_days.toDF("paid_order", "created"), paid_on_time, "left_anti"
    )
