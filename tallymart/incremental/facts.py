"""Incremental loads, backfills and build comparisons for the order fact table."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.incremental.progress import Batch, Increment, IngestionTracker, split_at
from tallymart.operators.calendar import date_spine
from tallymart.operators.id_sets import IdBitmap
from tallymart.operators.joins import distinct_keys, semi_join
from tallymart.operators.rows import diff_row_counts, union_all, filter_not_null
from tallymart.operators.sizes import materialize_if_large
from tallymart.plans.marts import FACT_COLUMNS, fact_table, order_facts, with_payments
from tallymart.plans.staging import stage_orders, stage_payments
from tallymart.scratch import materialize
from tallymart.session import run_in_parallel
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source


class FactChanges(NamedTuple):
    """The fact rows a batch inserts (``added``) and the unpaid rows it deletes (``withdrawn``)."""

    added: DataFrame
    withdrawn: DataFrame
    newly_paid: IdBitmap

    def kept(self, df: DataFrame) -> DataFrame:
        """Filter out the stored fact or report rows of orders receiving their first payment."""
        return self.newly_paid.outside(df)


class OrderFacts:
    """The fact table ``name`` and state tables of the staged orders and payments ingested so far.

    The state tables are partitioned by order id range, so a batch reads only the partitions with
    its ids. A fact row is inserted when its order row or payment is new. The only existing facts
    rewritten are unpaid rows in the date partitions of newly paid orders.
    """

    sources = ("raw_orders", "raw_payment")

    def __init__(
        self, warehouse: Warehouse, name: str = "fct_orders_incremental"
    ) -> None:
        self.table = fact_table(warehouse, name)
        self.orders = warehouse.keyed_table(f"{name}_orders", "order_id")
        self.payments = warehouse.keyed_table(f"{name}_payments", "order_id")
        self.tables = [self.table, self.orders, self.payments]
        self._intake = IngestionTracker(warehouse, name, self.sources, self.tables)

    def update(self, source_dir: str, until: datetime | None = None) -> Table:
        """Ingest new source rows, excluding those loaded at or after ``until``."""
        for batch in self._intake.batches(source_dir, until):
            self.take(batch)
        return self.table

    def take(self, batch: Batch, changes: FactChanges | None = None) -> None:
        """Apply one batch, using precomputed ``changes`` if provided."""
        orders, payments = _stage_batch(batch)
        staged = {self.orders: orders, self.payments: payments}
        writes = [
            (table, filter_not_null(df, "order_id"), df) for table, df in staged.items()
        ]
        if batch.starts_over:
            writes.append((self.table, order_facts(orders, payments), orders))
        elif batch.is_due(self.table):
            changes = changes or self.changes(batch)
            partitions = self.table.partitions_of(changes.withdrawn)
            self.table.update(
                partitions, changes.kept, changes.added, batch_id=batch.number
            )
        run_in_parallel(
            self.table.spark, [partial(batch.add_to, *write) for write in writes]
        )

    def changes(self, batch: Batch) -> FactChanges:
        """Compute the changes for a batch that has not been applied yet."""

        def read_matching(table: Table, incoming: DataFrame) -> DataFrame:
            partition_rows = table.read(table.partitions_of(incoming))
            return materialize(IdBitmap(incoming, "order_id").inside(partition_rows))

        def union_with_new_flag(
            old: DataFrame, new: DataFrame, flag_column: str
        ) -> DataFrame:
            return union_all([old, new.withColumn(flag_column, F.lit(True))])

        orders, payments = _stage_batch(batch)
        reads = [
            partial(read_matching, self.orders, payments),
            partial(read_matching, self.payments, orders),
        ]
        old_orders, old_payments = run_in_parallel(self.table.spark, reads)
        inserts = with_payments(
            union_with_new_flag(old_orders, orders, "new_order"),
            union_with_new_flag(old_payments, payments, "new_payment"),
        ).filter(F.col("new_order") | F.col("new_payment"))

        orders_as_unpaid = old_orders.withColumn("discount_percent", F.lit(None))
        unpaid_facts = self.table.read(self.table.partitions_of(orders_as_unpaid))
        deletes = materialize(
            semi_join(unpaid_facts, distinct_keys(old_orders, "order_id"))
        )
        return FactChanges(
            inserts.select(*FACT_COLUMNS), deletes, IdBitmap(deletes, "order_id")
        )


def backfill_facts(
    table: Table,
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    first: date,
    last: date,
) -> Table:
    """Recompute facts for order dates ``first`` to ``last``, rewriting only their partitions.

    If an incremental job maintains the table, its next run is a full refresh, since it would
    otherwise duplicate the backfilled rows.
    """
    in_range = F.col("order_date").isNotNull() & F.col("order_date").between(
        first, last
    )
    orders = materialize_if_large(stage_orders(raw_orders).filter(in_range))
    payments = materialize_if_large(
        semi_join(stage_payments(raw_payments), distinct_keys(orders, "order_id"))
    )
    partition_spine = date_spine(table.spark, first, last).select(
        F.col("date_day").alias("order_date"),
        F.lit(0).alias("order_id"),
        F.explode(F.array(F.lit(0), F.lit(None))).alias("discount_percent"),
    )
    return table.update(
        table.partitions_of(partition_spine),
        lambda stored: stored.filter(~in_range),
        order_facts(orders, payments),
        batch_id=-1,
    )


def compare_builds(orders: Increment, payments: Increment) -> DataFrame:
    """Return fact rows whose counts differ between a build from old rows and one from all rows.

    Orders unaffected by new rows have identical facts in both builds, so both builds skip them.
    """
    new_orders = stage_orders(materialize_if_large(orders.new))
    new_payments = stage_payments(materialize_if_large(payments.new))
    affected_keys = distinct_keys(union_all([new_orders, new_payments]), "order_id")
    old_orders = materialize_if_large(
        semi_join(stage_orders(orders.old), affected_keys)
    )
    old_payments = materialize_if_large(
        semi_join(stage_payments(payments.old), affected_keys)
    )
    return diff_row_counts(
        order_facts(old_orders, old_payments),
        order_facts(old_orders.union(new_orders), old_payments.union(new_payments)),
    )


def fct_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Update the fact table incrementally, first building it as of ``cutoff`` if it is missing."""
    facts = OrderFacts(Warehouse(spark, output_dir))
    if not facts.table.exists():
        facts.update(source_dir, until=cutoff)
    return facts.update(source_dir).read()


def fct_orders_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = defaults.BACKFILL_FIRST_DAY,
    last: date = defaults.BACKFILL_LAST_DAY,
    cutoff: datetime = defaults.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Backfill a date range of ``fct_orders``, which is first built as of ``cutoff`` if missing."""
    table = fact_table(Warehouse(spark, output_dir))
    sources = _read_sources(spark, source_dir)
    if not table.exists():
        orders, payments = _split_sources(*sources, cutoff)
        table.replace(
            order_facts(stage_orders(orders.old), stage_payments(payments.old))
        )
    return backfill_facts(table, *sources, first, last).read()


def fct_orders_build_diff(
    spark: SparkSession, source_dir: str, cutoff: datetime = defaults.FIRST_BUILD_CUTOFF
) -> DataFrame:
    """Return fact rows whose counts differ between a build as of ``cutoff`` and a current build."""
    return compare_builds(*_split_sources(*_read_sources(spark, source_dir), cutoff))


def _stage_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
    return stage_orders(batch.rows["raw_orders"]), stage_payments(
        batch.rows["raw_payment"]
    )


def _read_sources(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, name) for name in OrderFacts.sources]


def _split_sources(
    raw_orders: DataFrame, raw_payments: DataFrame, cutoff: datetime
) -> tuple[Increment, Increment]:
    return (
        split_at(raw_orders, "_etl_loaded_at", cutoff),
        split_at(raw_payments, "_batched_at", cutoff),
    )
