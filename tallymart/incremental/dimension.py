"""Incremental updates to the customer dimension from newly loaded customers and orders."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.incremental.merge import Change, add_up, read_rows_by_key
from tallymart.incremental.progress import Batch, IngestionTracker
from tallymart.operators.joins import distinct_keys
from tallymart.operators.sizes import materialize_if_large
from tallymart.plans.marts import customer_activity, with_activity
from tallymart.plans.staging import stage_customers, stage_orders
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse

_CUSTOMER_NAME_COLUMNS = ["customer_id", "first_name", "last_name"]


class CustomerChanges(NamedTuple):
    """A batch's change sets for the ``dimension`` and its supporting ``activity`` table."""

    dimension: Change
    activity: Change


class CustomerDimension:
    """The dimension table ``name`` and a state table of order dates and counts per customer id.

    Activity is also tracked for unknown ids, so a late-arriving customer gets all earlier orders.
    Both tables are partitioned by id range, and only partitions containing a batch's ids change.
    """

    sources = ("raw_customers", "raw_orders")

    def __init__(
        self, warehouse: Warehouse, name: str = "dim_customers_incremental"
    ) -> None:
        self.table = warehouse.keyed_table(name, "customer_id")
        self.activity = warehouse.keyed_table(f"{name}_activity", "customer_id")
        self.tables = [self.table, self.activity]
        self._intake = IngestionTracker(warehouse, name, self.sources, self.tables)

    def update(self, source_dir: str, until: datetime | None = None) -> Table:
        """Ingest new source rows, excluding orders loaded at or after ``until``."""
        for batch in self._intake.batches(source_dir, until):
            self.take(batch)
        return self.table

    def take(self, batch: Batch, changes: CustomerChanges | None = None) -> None:
        """Apply one batch, using precomputed ``changes`` if provided."""
        if batch.starts_over:
            customers, activity = _stage_batch(batch)
            batch.add_to(self.activity, activity)
            batch.add_to(self.table, with_activity(customers, self.activity.read()))
            return
        for table, change_set in zip(
            self.tables, changes or self.changes(batch), strict=True
        ):
            if batch.is_due(table):
                change_set.apply(table, batch_id=batch.number)

    def changes(self, batch: Batch) -> CustomerChanges:
        """Compute the changes for a batch that has not been applied yet."""
        customers, new_activity = _stage_batch(batch)
        ids = customers.select("customer_id").union(new_activity.select("customer_id"))
        affected_keys = distinct_keys(ids, "customer_id")
        old_dimension, old_activity = (
            materialize_if_large(read_rows_by_key(table, affected_keys))
            for table in self.tables
        )
        date_aggs = {"first_order_date": F.min, "most_recent_order_date": F.max}
        activity = materialize_if_large(
            add_up(old_activity.union(new_activity), ["customer_id"], **date_aggs)
        )
        dimension = with_activity(
            old_dimension.select(*_CUSTOMER_NAME_COLUMNS).union(customers), activity
        )
        return CustomerChanges(
            Change(old_dimension, dimension), Change(old_activity, activity)
        )


def dim_customers_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Update the dimension incrementally, first building it as of ``cutoff`` if it is missing.

    The update runs twice to simulate a retry; new orders are counted only once.
    """
    dimension = CustomerDimension(Warehouse(spark, output_dir))
    if not dimension.table.exists():
        dimension.update(source_dir, until=cutoff)
    dimension.update(source_dir)
    return dimension.update(source_dir).read()


def _stage_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
    customers = stage_customers(batch.rows["raw_customers"]).select(
        *_CUSTOMER_NAME_COLUMNS
    )
    return customers, customer_activity(stage_orders(batch.rows["raw_orders"]))
