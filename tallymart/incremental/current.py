"""Current-state tables holding the latest row for each order and ledger entry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.incremental.merge import merge, upsert_latest
from tallymart.incremental.progress import split_at
from tallymart.operators.sizes import materialize_if_large
from tallymart.plans.staging import stage_orders
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source


def upsert_orders(warehouse: Warehouse, raw_orders: DataFrame) -> Table:
    """Upsert one batch into ``current_orders`` and return that table.

    Rows with a null id are deduplicated and stored in ``current_orders_quarantine``.
    """
    orders = stage_orders(raw_orders, load_time_as="loaded_at")
    quarantine = warehouse.dated_table("current_orders_quarantine", "order_date")
    null_key_rows = orders.filter(F.col("order_id").isNull())
    merge(quarantine, null_key_rows, ["order_date", "loaded_at"], DataFrame.distinct)
    table = warehouse.keyed_table("current_orders", "order_id")
    return upsert_latest(table, orders, "order_id", "loaded_at")


def orders_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Upsert orders loaded since ``cutoff``, first building the table as of then if it is missing.

    The batch is merged twice to simulate a redelivery; the upsert is idempotent.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = read_source(spark, source_dir, "raw_orders")
    initial_orders, new_orders = split_at(orders, "_etl_loaded_at", cutoff)
    if not warehouse.table("current_orders").exists():
        upsert_orders(warehouse, initial_orders)
    batch = materialize_if_large(new_orders)
    upsert_orders(warehouse, batch)
    return upsert_orders(warehouse, batch).read()


def filter_active_entries(entries: DataFrame) -> DataFrame:
    """Return the ledger entries that are not soft-deleted."""
    return entries.filter(~F.col("is_deleted").eqNullSafe(True)).drop("is_deleted")


def sync_ledger(warehouse: Warehouse, revenue: DataFrame) -> Table:
    """Upsert one batch of the revenue feed into ``revenue_ledger`` and return that table.

    Deletes are kept as tombstones so that a late-arriving older row cannot restore an entry.
    """
    table = warehouse.keyed_table("revenue_ledger", "revenue_id")
    return upsert_latest(table, revenue, "revenue_id", "load_timestamp")


def revenue_sync_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    late_from: datetime = defaults.LATE_LOAD_START,
    late_until: datetime = defaults.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Sync the ledger in three batches, applying ``late_from`` to ``late_until`` last."""
    warehouse = Warehouse(spark, output_dir)
    revenue = read_source(spark, source_dir, "revenue")
    initial, remaining = split_at(revenue, "load_timestamp", late_from)
    late_arriving, latest = split_at(remaining, "load_timestamp", late_until)
    for batch in (
        initial,
        materialize_if_large(latest),
        materialize_if_large(late_arriving),
    ):
        ledger = sync_ledger(warehouse, batch)
    return filter_active_entries(ledger.read())
