"""Scheduled incremental refresh of the fact table, customer dimension and published report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.incremental.dimension import CustomerDimension
from tallymart.incremental.facts import FactChanges, OrderFacts
from tallymart.incremental.merge import Change, read_rows_by_key
from tallymart.incremental.progress import Batch, IngestionTracker
from tallymart.operators.id_sets import IdBitmap
from tallymart.operators.joins import distinct_keys
from tallymart.operators.rows import filter_not_null
from tallymart.plans.marts import REPORT_CONTRACT, report_from_marts, report_table
from tallymart.scratch import materialize, short_lived_results
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse


class Marts:
    """Maintains ``fct_orders``, ``dim_customers_stored``, ``order_analytics`` and its quarantine.

    After every refresh, the tables match a full rebuild from all rows ingested so far. A refresh
    recomputes the report rows of customers whose names or order dates changed, deletes the
    no-payment rows of orders that now have a payment, and inserts the new rows.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.facts = OrderFacts(warehouse, "fct_orders")
        self.customers = CustomerDimension(warehouse, "dim_customers_stored")
        self.report = report_table(warehouse)
        self.quarantine = report_table(warehouse, "order_analytics_quarantine")
        self.tables = [
            self.report,
            self.quarantine,
            *self.facts.tables,
            *self.customers.tables,
        ]
        sources = sorted({*self.facts.sources, *self.customers.sources})
        self._intake = IngestionTracker(
            warehouse, "order_analytics", sources, self.tables
        )

    def refresh(self, source_dir: str) -> Table:
        """Ingest any unprocessed source files and return the report table."""
        for batch in self._intake.batches(source_dir):
            with short_lived_results(self.report.spark):
                (self._build if batch.starts_over else self._extend)(batch)
        return self.report

    def _build(self, batch: Batch) -> None:
        self.facts.take(batch)
        self.customers.take(batch)
        facts = self.facts.table.read()
        dimension = self.customers.table.read()
        report_df = report_from_marts(facts, dimension, dimension)
        flagged_df = report_df.withColumn("fit", REPORT_CONTRACT.is_met())
        REPORT_CONTRACT.publish_apart(
            flagged_df, self.report, self.quarantine, probe=facts, batch_id=batch.number
        )

    def _extend(self, batch: Batch) -> None:
        fact_changes = customer_changes = None
        if batch.is_due(self.report):
            fact_changes = self.facts.changes(batch)
            customer_changes = self.customers.changes(batch)
            fact_changes = fact_changes._replace(added=materialize(fact_changes.added))
            self._update_report(batch, fact_changes, customer_changes.dimension)
        self.facts.take(batch, fact_changes)
        self.customers.take(batch, customer_changes)

    def _update_report(
        self, batch: Batch, fact_changes: FactChanges, dim_changes: Change
    ) -> None:
        ids = _find_changed_customer_ids(dim_changes)
        changed_bitmap = IdBitmap(ids, "customer_id")
        restated = materialize(
            fact_changes.kept(changed_bitmap.inside(self._facts_in_time_of(ids)))
        )
        fresh = restated.union(fact_changes.added)
        stale = restated.union(fact_changes.withdrawn)
        existing = read_rows_by_key(
            self.customers.table, distinct_keys(fresh, "customer_id")
        )
        customers = materialize(dim_changes.kept(existing).union(dim_changes.added))
        report_df = REPORT_CONTRACT.conform(
            report_from_marts(fresh, customers, customers)
        )

        is_valid = REPORT_CONTRACT.is_met()
        for table, condition in ((self.quarantine, ~is_valid), (self.report, is_valid)):
            if batch.is_due(table):
                table.update(
                    table.partitions_of(stale.filter(condition)),
                    lambda published: changed_bitmap.outside(
                        fact_changes.kept(published)
                    ),
                    report_df.filter(condition),
                    batch_id=batch.number,
                )

    def _facts_in_time_of(self, customer_ids: DataFrame) -> DataFrame:
        """Return facts whose order date is null or within the given customers' order date range."""
        activity = read_rows_by_key(self.customers.activity, customer_ids)
        day = F.col("order_date")
        bounds = activity.agg(
            F.min("first_order_date"), F.max("most_recent_order_date")
        ).first()
        return self.facts.table.read().filter(day.isNull() | day.between(*bounds))


def refresh_marts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest source data that arrived since the last run and return the refreshed report."""
    return Marts(Warehouse(spark, output_dir)).refresh(source_dir).read()


def _find_changed_customer_ids(dim_changes: Change) -> DataFrame:
    """Return the IDs of customers with a change in any column included in the report."""
    report_columns = [
        name for name in dim_changes.gone.columns if name in REPORT_CONTRACT.columns
    ]
    changed_df = (
        filter_not_null(dim_changes.differences, "customer_id")
        .groupBy(*report_columns)
        .agg(F.sum(F.col("new_count") - F.col("old_count")).alias("gained"))
        .filter("gained != 0")
    )
    return materialize(changed_df.select("customer_id").distinct())
