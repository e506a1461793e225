"""SCD Type 2 history tables, which store every version of a row with its validity period."""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.incremental.merge import Change, read_rows_by_key
from tallymart.incremental.progress import IngestionTracker
from tallymart.operators.joins import distinct_keys
from tallymart.operators.ordered import OrderedGroups
from tallymart.operators.rows import get_latest_rows, filter_not_null
from tallymart.operators.sizes import materialize_if_large
from tallymart.plans.staging import stage_orders
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse

# Predicate that checks whether two structs of tracked columns are equivalent.
Comparison = Callable[[Column, Column], Column]


def changes(
    observations: DataFrame,
    key: str,
    groups: OrderedGroups,
    is_same: Comparison = operator.eq,
) -> DataFrame:
    """Return rows that differ from their key's previous row. Timestamps must be unique per key."""
    tracked = F.struct(*observations.drop(key, "valid_from").columns)
    previous = F.col("previous")
    with_previous = groups.scan(observations, before={"previous": tracked})
    return with_previous.filter(previous.isNull() | ~is_same(tracked, previous)).drop(
        "previous"
    )


def build_validity_periods(
    observations: DataFrame,
    key: str,
    groups: OrderedGroups,
    is_same: Comparison = operator.eq,
) -> DataFrame:
    """Return the changed rows, with ``valid_to`` set to the next change's ``valid_from``."""
    changed = changes(observations, key, groups, is_same)
    periods = groups.scan(changed, after={"valid_to": F.col("valid_from")})
    return periods.select(
        key, "valid_from", "valid_to", *changed.drop(key, "valid_from").columns
    )


def build_scd2_versions(observations: DataFrame, key: str) -> DataFrame:
    """Build the SCD Type 2 versions of each key, each valid until the next begins.

    ``observations`` contains ``key``, the ``valid_from`` timestamp and the tracked columns.
    Timestamp ties are broken by keeping the row with the smallest values.
    """
    valid_rows = filter_not_null(observations, key, "valid_from")
    groups = OrderedGroups(valid_rows, [key], ["valid_from"])
    deduplicated = get_latest_rows(
        groups.gather(valid_rows), [key, "valid_from"], "valid_from"
    )
    return build_validity_periods(deduplicated, key, groups)


class OrderHistory:
    """The ``order_history`` table and a state table of all order observations ingested so far.

    A late-arriving observation may fall between two existing ones, so all versions of each order
    in a batch are recomputed. Only the versions that changed are written.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.keyed_table("order_history", "order_id")
        self.observed = warehouse.keyed_table("order_history_observations", "order_id")
        self.tables = [self.table, self.observed]
        self._intake = IngestionTracker(
            warehouse, "order_history", ["raw_orders"], self.tables
        )

    def update(self, source_dir: str, until: datetime | None = None) -> Table:
        """Ingest new order rows, excluding those loaded at or after ``until``."""
        for batch in self._intake.batches(source_dir, until):
            orders = stage_orders(batch.rows["raw_orders"], load_time_as="valid_from")
            incoming = filter_not_null(orders, "order_id", "valid_from")
            if batch.starts_over:
                batch.add_to(self.table, build_scd2_versions(incoming, "order_id"))
            elif batch.is_due(self.table):
                affected_keys = distinct_keys(incoming, "order_id")
                versions = build_scd2_versions(
                    materialize_if_large(
                        read_rows_by_key(self.observed, affected_keys)
                    ).union(incoming),
                    "order_id",
                )
                Change(read_rows_by_key(self.table, affected_keys), versions).apply(
                    self.table, batch_id=batch.number
                )
            batch.add_to(self.observed, incoming)
        return self.table


def order_state_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Update ``order_history`` incrementally, first building it as of ``cutoff`` if missing."""
    history = OrderHistory(Warehouse(spark, output_dir))
    if not history.table.exists():
        history.update(source_dir, until=cutoff)
    return history.update(source_dir).read()
