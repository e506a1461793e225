"""Merge new rows into a table partitioned by key range, at a cost proportional to the changes.

Only partitions containing incoming keys are read, and only those keys' rows are resolved. A
partition is rewritten only if a row is removed from it; its other rows are copied without a diff.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import distinct_keys, semi_join, anti_join
from tallymart.operators.rows import (
    get_latest_rows,
    diff_row_counts,
    except_distinct,
    filter_not_null,
)
from tallymart.operators.sizes import materialize_if_large, with_accurate_size
from tallymart.scratch import materialize
from tallymart.sinks.tables import Table, Transform


class Change:
    """A materialized diff between stored rows and the rows that should replace them."""

    def __init__(self, stored: DataFrame, desired: DataFrame) -> None:
        self._columns = stored.columns
        self.differences = materialize(diff_row_counts(stored, desired))
        self.gone = with_accurate_size(
            self.differences.filter("old_count > 0").select(*self._columns)
        )

    @property
    def added(self) -> DataFrame:
        """The rows to insert: each row whose count changed, repeated ``new_count`` times."""
        copies = F.explode(F.sequence(F.lit(1), "new_count"))
        return (
            self.differences.filter("new_count > 0")
            .select(*self._columns, copies)
            .drop("col")
        )

    def kept(self, stored: DataFrame) -> DataFrame:
        """Return the ``stored`` rows unaffected by this change set."""
        return anti_join(stored, self.gone)

    def apply(self, table: Table, **progress: Any) -> Table:
        """Apply the change set to ``table``. No rows are written if it is empty."""
        if self.differences.isEmpty():
            return table.note(**progress) if progress else table
        return table.update(
            table.partitions_of(self.gone), self.kept, self.added, **progress
        )


def read_rows_by_key(table: Table, keys: DataFrame) -> DataFrame:
    """Read the rows matching the distinct ``keys``, scanning only their partitions."""
    return semi_join(table.read(table.partitions_of(keys)), keys)


def find_new_rows(table: Table, incoming: DataFrame, key: str) -> DataFrame:
    """Return distinct ``incoming`` rows not in ``table``, checking only rows sharing a ``key``."""
    if not table.exists():
        return incoming.distinct()
    return except_distinct(
        incoming, read_rows_by_key(table, distinct_keys(incoming, key))
    )


def merge(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    resolve: Transform,
    **progress: Any,
) -> Table:
    """Merge ``incoming``, which is read several times, into a table with few rows per key.

    ``resolve`` reduces each key's stored and incoming rows to the rows to keep.
    """
    if not table.exists():
        return table.replace(resolve(incoming), **progress)
    stored = materialize_if_large(
        read_rows_by_key(table, distinct_keys(incoming, *keys))
    )
    return Change(stored, resolve(stored.unionByName(incoming))).apply(
        table, **progress
    )


def upsert_latest(
    table: Table, incoming: DataFrame, key: str, load_time_column: str
) -> Table:
    """Upsert ``incoming``, keeping the latest row for each non-null key.

    Batches can be applied in any order, and replaying a batch writes nothing.
    """
    valid_rows = filter_not_null(incoming, key)
    return merge(
        table, valid_rows, [key], lambda df: get_latest_rows(df, key, load_time_column)
    )


def add_up(
    parts: DataFrame, keys: Sequence[str], **combine: Callable[[str], Column]
) -> DataFrame:
    """Merge partial aggregates by key, summing each column unless ``combine`` overrides it."""
    aggregations = [
        combine.get(name, F.sum)(name).cast(dtype).alias(name)
        for name, dtype in parts.drop(*keys).dtypes
    ]
    return parts.groupBy(*keys).agg(*aggregations)
