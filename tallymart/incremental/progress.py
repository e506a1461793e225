"""Track ingestion progress so that a job processes each source row exactly once.

Progress is tracked by file rather than by load time, so a row is ingested when its file arrives,
whether its load time is new, old, tied or null.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.folders import Folder
from tallymart.functions.dates import timestamp_literal
from tallymart.operators.sizes import materialize_if_large
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import SOURCES, is_from_files, read_source, source_files

log = logging.getLogger(__name__)

_PLANNED, _DONE = "planned-", "done-"


class Increment(NamedTuple):
    """A source's rows, split into those loaded before a cutoff and those loaded since."""

    old: DataFrame
    new: DataFrame


def split_at(df: DataFrame, load_time_column: str, cutoff: datetime) -> Increment:
    """Split a source into its snapshot just before ``cutoff`` and the rows loaded since."""
    is_new = _is_loaded_since(load_time_column, cutoff)
    return Increment(df.filter(~is_new), df.filter(is_new))


class Batch(NamedTuple):
    """New ``rows`` by source. A full-refresh batch (``starts_over``) contains all rows so far.

    A table records the batch ``number`` in the same commit as the data. An interrupted batch is
    replayed and applied only to tables that have not committed it. Jobs must therefore write
    derived tables before the tables they are computed from.
    """

    number: int
    rows: Mapping[str, DataFrame]
    starts_over: bool = False

    def is_due(self, table: Table) -> bool:
        """Return whether this batch still needs to be applied to ``table``."""
        return self.starts_over or is_due(table, self.number)

    def add_to(
        self, table: Table, df: DataFrame, probe: DataFrame | None = None
    ) -> None:
        """Append ``df`` to ``table`` idempotently, or overwrite the table on a full refresh."""
        if self.starts_over:
            table.replace(df, probe, batch_id=self.number)
        elif self.is_due(table):
            table.append(df, batch_id=self.number)


def is_due(table: Table, batch_id: int) -> bool:
    """Return whether batch ``batch_id`` still needs to be applied to ``table``."""
    return table.progress.get("batch_id", -1) < batch_id


class IngestionTracker:
    """Track which files from ``sources`` the job ``name`` has ingested into its ``tables``.

    The job runs a full refresh if a previously read file was modified or deleted, if a source is
    not file-based, or if another job has rewritten one of its tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        sources: Sequence[str],
        tables: Sequence[Table] = (),
    ) -> None:
        self._spark = warehouse.spark
        self._sources = sources
        self._tables = tables
        self._folder = Folder(warehouse.spark, warehouse.path(f"intake/{name}"))

    def batches(
        self, source_dir: str, until: datetime | None = None
    ) -> Iterator[Batch]:
        """Yield any unfinished batch from an interrupted run, then a batch of new rows, if any.

        Rows loaded at or after ``until`` are deferred to a later run. A batch is marked complete
        when the caller requests the next one.
        """
        files = {
            name: source_files(self._spark, source_dir, name) for name in self._sources
        }
        current = _SourceExtent(files, until and until.isoformat())
        batch_id = max(self._folder.numbers(_PLANNED), default=-1)
        previous = self._read_extent(batch_id)
        can_resume = previous is not None and current.covers(previous)
        if can_resume and not self._folder.exists(f"{_DONE}{batch_id}"):
            can_resume = not previous.starts_over and self._tables_are_at(
                batch_id - 1, batch_id
            )
            if can_resume:
                yield from self._offer(
                    source_dir, batch_id, self._read_extent(batch_id - 1), previous
                )
        can_resume = can_resume and self._tables_are_at(batch_id)
        if can_resume and previous.covers(current):
            log.info("Nothing new has arrived in %s.", ", ".join(self._sources))
            return
        current = current._replace(starts_over=not can_resume)
        self._folder.create_text(
            f"{_PLANNED}{batch_id + 1}", json.dumps(current._asdict())
        )
        yield from self._offer(
            source_dir, batch_id + 1, previous if can_resume else None, current
        )

    def _offer(
        self,
        source_dir: str,
        batch_id: int,
        start: _SourceExtent | None,
        end: _SourceExtent,
    ) -> Iterator[Batch]:
        rows = {}
        for name in self._sources:
            snapshot = read_source(self._spark, source_dir, name).filter(
                end.holds(name)
            )
            rows[name] = (
                materialize_if_large(snapshot.filter(~start.holds(name)))
                if start
                else snapshot
            )
        yield Batch(batch_id, rows, starts_over=start is None)
        self._folder.create_text(f"{_DONE}{batch_id}", "")

    def _tables_are_at(self, *batch_ids: int) -> bool:
        return all(
            table.progress.get("batch_id") in batch_ids for table in self._tables
        )

    def _read_extent(self, batch_id: int) -> _SourceExtent | None:
        if batch_id < 0:
            return None
        return _SourceExtent(
            **json.loads(self._folder.read_text(f"{_PLANNED}{batch_id}"))
        )


class _SourceExtent(NamedTuple):
    """The rows in ``files`` whose load time is before ``until`` or missing."""

    files: Mapping[str, list[int] | None]
    until: str | None
    starts_over: bool = False

    def covers(self, other: _SourceExtent) -> bool:
        pairs = [(self.files[name], files) for name, files in other.files.items()]
        has_files = all(
            None not in pair and set(pair[0]) >= set(pair[1]) for pair in pairs
        )
        return has_files and (
            not self.until or bool(other.until) and self.until >= other.until
        )

    def holds(self, source: str) -> Column:
        files = self.files[source]
        load_time_column = SOURCES[source].load_time
        predicate = F.lit(True) if files is None else is_from_files(files)
        if self.until and load_time_column:
            predicate &= ~_is_loaded_since(
                load_time_column, datetime.fromisoformat(self.until)
            )
        return predicate


def _is_loaded_since(load_time_column: str, cutoff: datetime) -> Column:
    return F.col(load_time_column).isNotNull() & (
        F.col(load_time_column) >= timestamp_literal(cutoff)
    )
