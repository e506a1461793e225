"""Declarative data quality checks on named relations, and a runner for check suites."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.rows import union_all
from tallymart.quality import checks
from tallymart.session import SPARK_ERRORS, run_in_parallel, create_local_df
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "relation string, check_name string, column_name string, failures bigint, status string"

# A DataFrame, or a factory for one. A factory runs once and doesn't block other relations' checks.
Relation = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Check:
    """A named column check. ``find`` takes a DataFrame and a column name and returns failures."""

    relation: str
    name: str
    column: str
    find: Callable[[DataFrame, str], DataFrame]
    store_failures: bool = False

    def failures(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Return the failures. With ``store_failures``, overwrite their table and read it back."""
        failed = self.find(df, self.column)
        return (
            self.failure_table(warehouse).replace(failed).read()
            if self.store_failures
            else failed
        )

    def failure_table(self, warehouse: Warehouse) -> Table:
        """Return the table that stores this check's failures."""
        return warehouse.table(f"failures/{self.relation}_{self.column}_{self.name}")


def unique(relation: str, *columns: str) -> list[Check]:
    """Build a uniqueness check for each column."""
    return [
        Check(relation, "unique", column, checks.repeated_values) for column in columns
    ]


def not_null(relation: str, *columns: str) -> list[Check]:
    """Build a not-null check for each column."""
    return [Check(relation, "not_null", column, checks.null_rows) for column in columns]


def accepted_values(
    relation: str,
    column: str,
    accepted: Sequence[object],
    *,
    weight: str | None = None,
    store_failures: bool = False,
) -> Check:
    """Build a check that every non-null value of a column is in ``accepted``."""
    find_failures = partial(checks.unlisted_values, accepted=accepted, weight=weight)
    return Check(relation, "accepted_values", column, find_failures, store_failures)


def positive_amount(relation: str, column: str, per: str) -> Check:
    """Build a check that the sum of ``column``, grouped by ``per``, is never negative."""
    return Check(
        relation, "positive_amount", column, partial(checks.negative_totals, per=per)
    )


def run_checks(
    relations: Mapping[str, Relation], suite: Sequence[Check], warehouse: Warehouse
) -> DataFrame:
    """Run a suite and return each check's failure count and status.

    Checks of the same type run as one query, so Spark shuffles a column only once even if several
    views expose it. A check that cannot run gets the status 'error' and does not stop the others.
    """
    resolved = dict(relations)
    locks = {name: Lock() for name in relations}

    def resolve_relation(name: str) -> DataFrame:
        with locks[name]:
            if callable(resolved[name]):
                resolved[name] = resolved[name]()
            return resolved[name]

    def run_group(group: Sequence[Check]) -> dict[Check, int | None]:
        try:
            return _count_failures(resolve_relation, group, warehouse)
        except (LookupError, OSError, *SPARK_ERRORS) as error:
            if len(group) > 1:
                return {check: run_group([check])[check] for check in group}
            log.error(
                "Could not run %s on %s: %s", group[0].name, group[0].relation, error
            )
            return {group[0]: None}

    groups = defaultdict(list)
    for check in suite:
        groups[check if check.store_failures else check.name].append(check)
    counts = {}
    for result in run_in_parallel(
        warehouse.spark, [partial(run_group, group) for group in groups.values()]
    ):
        counts |= result

    statuses = {None: "error", 0: "pass"}
    report = [
        (c.relation, c.name, c.column, counts[c], statuses.get(counts[c], "fail"))
        for c in suite
    ]
    return create_local_df(warehouse.spark, report, _REPORT_SCHEMA)


def _count_failures(
    resolve_relation: Callable[[str], DataFrame],
    group: Sequence[Check],
    warehouse: Warehouse,
) -> dict[Check, int]:
    """Count the failures of several checks in one query; a relation's null checks share a scan."""
    counts, null_counts = [], defaultdict(list)
    for index, check in enumerate(group):
        if check.find is checks.null_rows and not check.store_failures:
            null_counts[check.relation] += [
                F.lit(index),
                F.count_if(F.isnull(check.column)),
            ]
        else:
            failures = check.failures(resolve_relation(check.relation), warehouse)
            counts.append(
                failures.agg(F.create_map(F.lit(index), F.count("*")).alias("counts"))
            )
    for relation, entries in null_counts.items():
        counts.append(
            resolve_relation(relation).agg(F.create_map(*entries).alias("counts"))
        )
    results = union_all(counts).select(F.explode("counts")).collect()
    return {group[index]: failure_count for index, failure_count in results}
