"""Schema contracts: column types and not-null constraints, enforced on every table write."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.session import SPARK_ERRORS
from tallymart.sinks.tables import Table

_NULL_MESSAGE = "null in required column: "


class ContractError(Exception):
    """The data violates the contract. The published table is left unchanged."""


class SchemaMismatch(ContractError):
    """Column names or types differ from the contract."""


class NullViolation(ContractError):
    """A required column contains a null."""


@dataclass(frozen=True)
class Contract:
    """A table's column names and types, in storage order, and its not-null constraints."""

    columns: Mapping[str, str]
    not_null: Sequence[str] = ()

    def is_met(self) -> Column:
        """Return a predicate that is true for rows satisfying every not-null constraint."""
        return reduce(
            and_, [F.col(name).isNotNull() for name in self.not_null], F.lit(True)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select columns in contract order. Raise on a schema mismatch without running a job."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} is missing" for name in self.columns if name not in actual_types
        ]
        for name, dtype in actual_types.items():
            if name not in self.columns:
                errors.append(f"{name} is not in the contract")
            elif df.columns.count(name) > 1:
                errors.append(f"{name} occurs more than once")
            elif dtype != self.columns[name]:
                errors.append(f"{name} is {dtype} instead of {self.columns[name]}")
        if errors:
            raise SchemaMismatch("; ".join(errors))
        return df.select(*self.columns)

    def require_filled(self, df: DataFrame) -> None:
        """Raise if a required column of ``df`` contains a null, stopping at the first violation."""
        for row in df.filter(~self.is_met()).select(self._null_complaint()).take(1):
            raise NullViolation(row[0])

    def publish(
        self, df: DataFrame, table: Table, probe: DataFrame | None = None
    ) -> Table:
        """Overwrite ``table`` with ``df``, or raise a ``ContractError`` and leave it unchanged.

        Null checks run as part of the write, so ``df`` is computed only once.
        """
        with _translate_null_errors():
            return table.replace(self._guarded(self.conform(df), F.lit(True)), probe)

    def publish_apart(
        self,
        df: DataFrame,
        table: Table,
        rejects_table: Table,
        probe: DataFrame | None = None,
        **progress: Any,
    ) -> Table:
        """Publish rows whose extra ``fit`` column is true; the rest overwrite ``rejects_table``.

        Both tables are updated atomically. ``probe`` works as in any other ``Table`` write.
        """
        df = df.select(*self.conform(df.drop("fit")).columns, "fit")
        checked_df = self._guarded(df, F.col("fit"))
        with _translate_null_errors():
            published, rejected = table.write_apart(checked_df, rejects_table, probe)
        return table.replace_with(published, rejects_table, rejected, **progress)

    def _guarded(self, df: DataFrame, condition: Column) -> DataFrame:
        null_error = F.when(condition, F.raise_error(self._null_complaint()))
        return df.withColumns(
            {name: F.coalesce(name, null_error) for name in self.not_null}
        )

    def _null_complaint(self) -> Column:
        null_columns = [F.when(F.col(name).isNull(), name) for name in self.not_null]
        return F.concat(F.lit(_NULL_MESSAGE), F.concat_ws(", ", *null_columns))


@contextmanager
def _translate_null_errors() -> Iterator[None]:
    try:
        yield
    except SPARK_ERRORS as error:
        if violation := re.search(rf"{_NULL_MESSAGE}\w+(, \w+)*", str(error)):
            raise NullViolation(violation.group()) from error
        raise
