"""Generic data quality checks. Each returns its failures and passes if there are none."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import TOTAL_TYPE
from tallymart.operators.rows import filter_not_null
from tallymart.operators.sizes import is_large, estimate_task_count
from tallymart.operators.sums import sum_by_keys


def value_counts(rows: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return each non-null ``value`` of a column with its row count, ``n_records``.

    For pre-aggregated input, ``weight`` names the column holding the underlying row count.
    """
    values_df = rows.select(F.col(column).alias("value"), *([weight] if weight else []))
    record_count = F.sum(weight) if weight else F.count("*")
    return (
        filter_not_null(values_df, "value")
        .groupBy("value")
        .agg(record_count.alias("n_records"))
    )


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values with their counts."""
    return value_counts(rows, column).filter(F.col("n_records") > 1)


def unlisted_values(
    rows: DataFrame, column: str, accepted: Sequence[object], weight: str | None = None
) -> DataFrame:
    """Return the non-null values that have no exact match in ``accepted``, with their counts."""
    return value_counts(rows.filter(~F.col(column).isin(*accepted)), column, weight)


def find_orphan_keys(
    rows: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign keys that have no match in ``parent``, with their counts."""
    child_keys = rows.select(column, F.lit(1), F.lit(0)).toDF(
        "value", "n_records", "parents"
    )
    all_keys = filter_not_null(
        child_keys.union(parent.select(parent_key, F.lit(0), F.lit(1))), "value"
    )
    counts = sum_by_keys(
        all_keys,
        ["value"],
        estimate_task_count(rows, parent) if is_large(all_keys) else None,
    )
    value = F.col("value").cast(child_keys.schema["value"].dataType)
    return counts.filter(F.col("parents") == 0).select(value, "n_records")


def null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in columns])
    )
    has_null = reduce(or_, [F.col(name).isNull() for name in columns])
    return rows.filter(has_null).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def negative_totals(rows: DataFrame, column: str, per: str) -> DataFrame:
    """Return the ``per`` groups, including the null group, whose ``column`` total is negative."""
    totals = rows.groupBy(per).agg(F.sum(column).cast(TOTAL_TYPE).alias("total_amount"))
    return totals.filter(F.col("total_amount") < 0)
