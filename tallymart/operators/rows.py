"""Helpers for filtering, combining, deduplicating and comparing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(reduce(and_, [F.col(column).isNotNull() for column in columns]))


def select_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, dropping rows in which any of them is null."""
    return filter_not_null(df, *columns).select(*columns)


def join_with_nulls(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality."""
    right_keys = {key: f"_other_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, using null-safe equality.

    Unlike ``subtract``, this deduplicates before the join to avoid shuffling duplicates.
    """
    return join_with_nulls(df.distinct(), other, other.columns, "left_anti")


def get_latest_rows(
    df: DataFrame, keys: str | Sequence[str], load_time_col: str
) -> DataFrame:
    """Return the latest row for each non-null key.

    Rows are ranked by ``load_time_col`` descending, then by the other columns ascending, with nulls
    last. This is a total order, so deduplicating subsets and then their union gives the same rows.
    Spark keeps one row per key and task before the shuffle, so a hot key does not cause skew.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    tie_breakers = [
        F.asc_nulls_last(c) for c in df.columns if c not in (*keys, load_time_col)
    ]
    newest_first = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last(load_time_col), *tie_breakers
    )
    return (
        filter_not_null(df, *keys)
        .withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, with both counts."""
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    return (
        combined.groupBy(*old_df.columns)
        .agg(
            F.count_if(~F.col("_is_new")).alias("old_count"),
            F.count_if("_is_new").alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )
