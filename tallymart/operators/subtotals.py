"""Sums and exact distinct counts over multiple grouping sets.

A plain ``cube`` or ``rollup`` expands every row once per grouping set and distinct count before the
shuffle. Here rows are pre-aggregated to the finest grain, from which sums roll up directly.
Ids are packed into bitmaps, 64 consecutive ids per word, so they roll up with a bitwise OR.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.columns import bit_mask
from tallymart.operators.rows import union_all, filter_not_null
from tallymart.session import create_local_df

Groupings = Sequence[Sequence[str]]


def compute_subtotals(
    df: DataFrame,
    groupings: Groupings,
    sums: Mapping[str, Column],
    distinct_ids: Mapping[str, str],
) -> DataFrame:
    """Return one row per group of each grouping set. The first set must list all dimensions.

    ``sums`` defines additive aggregates, and ``distinct_ids`` the bigint columns whose distinct
    non-null values are counted. ``rolled_up`` is the grouping id: one bit per omitted dimension,
    the highest for the first. ``df`` is read once for the sums and once for each id column.
    """
    dimensions = list(groupings[0])
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    pre_aggregated = df.groupBy(*dimensions).agg(
        *[expr.alias(name) for name, expr in sums.items()]
    )
    parts = [
        _roll_up(pre_aggregated, groupings, *sum_exprs),
        *[
            _count_ids(df, groupings, id_col, name)
            for name, id_col in distinct_ids.items()
        ],
    ]
    if not all(groupings):
        # Spark omits the grand total row for an empty input.
        parts.append(
            create_local_df(
                df.sparkSession, [(2 ** len(dimensions) - 1,)], "rolled_up int"
            )
        )
    count_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in distinct_ids]
    return (
        union_all(parts).groupBy("rolled_up", *dimensions).agg(*sum_exprs, *count_exprs)
    )


def _count_ids(
    df: DataFrame, groupings: Groupings, id_col: str, name: str
) -> DataFrame:
    """Count the distinct ids in each bitmap word of each group."""
    bitmaps = (
        filter_not_null(df, id_col)
        .groupBy(F.shiftright(id_col, 6).alias("_word"), *groupings[0])
        .agg(F.bit_or(bit_mask(id_col)).alias("_bits"))
    )
    word_groupings = [["_word", *grouping] for grouping in groupings]
    return _roll_up(
        bitmaps, word_groupings, F.bit_count(F.bit_or("_bits")).alias(name)
    ).drop("_word")


def _roll_up(df: DataFrame, groupings: Groupings, *agg_exprs: Column) -> DataFrame:
    grouped = df.groupingSets([list(grouping) for grouping in groupings], *groupings[0])
    return grouped.agg(F.grouping_id().cast("int").alias("rolled_up"), *agg_exprs)
