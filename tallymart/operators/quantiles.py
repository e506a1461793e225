"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.rows import filter_not_null

# Values are binned into log-scale bands, each 0.1% wide. This gives at most 180,000 bands for any
# decimal type, with few distinct values in each.
_BANDS_PER_UNIT = 1000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` per group of non-null ``keys``.

    ``percentiles`` maps output columns to integers from 1 to 100. Null values are ignored.
    The built-in exact percentile holds a group's values in one task. This counts rows per band of
    values first, and then sorts the distinct values of only those bands that contain a quantile.
    """
    value = F.col(value_col).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_UNIT)
    histogram = (
        filter_not_null(df, *keys, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*keys)
    bands = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumn("_total", F.sum("_band_rows").over(group_window))
        .withColumn("_through", F.sum("_band_rows").over(group_window.orderBy("_band")))
        .withColumn("_below", F.col("_through") - F.col("_band_rows"))
    )

    def reaches_percentile(count_col: str, percentile: int) -> Column:
        return F.col(count_col) * 100 >= F.col("_total") * percentile

    contains_quantile = reduce(
        or_,
        [
            reaches_percentile("_through", p) & ~reaches_percentile("_below", p)
            for p in percentiles.values()
        ],
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        histogram.join(bands.filter(contains_quantile), [*keys, "_band"])
        .withColumn("_rank", F.col("_below") + F.sum("_rows").over(band_window))
        .groupBy(*keys)
        .agg(
            *[
                F.min(
                    F.when(reaches_percentile("_rank", percentile), F.col(value_col))
                ).alias(name)
                for name, percentile in percentiles.items()
            ]
        )
    )
