"""Sums over high-cardinality keys, in tasks of bounded size.

Spark partially aggregates each input split before the shuffle. With nearly unique keys, that saves
little and needs a hash table as large as the split. Here only hot keys are pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.hot_keys import find_hot_keys
from tallymart.operators.rows import join_with_nulls


def sum_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Group by ``keys``, including null keys, and sum every other column.

    Rows are split into ``num_partitions`` by the first key. If None, partitioning is left to Spark.
    """
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    if num_partitions:
        if (hot_keys := find_hot_keys(keys[:1], {"_slices": df})) is not None:
            hot_sums = (
                join_with_nulls(df, hot_keys, keys[:1], "left_semi")
                .groupBy(*keys)
                .agg(*sum_exprs)
            )
            df = join_with_nulls(df, hot_keys, keys[:1], "left_anti").unionByName(
                hot_sums
            )
        df = df.repartition(num_partitions, keys[0])
    return df.groupBy(*keys).agg(*sum_exprs)
