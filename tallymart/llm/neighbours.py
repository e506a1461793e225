"""A distributed lag that pairs each row with its predecessor by id, without a single-task sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.tasks import to_list_array
from tallymart.llm.words import expand_ranges
from tallymart.session import shuffle_partitions

_RANGES_PER_PARTITION = 16


def with_predecessor(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add the previous row, ordered by the bigint ``key_col``, as the struct ``output_col``.

    The order wraps around, so the smallest key gets the row of the largest. Null keys sort first,
    and ties are broken by the remaining columns. The struct is null only if every key is null.

    Rows are range-partitioned on sampled keys. The last row of each range is replicated into the
    next range (marked by ``is_guest``), so one shuffle and a window per range are enough.
    """
    bounds = _sample_range_bounds(
        df.select(key_col).filter(F.col(key_col).isNotNull()), key_col
    )

    @F.arrow_udf("array<bigint>")
    def assign_ranges(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(np.iinfo(np.int64).min).to_numpy()
        range_ids = np.searchsorted(bounds, values)
        counts = 1 + np.searchsorted(bounds, values, "right") - range_ids
        return to_list_array(
            expand_ranges(range_ids, counts)[1] % max(1, len(bounds)), counts
        )

    row = F.struct(
        key_col, *[column for column in df.columns if column != key_col]
    ).alias("row")
    bucketed_df = df.select(
        row, F.posexplode_outer(assign_ranges(key_col)).alias("is_guest", "range")
    )
    range_window = Window.partitionBy("range").orderBy(F.desc("is_guest"), "row")
    return (
        bucketed_df.withColumn("before", F.lag("row").over(range_window))
        .filter("is_guest = 0")
        .select("row.*", F.col("before").alias(output_col))
    )


def _sample_range_bounds(keys: DataFrame, key_col: str) -> np.ndarray:
    """Hash-sample a roughly fixed number of keys per shuffle partition, plus the maximum key."""
    count, max_key = keys.agg(F.count("*"), F.max(key_col)).first()
    stride = (
        count // (_RANGES_PER_PARTITION * shuffle_partitions(keys.sparkSession)) + 1
    )
    is_boundary = (F.pmod(F.xxhash64(key_col), F.lit(stride)) == 0) | (
        F.col(key_col) == max_key
    )
    return np.sort(keys.filter(is_boundary).distinct().toArrow()[key_col].to_numpy())
