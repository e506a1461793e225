"""Sample-based detection of hot keys, which have too many rows for a single task.

The sample only affects how work is partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.rows import union_all
from tallymart.operators.sizes import is_large
from tallymart.session import shuffle_partitions

# A hot key is split into slices of at least this many rows.
SLICE_ROWS_SETTING = "spark.tallymart.hotKeySliceRows"
DEFAULT_SLICE_ROWS = 50_000

_SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_SEED = 7


def max_slices(spark: SparkSession) -> int:
    """Return the number of slices needed to spread rows evenly across shuffle partitions."""
    return _SLICES_PER_PARTITION * shuffle_partitions(spark)


def find_hot_keys(
    keys: Sequence[str], inputs: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Return the keys, including null, with too many rows for one task, or None if there are none.

    A key is hot if it fills at least two slices in any input and a quarter of an average shuffle
    partition, so there are at most four per partition regardless of table size. The result has one
    slice count column per input, named after it. It is evaluated once, so that all consumers see
    the same rows, and has a broadcast hint.
    """
    if not any(map(is_large, inputs.values())):
        return None
    spark = next(iter(inputs.values())).sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)

    def estimate_slices(name: str) -> Column:
        full_slices = F.floor(F.count_if(F.col("_probe") == name) / samples_per_slice)
        return F.greatest(
            F.lit(1), F.least(full_slices, F.lit(max_slices(spark)))
        ).cast("int")

    key_stats = (
        union_all(
            df.select(*keys, F.lit(name).alias("_probe")).sample(
                samples_per_slice / rows_per_slice, _SEED
            )
            for name, df in inputs.items()
        )
        .groupBy(*keys)
        .agg(
            *[estimate_slices(name).alias(name) for name in inputs],
            F.count("*").alias("_draws"),
        )
        .persist()
    )
    try:
        total_samples = key_stats.agg(F.sum("_draws")).first()[0] or 0
        is_frequent = F.col("_draws") * max_slices(spark) >= total_samples
        hot_keys = key_stats.filter(
            is_frequent & (sum(map(F.col, inputs)) > len(inputs))
        ).drop("_draws")
        collected = hot_keys.toArrow()
    finally:
        key_stats.unpersist()
    return (
        F.broadcast(spark.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )
