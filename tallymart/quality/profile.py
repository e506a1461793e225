"""Column profiling and key skew detection, to guide the choice of checks and join strategies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.rows import union_all, filter_not_null
from tallymart.sources.catalog import read_source

PROFILED_SOURCES = ("raw_customers", "raw_orders", "raw_payment", "claims")

JOIN_KEYS = (
    ("raw_orders", "user_id"),
    ("raw_payment", "order_id"),
    ("claims", "patient_id"),
    ("claims", "provider_id"),
)

# The sketch's count error is at most 0.05% of the rows, so this threshold reports every key
# above 1% and none below 0.5%.
HEAVY_HITTER_SHARE = 0.0075
_TRACKED_KEYS = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null, distinct and top-value counts per column, plus min and max as text.

    Each column is scanned separately, and all its statistics are derived from its value counts.
    """
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count)
    count_aggs = [
        F.zeroifnull(F.sum(count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("null_count"),
        F.count(non_null_count).alias("distinct_count"),
        F.zeroifnull(F.max(non_null_count)).alias("top_count"),
    ]
    return union_all(
        df.groupBy(df[name].alias("value"))
        .count()
        .agg(
            F.lit(name).alias("column_name"),
            *count_aggs,
            _as_text(F.min(value), dtype).alias("min_value"),
            _as_text(F.max(value), dtype).alias("max_value"),
        )
        for name, dtype in df.dtypes
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the main sources; an empty source has counts of 0."""
    return union_all(
        profile_columns(read_source(spark, source_dir, name)).select(
            F.lit(name).alias("relation"), "*"
        )
        for name in PROFILED_SOURCES
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the values whose estimated share of a column's non-null rows exceeds ``min_share``.

    Each task keeps a fixed-size frequent-items sketch, so the values are never shuffled.
    """
    k = F.lit(int(1 / min_share) + 1)
    top_k = F.call_function("approx_top_k", F.col(column), k, F.lit(_TRACKED_KEYS))
    return (
        filter_not_null(df, column)
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
        .select(F.inline("top"), "rows")
        .filter(F.col("count") > F.col("rows") * min_share)
        .select(
            F.col("item").alias("key_value"), F.col("count").alias("estimated_rows")
        )
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find skewed customer, order, patient and provider join keys."""
    return union_all(
        find_heavy_hitters(read_source(spark, source_dir, relation), column).select(
            F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "*"
        )
        for relation, column in JOIN_KEYS
    )


def _as_text(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    if dtype != "timestamp_ntz":
        return text
    # Pad manually: the cast drops trailing zeros, and date_format would use the session time zone.
    seconds, fraction = (F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2))
    return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))
