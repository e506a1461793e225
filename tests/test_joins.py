"""Tests that salted joins match standard joins and distribute rows across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tallymart.operators.hot_keys import SLICE_ROWS_SETTING, find_hot_keys
from tallymart.operators.joins import (
    filter_above_group_min,
    distinct_keys,
    lookup_join,
    semi_join,
    anti_join,
    skew_join,
)
from tallymart.operators.sizes import fits_broadcast, input_bytes
from tallymart.scratch import materialize
from tallymart.session import settings, create_local_df
from tests.support import to_multiset, largest_partition_share, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.enabled": "false", SLICE_ROWS_SETTING: "500"}


def make_keyed_df(spark, value_col, key_counts):
    rows = [(key, n % 3) for key, count in key_counts.items() for n in range(count)]
    random.Random(1).shuffle(rows)
    return create_local_df(spark, rows, f"key bigint, {value_col} int")


def make_skewed_df(spark, hot_key=0):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, 40_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_handles_hot_keys_on_either_or_both_sides(spark, at_either_size, how):
    left = make_keyed_df(spark, "a", {1: 60, 2: 1, 3: 40, 4: 50, 5: 2, None: 45})
    right = make_keyed_df(spark, "b", {1: 2, 2: 200, 3: 40, 5: 1, 6: 50, None: 45})
    assert to_multiset(skew_join(left, right, "key", how)) == to_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, at_either_size, how):
    df = make_keyed_df(spark, "a", {1: 90, 2: 3, 3: 70, 4: 1, None: 40})
    lookup_df = make_keyed_df(spark, "b", {1: 2, 2: 1, None: 1})
    assert to_multiset(lookup_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_count_is_bounded_and_join_preserves_rows(spark, as_if_large):
    left = make_keyed_df(spark, "a", dict.fromkeys(range(100), 20) | {-1: 900})
    right = make_keyed_df(spark, "b", {-1: 1, 2: 2, 3: 15})
    assert collect_tuples(find_hot_keys(["key"], {"slices": left}).select("key")) == [
        (-1,)
    ]
    assert to_multiset(skew_join(left, right, "key", "left")) == to_multiset(
        left.join(right, "key", "left")
    )


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    df = make_keyed_df(spark, "a", {1: 1})
    with pytest.raises(ValueError, match="left_anti"):
        skew_join(df, df, "key", "left_anti")


def test_left_skew_join_distributes_right_side_hot_key(spark, as_if_large):
    orders_df = spark.range(40_000).toDF("key")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                orders_df.join(make_skewed_df(spark), "key", "left")
            )
            > 0.4
        )
        assert (
            largest_partition_share(
                skew_join(orders_df, make_skewed_df(spark), "key", "left")
            )
            < 0.25
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_duplicate_rows_of_left_side_hot_key(
    spark, as_if_large, hot_key
):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            make_skewed_df(spark, hot_key), spark.range(40_000).toDF("key"), "key"
        )
        assert largest_partition_share(joined_df) < 0.25


def test_lookup_join_distributes_hot_key_from_single_input_partition(
    spark, as_if_large
):
    df = spark.range(0, 40_000, numPartitions=1).withColumn(
        "key", F.col("id") % 2 * F.col("id")
    )
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_share(
                lookup_join(df, spark.range(40_000).toDF("key"), "key")
            )
            < 0.25
        )


def test_salting_is_deterministic_across_task_retries(spark, as_if_large):
    # Reorder the rows on each evaluation to simulate a task retry after shuffle output is lost.
    random_sort_key = F.udf(
        lambda: random.SystemRandom().random(), "double"
    ).asNondeterministic()
    df = (
        spark.range(4000)
        .withColumn("key", F.col("id") % 2)
        .sortWithinPartitions(random_sort_key())
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, spark.range(2).toDF("key"), "key")
        first_run, second_run = (
            to_multiset(joined_df.select("id", F.spark_partition_id()))
            for _ in range(2)
        )
    assert (
        first_run == second_run
        and len({partition_id for _, partition_id in first_run}) > 2
    )


def test_filter_above_group_min_returns_larger_rows_with_group_min(
    spark, at_either_size
):
    rows = [(1, n) for n in range(5, 60)] + [(2, 7), (2, 3), (3, 1)]
    result_df = filter_above_group_min(
        create_local_df(spark, rows, "key int, id int"), ["key"], "id", "first"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, n, 5) for n in range(6, 60)] + [(2, 7, 3)]
    )


@pytest.mark.parametrize(
    "wanted", [[], [None], [-(2**63), 3, None, *range(0, 900, 30)]]
)
def test_semi_and_anti_joins_are_complementary_and_null_safe(
    spark, at_either_size, wanted
):
    df = spark.range(2000).select(F.nullif(F.col("id") % 1000, F.lit(7)).alias("key"))
    keys = distinct_keys(
        create_local_df(spark, [(key,) for key in wanted * 2], "key bigint"), "key"
    )
    assert to_multiset(semi_join(df, keys)) == {
        (key,): 2 for key in wanted if key != -(2**63)
    }
    assert to_multiset(semi_join(df, keys)) + to_multiset(
        anti_join(df, keys)
    ) == to_multiset(df)


def test_fits_broadcast_respects_session_threshold(spark):
    materialized_df = materialize(spark.range(1000, numPartitions=1))
    size = input_bytes(materialized_df)
    for threshold, expected in [
        ("-1", False),
        (f"{size - 1}b", False),
        (size, True),
        ("8KB", True),
    ]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(materialized_df) == expected
    assert not fits_broadcast(spark.range(10**12))
