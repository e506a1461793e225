"""Tests comparing windows, as-of joins, latest rows, quantiles and subtotals with brute force."""

import math
import random

from pyspark.sql import functions as F

from tallymart.operators.hot_keys import SLICE_ROWS_SETTING
from tallymart.operators.ordered import OrderedGroups, as_of_join
from tallymart.operators.quantiles import exact_quantiles
from tallymart.operators.rows import get_latest_rows, diff_row_counts
from tallymart.operators.subtotals import compute_subtotals
from tallymart.session import settings, create_local_df
from tests.support import to_multiset, largest_partition_share


def test_scan_propagates_values_across_hot_key_slices(spark, at_either_size):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, n]), n, n if rng.random() < 0.04 else None)
        for n in range(400)
    ]
    df = create_local_df(spark, rows, "key int, at int, value int")
    value_col = F.col("value")
    result_df = OrderedGroups(df, ["key"], ["at"]).scan(
        df,
        before={"last": value_col},
        after={"next": value_col},
        sums={"so_far": value_col},
    )

    expected = []
    for key, event_time, value in rows:
        preceding = [
            v for k, t, v in rows if k == key and t < event_time and v is not None
        ]
        following = [
            v for k, t, v in rows if k == key and t > event_time and v is not None
        ]
        nearest = (max(preceding, default=None), min(following, default=None))
        expected.append((key, event_time, value, *nearest, sum(preceding)))
    assert to_multiset(result_df) == to_multiset(expected)


def test_scan_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(40_000).withColumn("key", F.col("id") * (F.col("id") % 2))
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", SLICE_ROWS_SETTING: "200"}
    ):
        numbered_df = OrderedGroups(df, ["key"], ["id"]).scan(
            df, sums={"place": F.lit(1)}
        )
        assert largest_partition_share(numbered_df.filter(F.col("place") >= 0)) < 0.3


def test_as_of_join_matches_latest_version_at_or_before_each_event(
    spark, at_either_size
):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3, None]
    times = [*range(10), 5, 5, 5, 5, None]
    events = [(rng.choice([*keys, 4]), rng.choice(times)) for _ in range(300)]
    versions = [(rng.choice(keys), rng.choice(times), n) for n in range(25)]
    result_df = as_of_join(
        create_local_df(spark, events, "key int, at int"),
        create_local_df(spark, versions, "key int, at int, version int"),
        "key",
        "at",
        ["version"],
    )

    def get_version_as_of(key, ts):
        candidates = [
            (t, n)
            for k, t, n in versions
            if None not in (k, t, ts) and k == key and t <= ts
        ]
        return max(candidates, default=(None, None))[1]

    assert to_multiset(result_df) == to_multiset(
        [(key, ts, get_version_as_of(key, ts)) for key, ts in events]
    )


def test_latest_rows_break_ties_by_smallest_value_with_nulls_last(spark):
    rows = [
        (1, "b", 2),
        (1, "a", 1),
        (1, "a", None),
        (2, None, 5),
        (2, "é", 5),
        (2, "z", 5),
        (2, "z", 5),
        (3, None, None),
        (None, "a", 9),
    ]
    result_df = get_latest_rows(
        create_local_df(spark, rows, "id int, state string, at int"), "id", "at"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "b", 2), (2, "z", 5), (3, None, None)]
    )


def test_row_diff_counts_duplicates_and_is_null_safe(spark):
    old_df = create_local_df(spark, [(None,), (1,), (1,), (2,)], "a int")
    new_df = create_local_df(spark, [(None,), (1,), (3,)], "a int")
    assert to_multiset(diff_row_counts(old_df, new_df)) == to_multiset(
        [(1, 2, 1), (2, 1, 0), (3, 0, 1)]
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "single": [7],
        "tied": [0] * 50 + [1] * 50,
        "close": [10**15 + n for n in range(99)],
        "signed": [rng.randint(-(10**6), 10**6) for _ in range(501)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p75": 75, "p100": 100}
    df = create_local_df(spark, rows, "name string, value bigint")
    expected = [
        (
            name,
            *[
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for name, values in groups.items()
    ]
    assert to_multiset(
        exact_quantiles(df, ["name"], "value", percentiles)
    ) == to_multiset(expected)


def test_subtotals_count_negative_and_extreme_ids_exactly(spark):
    ids = [*range(-70, 70, 3), 63, 64, -1, -(2**63), 2**63 - 1, None]
    rng = random.Random(12)
    rows = [(rng.choice(["a", None]), n % 3, rng.choice(ids)) for n in range(300)]
    df = create_local_df(spark, rows, "kind string, day int, id bigint")
    grouping_sets = [("kind", "day"), ("kind",), ("day",), ()]
    result_df = compute_subtotals(
        df, grouping_sets, {"rows": F.count("*")}, {"ids": "id"}
    )
    expected_df = df.cube("kind", "day").agg(
        F.grouping_id(), F.count("*"), F.count_distinct("id")
    )
    assert to_multiset(
        result_df.select("kind", "day", "rolled_up", "rows", "ids")
    ) == to_multiset(expected_df)
