"""Exact set similarity join that finds pairs of sets with a minimum overlap.

A self-join on member is quadratic in each member's frequency, so only infrequent members are joined
directly. A frequent member's sets are bucketed by a second frequent member, then a third, until the
bucket is small or all of its pairs qualify. When a set has more frequent members than its bucket
has sets, it is cheaper to pair it with that bucket without splitting further (Deng et al.,
"Overlap Set Similarity Joins with Theoretical Guarantees", 2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup_join, skew_join
from tallymart.operators.rows import union_all, filter_not_null
from tallymart.scratch import materialize

_PAIR = ("set_a", "set_b")


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, frequency_threshold: int = 32
) -> DataFrame:
    """Find all pairs of sets with at least ``min_shared`` members in common.

    ``memberships`` has two columns, a set and a member; duplicates and nulls are ignored. A member
    is frequent if it is in more than ``frequency_threshold`` sets. Returns ``set_a < set_b``, their
    intersection size as ``shared`` and their Jaccard similarity as ``overlap``.
    """
    members = filter_not_null(memberships.toDF("set", "member"), "set", "member")
    members = materialize(members.distinct())
    frequent_counts = materialize(
        members.groupBy("member").count().filter(F.col("count") > frequency_threshold)
    )
    if frequent_counts.isEmpty():
        matches = _pair_by_shared_member(members)
    else:
        flagged = materialize(lookup_join(members, frequent_counts, "member"))
        matches = _pair_by_shared_member(
            flagged.filter(F.isnull("count")).select("set", "member")
        )
        frequent_members = filter_not_null(flagged, "count").select("set", "member")
        matches = _add_frequent_members(
            materialize(_sum_shared_counts(matches)), frequent_members, min_shared
        )

    pairs = _sum_shared_counts(matches).filter(F.col("shared") >= min_shared)
    pairs = _join_set_metric(pairs, members.groupBy("set").count(), "size", members)
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return pairs.select(
        *_PAIR, "shared", (F.col("shared") / union_size).alias("overlap")
    )


def _pair_by_shared_member(members: DataFrame) -> DataFrame:
    """Return one row per set pair and shared member. The frequency threshold bounds the fan-out."""
    pairs = members.toDF("set_a", "member").join(
        members.toDF("set_b", "member"), "member"
    )
    return pairs.filter(F.col("set_a") < F.col("set_b")).select(
        *_PAIR, F.lit(1).alias("shared")
    )


def _add_frequent_members(
    pairs: DataFrame, frequent_members: DataFrame, min_shared: int
) -> DataFrame:
    """Add a row for each shared frequent member of every pair that could reach ``min_shared``."""
    member_counts = materialize(
        frequent_members.groupBy("set").agg(F.count("*").alias("load"))
    )
    candidates = _sum_shared_counts(
        union_all(
            [
                pairs,
                *_frequent_member_candidates(
                    frequent_members, member_counts, min_shared
                ),
            ]
        )
    )
    # Expand the set with fewer frequent members and look them up in the other set.
    a_has_fewer = F.col("load_a") <= F.col("load_b")
    pairs_to_verify = materialize(
        _join_set_metric(candidates, member_counts, "load", frequent_members)
        .filter(F.zeroifnull("shared") + F.least("load_a", "load_b") >= min_shared)
        .select(
            F.when(a_has_fewer, F.col("set_a")).otherwise(F.col("set_b")).alias("set"),
            F.when(a_has_fewer, F.col("set_b"))
            .otherwise(F.col("set_a"))
            .alias("other"),
        )
    )
    expanded = skew_join(pairs_to_verify, frequent_members, "set")
    matches = lookup_join(
        expanded,
        frequent_members.toDF("other", "member"),
        ["other", "member"],
        "left_semi",
    )
    return pairs.unionByName(_in_order(matches).withColumn("shared", F.lit(1)))


def _frequent_member_candidates(
    frequent_members: DataFrame, member_counts: DataFrame, min_shared: int
) -> list[DataFrame]:
    """Generate a superset of the pairs that share at least ``min_shared`` frequent members.

    A bucket holds the sets that share a prefix: an ascending member sequence ending in ``last``.
    """
    entries = lookup_join(
        frequent_members,
        member_counts.filter(F.col("load") >= min_shared),
        "set",
        "inner",
    ).select(
        "set",
        "load",
        F.col("member").alias("last"),
        F.xxhash64("member").alias("bucket"),
    )
    candidates = []
    for prefix_length in range(1, min_shared + 1):
        entries = materialize(entries)
        if entries.isEmpty():
            break
        bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
        entries = materialize(lookup_join(entries, bucket_sizes, "bucket", "inner"))
        should_pair = (F.col("count") <= F.col("load")) | F.lit(
            prefix_length == min_shared
        )
        other_sets = entries.select("bucket", F.col("set").alias("other"))
        candidates.append(
            _in_order(skew_join(entries.filter(should_pair), other_sets, "bucket"))
        )
        if prefix_length < min_shared:
            entries = _extend_prefixes(entries.filter(~should_pair), frequent_members)
    return candidates


def _extend_prefixes(entries: DataFrame, frequent_members: DataFrame) -> DataFrame:
    prefix_hash = F.xxhash64("bucket", "member").alias("bucket")
    joined = skew_join(entries, frequent_members, "set").filter(
        F.col("member") > F.col("last")
    )
    return joined.select("set", "load", F.col("member").alias("last"), prefix_hash)


def _in_order(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter(F.col("set") != F.col("other"))
    return non_self_pairs.select(
        F.least("set", "other"), F.greatest("set", "other")
    ).toDF(*_PAIR)


def _sum_shared_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_PAIR).agg(F.sum("shared").alias("shared"))


def _join_set_metric(
    pairs: DataFrame, metrics: DataFrame, name: str, members: DataFrame
) -> DataFrame:
    """Join a per-set metric to both sides of each pair, probing ``members`` for hot keys."""
    for side, key in zip("ab", _PAIR, strict=True):
        probe = members.select(F.col("set").alias(key))
        pairs = lookup_join(
            pairs, metrics.toDF(key, f"{name}_{side}"), key, "inner", probe=probe
        )
    return pairs
