"""Exact edit-distance similarity join that avoids comparing all pairs of texts in a block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.hot_keys import find_hot_keys
from tallymart.operators.joins import lookup_join
from tallymart.operators.rows import union_all
from tallymart.operators.sizes import estimate_task_count
from tallymart.scratch import materialize

MAX_EDITS = 2

# Maximum number of segments that an entry is looked up under.
_MAX_SEGMENTS = 5

_COMPARISON_COLUMNS = ("id", "block", "text", "rest")


def find_typo_pairs(texts: DataFrame, crowd: int = 64) -> DataFrame:
    """Find all pairs of rows in the same ``block`` whose ``text`` is at most two edits apart.

    ``texts`` has a unique ``id`` and should be materialized, since it is read several times.
    Returns ``id_a < id_b`` and their Levenshtein ``distance``.

    Two edits leave one of a text's three segments unchanged, so only texts that share a segment
    are compared (Li et al., "Pass-Join", 2011). If more than ``crowd`` texts share one, the bucket
    is oversized: the segment is removed from each text and the remainders are segmented again. No
    pair is missed, and a common street or town name does not make the work quadratic.

    Texts are partitioned by bucket before being split into segments. Segments are shuffled only
    if their bucket is too large for one task.
    """
    length_diff = F.col("growth")
    entries = texts.select(
        "id",
        "block",
        "text",
        F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))).alias("growth"),
    ).withColumns(
        {
            "bucket": F.xxhash64("block", F.length("text") - length_diff),
            "rest": F.col("text"),
            "is_base": length_diff == 0,
        }
    )
    candidates = []
    while True:
        if (hot_keys := find_hot_keys(["bucket"], {"_slices": entries})) is None:
            parts = [_pair_within_partitions(entries, crowd)]
        else:
            parts = [
                _pair_within_partitions(
                    entries.join(hot_keys, "bucket", "left_anti"), crowd
                ),
                _pair_across_partitions(
                    entries.join(hot_keys, "bucket", "left_semi"), crowd
                ),
            ]
        candidates += [pairs for pairs, _ in parts]
        oversized_buckets = union_all(df for _, df in parts).select(*entries.columns)
        if oversized_buckets.isEmpty():
            return _verify_candidates(union_all(candidates))
        entries = _strip_common_affixes(oversized_buckets)


def _pair_within_partitions(
    entries: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate (entry, ``base``) pairs and oversized buckets' entries, using a window."""
    partitioned = entries.repartition(
        estimate_task_count(entries, growth=_MAX_SEGMENTS), "bucket"
    )
    window = Window.partitionBy("origin", "bucket")
    is_oversized = F.col("is_crowded")
    bases = F.collect_list(
        F.when(F.col("is_base") & ~is_oversized, F.struct(*_COMPARISON_COLUMNS))
    )
    paired = materialize(
        _bucket_by_segment(partitioned)
        .withColumns(
            {name: count.over(window) for name, count in _bucket_counts().items()}
        )
        .transform(_filter_pairable_buckets, crowd)
        .withColumn("bases", bases.over(window))
        .withColumn("base", F.explode_outer("bases"))
        .filter(is_oversized | _is_candidate_pair())
        .drop("origin", "bases")
    )
    return paired.filter(~is_oversized), paired.filter(is_oversized)


def _pair_across_partitions(
    entries: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return the same as ``_pair_within_partitions``, using joins to handle buckets of any size."""
    entries = _bucket_by_segment(entries).drop("origin")
    is_oversized = F.col("is_crowded")
    count_exprs = [count.alias(name) for name, count in _bucket_counts().items()]
    # Most segments are unique to one text and can be pruned using only the bucket hashes.
    shared_buckets = materialize(
        _filter_pairable_buckets(entries.groupBy("bucket").agg(*count_exprs), crowd)
    )
    entries = materialize(lookup_join(entries, shared_buckets, "bucket", "inner"))
    small_buckets = entries.filter(~is_oversized)
    bases = small_buckets.filter("is_base").select(
        "bucket", F.struct(*_COMPARISON_COLUMNS).alias("base")
    )
    return lookup_join(small_buckets, bases, "bucket", "inner").filter(
        _is_candidate_pair()
    ), entries.filter(is_oversized)


def _bucket_counts() -> dict[str, Column]:
    return {
        "n_entries": F.count("*"),
        "n_bases": F.count_if("is_base"),
        "n_shortened": F.count_if(F.col("is_base") & F.col("shortened")),
    }


def _filter_pairable_buckets(counted: DataFrame, crowd: int) -> DataFrame:
    """Keep rows of buckets that can produce a pair, replacing the counts with ``is_crowded``."""
    pairable = counted.filter("n_bases > 0 AND n_entries > 1")
    return pairable.withColumn("is_crowded", F.col("n_shortened") > crowd).drop(
        *_bucket_counts()
    )


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Bucket each entry by every segment it could share with a text ``growth`` characters shorter.

    The segment is removed from ``rest``. ``is_base`` stays true for the text's own three segments,
    so that the row can represent the shorter text of a pair. ``origin`` is the previous bucket.
    """
    remainder, length_diff, segment, shift = map(
        F.col, ("rest", "growth", "segment", "shift")
    )
    start, width = F.col("start"), F.col("width")
    base_length = F.length(remainder) - length_diff

    def segment_start(index: Column) -> Column:
        return (base_length * index / (MAX_EDITS + 1)).cast("int")

    # At least one unchanged segment has no more edits before it than segments before it, and
    # likewise after it. This bounds how far it can have shifted.
    segments_after = MAX_EDITS - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - segments_after),
        F.least(segment, length_diff + segments_after),
    )
    segment_text = remainder.substr(start + 1, width)
    return (
        entries.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
        .withColumn("shift", F.explode(shifts))
        .withColumn("start", segment_start(segment) + shift)
        .withColumn("width", segment_start(segment + 1) - segment_start(segment))
        .filter(
            (base_length >= 0) & (start >= 0) & (start + width <= F.length(remainder))
        )
        .select(
            "id",
            "block",
            "text",
            "growth",
            F.col("bucket").alias("origin"),
            F.xxhash64("bucket", base_length, segment, segment_text).alias("bucket"),
            F.overlay(remainder, F.lit(""), start + 1, width).alias("rest"),
            (F.col("is_base") & (shift == 0)).alias("is_base"),
            (width > 0).alias("shortened"),
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, which preserves edit distances.

    Otherwise a long common substring would be removed a third at a time, in every possible order.
    """
    remainder = F.col("rest")
    reversed_remainder = F.reverse("rest")
    bounds = entries.groupBy("bucket").agg(
        F.min(F.length(remainder)).alias("shortest"),
        F.array(F.min(remainder), F.max(remainder)).alias("forward"),
        F.array(F.min(reversed_remainder), F.max(reversed_remainder)).alias("backward"),
    )
    affix_lengths = bounds.withColumn(
        "head", _common_prefix_length("forward", F.col("shortest"))
    ).select(
        "bucket",
        "head",
        _common_prefix_length("backward", F.col("shortest") - F.col("head")).alias(
            "tail"
        ),
    )
    middle = remainder.substr(
        F.col("head") + 1, F.length(remainder) - F.col("head") - F.col("tail")
    )
    trimmed = lookup_join(
        entries, materialize(affix_lengths), "bucket", "inner"
    ).withColumn("rest", middle)
    return trimmed.drop("head", "tail")


def _common_prefix_length(pair_col: str, max_length: Column) -> Column:
    """Find the common prefix length of two texts, up to ``max_length``, by binary search."""

    def extend_prefix(length: Column, step: Column) -> Column:
        first, second = (F.left(F.col(pair_col)[n], length + step) for n in (0, 1))
        return F.when(
            (length + step <= max_length) & (first == second), length + step
        ).otherwise(length)

    return F.aggregate(
        F.lit([2**n for n in reversed(range(31))]), F.lit(0), extend_prefix
    )


def _is_candidate_pair() -> Column:
    """Return whether an entry and a ``base`` row in its bucket qualify for a full comparison."""
    # Two base rows match in both directions, so keep only one.
    is_new_pair = (F.col("id") > F.col("base.id")) | (
        (F.col("id") < F.col("base.id")) & ~F.col("is_base")
    )
    # The remainders of a true match are as close as the full texts, and much cheaper to compare.
    within_max_edits = F.levenshtein("rest", "base.rest", MAX_EDITS) >= 0
    return is_new_pair & (F.col("block") == F.col("base.block")) & within_max_edits


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs, then keep those whose full texts are within ``MAX_EDITS``."""
    pairs = candidates.select(
        F.least("id", "base.id").alias("id_a"),
        F.greatest("id", "base.id").alias("id_b"),
        F.array("text", "base.text").alias("texts"),
    )
    texts = F.first("texts")
    distance = F.levenshtein(texts[0], texts[1], MAX_EDITS).alias("distance")
    return pairs.groupBy("id_a", "id_b").agg(distance).filter(F.col("distance") >= 0)
