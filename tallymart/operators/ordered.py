"""Skew-tolerant window functions over ordered groups of any size.

A window function sends each group to one task. Here hot groups are range-partitioned into slices.
The window runs within each slice, and one summary row per slice carries values across slice
boundaries. All other groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymart.operators.hot_keys import find_hot_keys, max_slices
from tallymart.operators.rows import join_with_nulls, union_all, filter_not_null
from tallymart.scratch import materialize

Expressions = Mapping[str, Column]


class OrderedGroups:
    """A window partitioned by ``keys``, including null keys, and sorted by ``order``, nulls first.

    ``probe`` should be cheap to read, with roughly the same key distribution as the scanned rows.
    """

    def __init__(
        self, probe: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._probe = probe
        self._keys = list(keys)
        self._order = list(order)
        self._hot = find_hot_keys(keys, {"_slices": probe})

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key early if no key is hot, so deduplication shares the same shuffle."""
        return df.repartition(*self._keys) if self._hot is None else df

    def scan(
        self,
        df: DataFrame,
        *,
        before: Expressions | None = None,
        after: Expressions | None = None,
        sums: Expressions | None = None,
    ) -> DataFrame:
        """Add window columns computed over each row's group.

        ``before`` and ``after`` map output columns to expressions whose nearest non-null value is
        taken from the strictly preceding or following rows. ``sums`` maps output columns to
        expressions that are summed over the preceding rows.
        """
        exprs = before or {}, after or {}, sums or {}
        window_cols = _build_window_columns(self._keys, self._order, *exprs)
        if self._hot is None:
            return df.withColumns(window_cols)
        # The input is read more than once, and only the probe is known to be cheap to recompute.
        df = df if df is self._probe else materialize(df)
        hot_df, regular_df = (
            join_with_nulls(df, self._hot, self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        return regular_df.withColumns(window_cols).unionByName(
            self._scan_in_slices(hot_df, *exprs)
        )

    def _scan_in_slices(
        self, df: DataFrame, before: Expressions, after: Expressions, sums: Expressions
    ) -> DataFrame:
        required_slices = sum(row["_slices"] for row in self._hot.collect())
        num_slices = min(required_slices, max_slices(df.sparkSession))
        sliced = self._cut(df, num_slices)
        slice_keys = [*self._keys, "_slice"]
        summary = sliced.groupBy(*slice_keys).agg(
            *[F.max_by(v, self._place_of(v)).alias(name) for name, v in before.items()],
            *[F.min_by(v, self._place_of(v)).alias(name) for name, v in after.items()],
            *[F.sum(v).alias(name) for name, v in sums.items()],
        )
        summary_exprs = [
            {name: F.col(name) for name in exprs} for exprs in (before, after, sums)
        ]
        carry_cols = _build_window_columns(self._keys, ["_slice"], *summary_exprs)
        # At most one row per slice plus one per hot key, which bounds the broadcast size.
        carry_df = summary.withColumns(carry_cols).select(
            *slice_keys, F.struct(*carry_cols).alias("_carry")
        )
        carry = F.col("_carry")
        return (
            sliced.repartition(num_slices, *slice_keys)
            .withColumns(
                _build_window_columns(slice_keys, self._order, before, after, sums)
            )
            .transform(join_with_nulls, F.broadcast(carry_df), slice_keys, "inner")
            .select(
                *df.columns,
                *[
                    F.coalesce(name, carry[name]).alias(name)
                    for name in (*before, *after)
                ],
                *[(F.col(name) + carry[name]).alias(name) for name in sums],
            )
        )

    def _cut(self, df: DataFrame, num_slices: int) -> DataFrame:
        """Add the range partition id as ``_slice``, materialized because the bounds are sampled."""
        # Using the input partition id as the last sort key lets large runs of ties be split too.
        return materialize(
            df.withColumn("_slice", F.spark_partition_id())
            .repartitionByRange(num_slices, *self._keys, *self._order, "_slice")
            .withColumn("_slice", F.spark_partition_id())
        )

    def _place_of(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self._order))


def _build_window_columns(
    keys: Sequence[str],
    order: Sequence[str],
    before: Expressions,
    after: Expressions,
    sums: Expressions,
) -> dict[str, Column]:
    def build_preceding_window(ordering: Sequence[Column | str]) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(*ordering)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    # An unbounded following frame is recomputed for every row, so use an unbounded preceding
    # frame in reverse order instead.
    preceding = build_preceding_window(order)
    following = build_preceding_window([F.desc(column) for column in order])
    return {
        **{
            name: F.last(v, ignorenulls=True).over(preceding)
            for name, v in before.items()
        },
        **{
            name: F.last(v, ignorenulls=True).over(following)
            for name, v in after.items()
        },
        **{
            name: F.coalesce(F.sum(v).over(preceding), F.lit(0))
            for name, v in sums.items()
        },
    }


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest version of its ``key`` at or before its ``time_col``.

    ``key`` and ``time_col`` must be the only columns on both sides. Among versions with the same
    time, the one with the greatest ``tie_breakers`` is used. Unmatched events get nulls. The two
    sides are sorted together, so the cost does not grow with the number of versions per key.
    """
    version_cols = [
        column for column in versions.columns if column not in (key, time_col)
    ]
    timeline = union_all(
        [
            events.withColumn("_is_event", F.lit(True)),
            filter_not_null(versions, key, time_col).select(
                key,
                time_col,
                *tie_breakers,
                F.lit(False).alias("_is_event"),
                F.struct(*version_cols).alias("_version"),
            ),
        ]
    )
    groups = OrderedGroups(timeline, [key], [time_col, "_is_event", *tie_breakers])
    matched = groups.scan(timeline, before={"_current": F.col("_version")})
    return matched.filter("_is_event").select(*events.columns, "_current.*")
