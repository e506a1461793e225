"""Equi-joins that use salting to distribute hot keys across tasks.

Adaptive query execution (AQE) cannot split skewed partitions on the right side of a left join, or
in a join that reuses an aggregate's partitioning, and both are common in a warehouse. Hot keys are
therefore salted: the skewed side splits a key's rows into slices, one per salt value, and the other
side replicates its rows for that key once per slice. Other keys are not replicated. A right side
within the session's broadcast threshold needs no shuffle, so it is not salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.hot_keys import find_hot_keys
from tallymart.operators.rows import join_with_nulls, filter_not_null
from tallymart.operators.sizes import (
    fits_broadcast,
    prevent_large_broadcast,
    with_accurate_size,
)

_LEFT, _RIGHT = "_left_slices", "_right_slices"


class SaltedJoin:
    """A salted join that detects hot keys once and reuses them across joins on the same keys.

    A probe is sampled in place of one side, and is ideally a plain scan with the same key
    distribution. Without a right probe, that side is assumed to have few rows per key. A right
    probe must not match a left row that the right side itself leaves unmatched.
    """

    def __init__(
        self,
        on: str | Sequence[str],
        left_probe: DataFrame,
        right_probe: DataFrame | None = None,
    ) -> None:
        self._keys = [on] if isinstance(on, str) else list(on)
        self._probes = {_LEFT: left_probe}
        if right_probe is not None:
            self._probes[_RIGHT] = filter_not_null(right_probe, *self._keys)

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key on either side is skewed enough to need multiple slices."""
        return self._hot_keys is not None

    def join(
        self, left: DataFrame, right: DataFrame, how: str, tasks: int | None = None
    ) -> DataFrame:
        """Compute ``left.join(right, on, how)``, using ``tasks`` shuffle partitions if given."""

        def repartition(df: DataFrame, *salt_cols: str) -> DataFrame:
            return df.repartition(tasks, *self._keys, *salt_cols) if tasks else df

        filter_joins = () if _RIGHT in self._probes else ("left_semi", "left_anti")
        if how not in ("inner", "left", *filter_joins):
            raise ValueError(f"A salted join cannot be of the type {how!r} here.")
        if fits_broadcast(right):
            return left.join(right, self._keys, how)
        if not self.has_hot_keys:
            left = prevent_large_broadcast(repartition(left))
            right = prevent_large_broadcast(repartition(right))
            return left.join(right, self._keys, how)

        right = filter_not_null(right, *self._keys).withColumn("_matched", F.lit(True))
        salt_cols = [f"{side}_salt" for side in self._probes]
        joined = repartition(self._salted(left, _LEFT), *salt_cols).join(
            repartition(self._salted(right, _RIGHT).drop(*self._probes), *salt_cols),
            self._keys + salt_cols,
            how,
        )
        if how == "left" and _RIGHT in self._probes:
            # A key that is hot on the right always has a match, even if one of its slices is empty.
            joined = joined.filter((F.col(_RIGHT) == 1) | F.col("_matched"))
        return joined.drop(*salt_cols, *self._probes, "_matched")

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        return find_hot_keys(self._keys, self._probes)

    def _salted(self, df: DataFrame, own_side: str) -> DataFrame:
        """Add a slice count and a salt column for each probed side."""
        # Salt by the first non-key id, plus the input partition id to distribute duplicate rows.
        # Unlike a random salt, both stay the same when a failed task is retried.
        id_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "bigint" and name not in self._keys
        ]
        salt_seed = F.spark_partition_id().cast("bigint") + (
            F.hash(id_cols[0]) if id_cols else 0
        )
        df = join_with_nulls(df, self._hot_keys, self._keys, "left").fillna(
            1, [*self._probes]
        )
        for side in self._probes:
            assigned_salt = F.pmod(salt_seed, F.col(side)).cast("int")
            all_salts = F.explode(F.sequence(F.lit(0), F.col(side) - 1))
            df = df.withColumn(
                f"{side}_salt", assigned_salt if side == own_side else all_salts
            )
        return df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_probe: DataFrame | None = None,
    right_probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join in which either side may have hot keys.

    Each side is sampled for skew. Pass a probe to sample in place of an expensive side.
    """
    left_probe = left if left_probe is None else left_probe
    right_probe = right if right_probe is None else right_probe
    return SaltedJoin(on, left_probe, right_probe).join(left, right, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key."""
    return SaltedJoin(on, df if probe is None else probe).join(
        df, lookup_df, how, tasks
    )


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct ``keys`` of ``df`` with an accurate size estimate for join planning."""
    return with_accurate_size(df.select(*keys).distinct())


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match on all columns of the distinct ``keys``.

    Spark broadcasts a small key set. A large one is shuffled, and AQE splits skewed partitions.
    """
    return join_with_nulls(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``, the complement of ``semi_join``."""
    return join_with_nulls(df, keys, keys.columns, "left_anti")


def filter_above_group_min(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_col: str,
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose ``value_col`` exceeds its minimum per non-null key, added as ``min_col``."""
    salted_join = SaltedJoin(keys, df if probe is None else probe)
    if salted_join.has_hot_keys:
        minima = df.groupBy(*keys).agg(
            F.min(value_col).alias(min_col), F.count("*").alias("_rows")
        )
        df = salted_join.join(
            df, minima.filter(F.col("_rows") > 1).drop("_rows"), "inner"
        )
    else:
        df = df.withColumn(min_col, F.min(value_col).over(Window.partitionBy(*keys)))
    return df.filter(F.col(value_col) > F.col(min_col))
