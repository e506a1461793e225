"""Corpus sampling to target weights on several axes, by iterative proportional fitting (raking).

A cell is a combination of axis values, such as one source, language and topic. Its documents are
sampled with a probability that is the product of one factor per value. Each sweep rescales the
factors of every axis in turn, so that each value's expected token count meets its target. Sampling
is without replacement, so probabilities are capped at one, and other cells with the same value make
up the shortfall.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.corpus import (
    broadcast_join_if_small,
    unique_column_name,
    keyed_text_or_empty,
)
from tallymart.scratch import materialize

log = logging.getLogger(__name__)

# Up to this many cells are fitted in a single task, which avoids shuffles.
SINGLE_TASK_MAX_CELLS = 100_000

_SWEEPS_PER_CHECK = 8
_CONTENT_WORD_BYTES = 6

# Either a mapping from value to weight, where missing values get zero, or an exponent applied to
# each value's token count: 1 keeps the current proportions, and 0 makes them uniform.
Weights = Mapping[str | None, float] | float


@dataclass(frozen=True)
class Axis:
    """A grouping expression, ``value``, and its target ``weights``. Null is a group of its own."""

    value: Column | str
    weights: Weights


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities. ``cells`` has each ``cell`` (an array of values), its ``tokens``
    and ``probability``. ``error`` is the largest deviation from a target, relative to the budget.
    """

    cell: Column
    cells: DataFrame
    error: float

    def with_probability(
        self, docs: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the sampling probability, zero for unknown cells."""
        cell_col = unique_column_name(docs, "cell")
        fitted_col = unique_column_name(docs, f"fitted_{output_col}")
        fitted_df = self.cells.select(
            F.col("cell").alias(cell_col), F.col("probability").alias(fitted_col)
        )
        joined_df = broadcast_join_if_small(
            docs.withColumn(cell_col, self.cell), fitted_df, [cell_col], "left"
        )
        return joined_df.withColumn(
            output_col, F.coalesce(fitted_col, F.lit(0.0))
        ).drop(cell_col, fitted_col)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows with all columns. Rows that share an id share a random draw."""
        prob_col = unique_column_name(docs, "chance")
        return (
            self.with_probability(docs, prob_col)
            .filter(is_sampled(prob_col, seed))
            .drop(prob_col)
        )


def fit_mixture(
    docs: DataFrame,
    tokens: Column | str,
    axes: list[Axis],
    keep_share: float = 0.5,
    *,
    tolerance: float = 1e-4,
    max_sweeps: int = 64,
    one_task_cells: int = SINGLE_TASK_MAX_CELLS,
) -> Mixture:
    """Fit probabilities that sample ``keep_share`` of the ``tokens`` at every axis's weights.

    A value with too few tokens for its weight is kept in full, and the remaining budget is split
    among the others by weight. If targets conflict, fitting stops after ``max_sweeps`` and logs a
    warning. Null and negative token counts are treated as zero, cells without tokens are never
    sampled, and duplicate rows are all counted. Empty input gives a mixture that samples nothing.
    """
    if not axes or not 0 < keep_share <= 1:
        raise ValueError("Give at least one axis, and a keep_share in (0, 1].")
    values = [
        F.col(axis.value) if isinstance(axis.value, str) else axis.value
        for axis in axes
    ]
    cell = F.array(*[value.cast("string") for value in values])
    token_count = F.greatest(tokens, F.lit(0)).cast("double")
    cells_df = materialize(
        docs.groupBy(cell.alias("cell")).agg(F.sum(token_count).alias("tokens"))
    )
    num_cells, total_tokens = cells_df.agg(F.count("*"), F.sum("tokens")).first()
    budget = keep_share * (total_tokens or 0)

    state_df = _with_targets(cells_df, axes, budget).withColumn(
        "factor", F.lit(keep_share)
    )
    error = 0.0
    raker = _Raker(len(axes), in_one_task=num_cells <= one_task_cells)
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        state_df = raker.sweep(
            state_df, min(_SWEEPS_PER_CHECK, max_sweeps - completed_sweeps)
        )
        error = raker.largest_miss(state_df) / (budget or 1)
        if error <= tolerance:
            break
    else:
        log.warning("The mixture misses a target by %.2g of its tokens.", error)
    return Mixture(
        cell,
        state_df.select("cell", "tokens", _sampling_probability().alias("probability")),
        error,
    )


def is_sampled(probability: Column | str, seed: int = 0) -> Column:
    """Return true with the given probability. Hashing ``doc_id`` keeps retries deterministic."""
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
    return uniform_draw < (
        F.col(probability) if isinstance(probability, str) else probability
    )


def split_words(text: Column | str) -> Column:
    """Split a text on whitespace, as a proxy for tokens. Null text gives an empty array."""
    return F.array_remove(F.split(keyed_text_or_empty(text), r"[\x20\x09-\x0D]"), "")


def vocabulary_topic(words: Column | str, num_topics: int = 8) -> Column:
    """Derive a topic id for corpora without topic labels; null for a text without long words.

    The id comes from the MinHash of the long words, so texts with more vocabulary in common are
    more likely to share a topic.
    """
    hashes = F.transform(
        words,
        lambda word: F.when(
            F.octet_length(word) >= _CONTENT_WORD_BYTES, F.xxhash64(word)
        ),
    )
    return F.pmod(F.array_min(hashes), F.lit(num_topics)).cast("int")


@dataclass(frozen=True)
class _Raker:
    axes: int
    in_one_task: bool

    def sweep(self, state_df: DataFrame, num_sweeps: int) -> DataFrame:
        """Rescale the factors to the targets of each axis in turn, ``num_sweeps`` times."""
        state_df = state_df.coalesce(1) if self.in_one_task else state_df
        for axis in [*range(self.axes)] * num_sweeps:
            ratio = F.coalesce(F.try_divide(f"target_{axis}", "expected"), F.lit(0.0))
            state_df = self._with_expected(state_df, axis).select(
                *[name for name in state_df.columns if name != "factor"],
                (F.col("factor") * ratio).alias("factor"),
            )
            state_df = state_df if self.in_one_task else materialize(state_df)
        return materialize(state_df) if self.in_one_task else state_df

    def largest_miss(self, state_df: DataFrame) -> float:
        """Return the maximum absolute error between a value's expected tokens and its target."""
        state_df = state_df.coalesce(1) if self.in_one_task else state_df
        value_targets = [
            F.struct(
                F.col(f"value_{axis}").alias("value"),
                F.col(f"target_{axis}").alias("target"),
            )
            for axis in range(self.axes)
        ]
        expected = (F.col("tokens") * _sampling_probability()).alias("expected")
        errors_df = (
            state_df.select(F.inline(F.array(*value_targets)), expected)
            .groupBy("value")
            .agg(F.abs(F.sum("expected") - F.max("target")).alias("miss"))
        )
        return errors_df.agg(F.max("miss")).first()[0] or 0.0

    def _with_expected(self, state_df: DataFrame, axis: int) -> DataFrame:
        key_col = f"value_{axis}"
        expected = F.sum(F.col("tokens") * _sampling_probability())
        if self.in_one_task:
            return state_df.withColumn(
                "expected", expected.over(Window.partitionBy(key_col))
            )
        return broadcast_join_if_small(
            state_df,
            state_df.groupBy(key_col).agg(expected.alias("expected")),
            [key_col],
        )


def _sampling_probability() -> Column:
    return F.least("factor", F.lit(1.0))


def _with_targets(cells_df: DataFrame, axes: list[Axis], budget: float) -> DataFrame:
    """Filter to the cells eligible for sampling, and add a join key and token target per axis."""
    keys = [
        F.concat_ws("=", F.lit(str(index)), F.col("cell")[index])
        for index in range(len(axes))
    ]
    for index, axis in enumerate(axes):
        cells_df = cells_df.filter(
            _weight(axis.weights, F.col("cell")[index], F.col("tokens")) > 0
        )
    cells_df = cells_df.filter("tokens > 0").withColumn("keys", F.array(*keys))

    weights = [_weight(axis.weights, F.col("label"), F.col("tokens")) for axis in axes]
    marginals_df = materialize(
        cells_df.select("cell", "tokens", F.posexplode("keys").alias("axis", "value"))
        .groupBy("axis", "value", F.get("cell", "axis").alias("label"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", F.get(F.array(*weights), "axis"))
    )
    target = F.least(
        "tokens", F.col("weight") * _solve_axis_levels(marginals_df, len(axes), budget)
    )
    for index in range(len(axes)):
        names = f"value_{index}", f"target_{index}"
        targets_df = (
            marginals_df.filter(F.col("axis") == index)
            .select("value", target)
            .toDF(*names)
        )
        cells_df = broadcast_join_if_small(
            cells_df.withColumn(names[0], F.col("keys")[index]), targets_df, names[:1]
        )
    return cells_df.drop("keys")


def _weight(weights: Weights, label: Column, tokens: Column) -> Column:
    if not isinstance(weights, Mapping):
        return F.pow(tokens, float(weights))
    by_label = {
        str(value): float(weight)
        for value, weight in weights.items()
        if value is not None
    }
    labels = F.lit([*by_label]).cast("array<string>")
    label_weights = F.lit([*by_label.values()])
    mapped_weight = F.try_element_at(
        F.map_from_arrays(labels, label_weights.cast("array<double>")), label
    )
    return F.coalesce(
        F.when(label.isNull(), weights.get(None)), mapped_weight, F.lit(0.0)
    )


def _solve_axis_levels(marginals_df: DataFrame, num_axes: int, budget: float) -> Column:
    """Solve for the tokens per unit of weight at which each axis uses up the budget.

    Uses water-filling: raising an axis's level saturates some of its values, and their unused
    budget is redistributed to the others, until no more values saturate.
    """
    levels, num_saturated = [0.0] * num_axes, None
    while True:
        level = F.get(F.lit(levels), "axis")
        is_saturated = F.col("tokens") <= F.col("weight") * level
        axis_totals = marginals_df.groupBy("axis").agg(
            F.count_if(is_saturated).alias("exhausted"),
            F.sum(F.when(is_saturated, F.col("tokens")).otherwise(0)).alias("taken"),
            F.sum(F.when(~is_saturated, F.col("weight"))).alias("open_weight"),
        )
        axis_totals = axis_totals.collect()
        prev_saturated = num_saturated
        num_saturated = sum(row.exhausted for row in axis_totals)
        if num_saturated == prev_saturated:
            return level
        for row in axis_totals:
            if row.open_weight:
                levels[row.axis] = max(
                    levels[row.axis], (budget - row.taken) / row.open_weight
                )
