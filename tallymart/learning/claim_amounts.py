"""Expected claim amount model.

The log amount is modelled as a global mean plus specialty, provider and patient effects, each
fitted to the residuals of the previous level. The first two effects are estimated from one summary
row per provider, so the claims themselves are aggregated only twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.claims.providers import with_specialty
from tallymart.functions.dates import day_of
from tallymart.learning.scores import QualityMetrics, store_scores
from tallymart.operators.joins import SaltedJoin, lookup_join
from tallymart.operators.rows import filter_not_null
from tallymart.scratch import materialize
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source


def pool_statistics(stats: DataFrame, *keys: str) -> DataFrame:
    """Pool summary statistics (count ``n``, ``mean`` and variance ``var``) into one row per key."""
    n, mean = F.col("n"), F.col("mean")
    pooled_mean = F.sum(n * mean) / F.sum(n)
    pooled_var = (
        F.sum(n * (F.col("var") + mean * mean)) / F.sum(n) - pooled_mean * pooled_mean
    )
    return stats.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        pooled_mean.alias("mean"),
        F.greatest(pooled_var, F.lit(0.0)).alias("var"),
    )


def estimate_group_effects(stats: DataFrame, key: str, expected: Column) -> DataFrame:
    """Estimate each ``key``'s ``effect`` as its mean residual from ``expected``, with shrinkage.

    Within-group and between-group variances are estimated from ``stats``, so a level that explains
    no variance gets effects of 0, and groups with few rows are shrunk towards 0.
    """
    n, mean = F.col("n"), F.col("mean")
    groups = materialize(
        pool_statistics(
            filter_not_null(stats, key).withColumn("mean", mean - expected), key
        )
    )
    within = F.zeroifnull(F.try_divide(F.sum(n * F.col("var")), F.sum(n - 1)))
    between = F.try_divide(F.sum(n * mean * mean) - F.count("*") * within, F.sum(n))
    within_var, between_var = groups.agg(within, between).first()
    weight = (
        n / (n + within_var / between_var)
        if between_var and between_var > 0
        else F.lit(0.0)
    )
    return groups.select(key, (mean * weight).alias("effect"))


def predict_claim_amounts(
    claims: DataFrame, providers: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on claims loaded before ``holdout_start`` and predict the amounts of later claims.

    A specialty, provider or patient that was not seen in training gets an effect of 0.
    """
    billed = claims.filter(F.col("claim_amount") > 0)
    expected = F.col("expected")
    holdout_df = billed.filter(day_of("loaded_at") >= holdout_start)
    train_df = billed.filter(day_of("loaded_at") < holdout_start).withColumns(
        {"n": F.lit(1), "mean": F.log("claim_amount"), "var": F.lit(0.0)}
    )
    stats = materialize(pool_statistics(train_df, "provider_id"))
    global_mean = pool_statistics(stats).first()["mean"] or 0.0

    all_providers = stats.join(
        providers.select("provider_id").distinct(), "provider_id", "full"
    )
    baselines = with_specialty(filter_not_null(all_providers, "provider_id"), providers)
    baselines = materialize(baselines.withColumn("expected", F.lit(global_mean)))
    for level in ("specialty", "provider_id"):
        baselines = _add_effects(
            baselines,
            estimate_group_effects(filter_not_null(baselines, "n"), level, expected),
        )
    baselines = materialize(baselines.select("provider_id", expected))

    provider_join = SaltedJoin("provider_id", billed)
    train_df, holdout_df = (
        provider_join.join(df, baselines, "left").fillna(global_mean, ["expected"])
        for df in (train_df, holdout_df)
    )
    scored = _add_effects(
        holdout_df,
        estimate_group_effects(train_df, "patient_id", expected),
        probe=billed,
    )
    amount = F.exp(expected).alias("expected_amount")
    return scored.select("claim_id", "provider_id", "claim_amount", amount)


def amount_quality(expected: DataFrame) -> QualityMetrics:
    """Return the row count and the mean absolute log ratio of expected to actual amount."""
    error = F.abs(F.log(F.col("expected_amount") / F.col("claim_amount")))
    metrics = expected.agg(
        F.count("*").alias("rows"), F.avg(error).alias("mean_log_error")
    )
    return metrics.first().asDict()


def claim_amount_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    holdout_start: date = defaults.HOLDOUT_START,
) -> DataFrame:
    """Predict and store expected amounts for claims loaded on or after ``holdout_start``."""
    claims, providers = (
        read_source(spark, source_dir, name) for name in ("claims", "providers")
    )
    table = Warehouse(spark, output_dir).table("expected_claim_amounts")
    return store_scores(
        table, predict_claim_amounts(claims, providers, holdout_start), amount_quality
    )


def _add_effects(
    df: DataFrame, effects: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    joined = lookup_join(df, effects, effects.columns[0], probe=probe)
    return joined.withColumn(
        "expected", F.col("expected") + F.zeroifnull("effect")
    ).drop("effect")
