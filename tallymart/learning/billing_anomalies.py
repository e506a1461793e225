"""Billing anomaly scores that compare each provider with its specialty's baseline.

Each signal is a per-provider aggregate of a claim-level metric. For each specialty, the job
estimates the signal's baseline and between-provider spread from quartiles, so outliers do not skew
the baseline. A provider's deviation is scaled by that spread plus the sampling noise for its claim
count. This avoids flagging low-volume providers by chance, or high-volume providers for negligible
differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.claims.providers import with_specialty
from tallymart.functions.dates import day_of
from tallymart.operators.joins import lookup_join
from tallymart.operators.rows import (
    get_latest_rows,
    union_all,
    select_not_null,
    filter_not_null,
)
from tallymart.scratch import materialize
from tallymart.sources.catalog import read_source

SIGNALS = {
    "amount_score": ("amount_level", "amount_spread", "reversals"),
    "timing_score": ("weekend_claims", "night_claims", "busiest_day"),
    "patient_mix_score": ("repeat_patients", "top_patient", "unknown_patients"),
}

_NIGHT_END_HOUR = 6
_IQR_IN_SIGMAS = 1.349


def compute_provider_signals(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per provider ID with its count of current ``claims`` and every signal.

    Claims with a null ID cannot be amended, so each distinct row counts as a separate claim.
    """
    known_patients = patients.select(
        "patient_id", F.lit(True).alias("known")
    ).distinct()
    null_id_claims = claims.filter(F.col("claim_id").isNull()).distinct()
    current_claims = get_latest_rows(claims, "claim_id", "loaded_at").union(
        null_id_claims
    )
    current_claims = materialize(
        filter_not_null(current_claims, "provider_id").drop("claim_id")
    )
    log_amount = F.log("claim_amount")
    claim_count = F.col("count")

    def share(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    def adjusted_share(max_claim_count: Column) -> Column:
        return (max_claim_count - 1) / F.sum(claim_count)

    billing = current_claims.groupBy("provider_id").agg(
        F.count("*").alias("claims"),
        F.avg(log_amount).alias("amount_level"),
        F.stddev_samp(log_amount).alias("amount_spread"),
        share(F.col("claim_amount") <= 0).alias("reversals"),
        share(F.weekday(day_of("loaded_at")) >= 5).alias("weekend_claims"),
        share(F.hour("loaded_at") < _NIGHT_END_HOUR).alias("night_claims"),
    )
    peak_day = (
        filter_not_null(current_claims, "loaded_at")
        .groupBy("provider_id", day_of("loaded_at"))
        .count()
        .groupBy("provider_id")
        .agg(adjusted_share(F.max(claim_count)).alias("busiest_day"))
    )
    visits = (
        filter_not_null(current_claims, "patient_id")
        .groupBy("provider_id", "patient_id")
        .count()
    )
    unknown_patient_claims = F.sum(
        F.when(F.col("known").isNull(), claim_count).otherwise(0)
    )
    patient_mix = (
        lookup_join(visits, known_patients, "patient_id", probe=current_claims)
        .groupBy("provider_id")
        .agg(
            (1 - F.count("*") / F.sum(claim_count)).alias("repeat_patients"),
            adjusted_share(F.max(claim_count)).alias("top_patient"),
            (unknown_patient_claims / F.sum(claim_count)).alias("unknown_patients"),
        )
    )
    return billing.join(peak_day, "provider_id", "left").join(
        patient_mix, "provider_id", "left"
    )


def score_providers(
    claims: DataFrame, providers: DataFrame, patients: DataFrame
) -> DataFrame:
    """Score each listed or billing provider in standard deviations from its specialty's baseline.

    The amount, timing and patient mix scores are each the largest deviation among their signals.
    ``anomaly_score`` is their root mean square, and ``main_signal`` is the most anomalous signal.
    Providers without claims get scores of 0 and a null ``main_signal``.
    """
    signals = materialize(compute_provider_signals(claims, patients))
    provider_ids = select_not_null(providers, "provider_id").distinct()
    inactive = provider_ids.join(signals, "provider_id", "left_anti").withColumn(
        "claims", F.lit(0)
    )
    profiles = with_specialty(signals, providers)
    provider_cols = ["provider_id", "specialty", "claims"]
    signal_cols = [name for group in SIGNALS.values() for name in group]
    n = F.col("claims")
    value = F.col("value")
    median = F.col("usual")

    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75])
    unpivoted = profiles.withColumn("spread", F.col("amount_spread")).unpivot(
        [*provider_cols, "spread"], signal_cols, "signal", "value"
    )
    baselines = materialize(
        unpivoted.groupBy("specialty", "signal").agg(
            quartiles[1].alias("usual"),
            ((quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS).alias("scatter"),
            F.avg(value).alias("mean"),
            F.percentile_approx("spread", 0.5).alias("usual_spread"),
        )
    )
    # Give rare events at least the variance of one occurrence, so a single claim is not flagged.
    claim_variance = F.when(
        F.col("signal").isin("amount_level", "amount_spread"),
        F.col("usual_spread") ** 2,
    ).otherwise(F.col("mean") * (1 - F.col("mean")))
    sampling_var = (F.zeroifnull(claim_variance) + 1 / n) / n
    deviation = F.zeroifnull(
        F.abs(value - median) / F.sqrt(F.col("scatter") ** 2 + sampling_var)
    )
    group_scores = {
        name: F.max(F.when(F.col("signal").isin(*group), deviation))
        for name, group in SIGNALS.items()
    }
    mean_square = sum(score**2 for score in group_scores.values()) / len(group_scores)
    scores = (
        lookup_join(unpivoted, baselines, ["specialty", "signal"])
        .groupBy(*provider_cols)
        .agg(
            *[score.alias(name) for name, score in group_scores.items()],
            F.sqrt(mean_square).alias("anomaly_score"),
            F.max_by("signal", F.struct(deviation, "signal")).alias("main_signal"),
        )
    )
    all_scores = union_all([scores, with_specialty(inactive, providers)])
    return all_scores.fillna(0.0, [*SIGNALS, "anomaly_score"])


def claim_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate billing baselines and score each provider's amounts, timing and patient mix."""
    return score_providers(
        *[
            read_source(spark, source_dir, name)
            for name in ("claims", "providers", "patients")
        ]
    )


def portal_claim_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score providers with portal claims against baselines estimated from portal claims only."""
    names = ("portal_claims", "providers", "patients")
    scores = score_providers(*[read_source(spark, source_dir, name) for name in names])
    return scores.filter(F.col("claims") > 0)
