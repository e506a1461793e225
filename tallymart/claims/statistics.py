"""Claim totals, averages and counts per provider name and per specialty.

Providers are grouped by exact name, not by id, and their statistics include claims with no matching
patient. Claims are pre-aggregated by provider id before joining, so high-volume providers do not
cause join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import month_of
from tallymart.functions.money import mean_in_cents
from tallymart.operators.joins import lookup_join, skew_join
from tallymart.operators.rows import filter_not_null
from tallymart.operators.subtotals import compute_subtotals
from tallymart.sources.catalog import read_source

# Data type of the legacy report's totals. It only fits values below 100,000,000.
LEGACY_TOTAL_TYPE = "decimal(10,2)"

_PARTIAL_AGG_COLUMNS = ("amount_sum", "amounts", "claim_count")


def aggregate_by_provider_name(
    claims: DataFrame, providers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute partial aggregates (sums and counts) for each non-null provider name.

    With ``how="left"``, names without claims are included.
    """
    agg_exprs = [expr.alias(name) for name, expr in _claim_aggregates().items()]
    provider_aggs = claims.groupBy("provider_id").agg(*agg_exprs)
    return (
        lookup_join(
            filter_not_null(providers, "provider_name"),
            provider_aggs,
            "provider_id",
            how,
        )
        .groupBy("provider_name")
        .agg(*[F.sum(name).alias(name) for name in _PARTIAL_AGG_COLUMNS])
    )


def finalize_statistics(partial_aggs: DataFrame) -> DataFrame:
    """Replace the partial aggregates with the final total, average and count."""
    return partial_aggs.select(
        *partial_aggs.drop(*_PARTIAL_AGG_COLUMNS).columns,
        F.col("amount_sum").cast("decimal(20,2)").alias("total_claim_amount"),
        mean_in_cents("amount_sum", "amounts").alias("avg_claim_amount"),
        F.zeroifnull("claim_count").alias("claim_count"),
    )


def claims_with_statistics(
    patients: DataFrame, claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Inner join claims to patients and providers, adding statistics per provider name."""
    partial_aggs = aggregate_by_provider_name(claims, providers)
    provider_stats = finalize_statistics(
        lookup_join(providers, partial_aggs, "provider_name")
    )
    patient_claims = skew_join(claims, patients, "patient_id")
    return skew_join(
        patient_claims,
        provider_stats,
        "provider_id",
        left_probe=claims,
        right_probe=providers,
    ).select(
        "patient_id",
        "patient_name",
        "provider_name",
        "specialty",
        "claim_amount",
        "total_claim_amount",
        "avg_claim_amount",
        "claim_count",
    )


def claim_provider_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each claim with its patient, provider and the provider's total, average and count."""
    return claims_with_statistics(
        *[
            read_source(spark, source_dir, name)
            for name in ("patients", "claims", "providers")
        ]
    )


def compute_legacy_totals(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute statistics per provider name. Totals that overflow the legacy type become null."""
    total = F.col("total_claim_amount")
    legacy_total = total.try_cast(LEGACY_TOTAL_TYPE)
    return finalize_statistics(
        aggregate_by_provider_name(claims, providers, "left")
    ).withColumns(
        {
            "total_claim_amount": legacy_total,
            "overflows": total.isNotNull() & legacy_total.isNull(),
        }
    )


def claim_totals_narrowing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag provider totals that overflow the legacy report's ten-digit precision."""
    claims = read_source(spark, source_dir, "claims")
    return compute_legacy_totals(claims, read_source(spark, source_dir, "providers"))


def roll_up_specialties(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute statistics and distinct patient counts at 'month', 'specialty' and 'total' grain."""
    subtotals = compute_subtotals(
        skew_join(claims, providers, "provider_id").withColumn(
            "load_month", month_of("loaded_at")
        ),
        groupings=[("specialty", "load_month"), ("specialty",), ()],
        sums=_claim_aggregates(),
        distinct_ids={"patient_count": "patient_id"},
    )
    grain = F.lit(["month", "specialty", "total"])[F.bit_count("rolled_up")].alias(
        "grain"
    )
    metrics = ("claim_count", "patient_count", "total_claim_amount", "avg_claim_amount")
    return finalize_statistics(subtotals).select(
        grain, "specialty", "load_month", *metrics
    )


def claim_specialty_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize claims by specialty and month, with specialty subtotals and a grand total."""
    claims = read_source(spark, source_dir, "claims")
    return roll_up_specialties(claims, read_source(spark, source_dir, "providers"))


def _claim_aggregates() -> dict[str, Column]:
    agg_exprs = (F.sum("claim_amount"), F.count("claim_amount"), F.count("claim_id"))
    return dict(zip(_PARTIAL_AGG_COLUMNS, agg_exprs, strict=True))
