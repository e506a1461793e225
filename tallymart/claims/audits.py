"""Claim audits that detect outlier amounts and resubmissions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.joins import SaltedJoin, lookup_join
from tallymart.operators.ordered import OrderedGroups
from tallymart.operators.quantiles import exact_quantiles
from tallymart.operators.rows import get_latest_rows, filter_not_null
from tallymart.scratch import materialize
from tallymart.sources.catalog import read_source

IQR_MULTIPLIER = 3
RESUBMISSION_WINDOW = timedelta(days=30)

_RESUBMISSION_KEY = ("patient_id", "provider_id", "claim_amount")


def find_outliers(
    claims: DataFrame, providers: DataFrame, iqr_multiplier: int = IQR_MULTIPLIER
) -> DataFrame:
    """Return claims whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their specialty."""
    amount = F.col("claim_amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    claims = claims.filter(amount > 0)
    providers = filter_not_null(providers, "specialty")
    provider_join = SaltedJoin("provider_id", claims, providers)
    joined = provider_join.join(claims, providers, "inner")
    quartiles = exact_quantiles(
        joined, ["specialty"], "claim_amount", {"q1": 25, "q3": 75}
    )
    providers_with_quartiles = lookup_join(
        providers, materialize(quartiles), "specialty", "inner"
    )
    return (
        provider_join.join(claims, providers_with_quartiles, "inner")
        .filter(amount > q3 + iqr_multiplier * (q3 - q1))
        .select("claim_id", "provider_id", "specialty", amount, q1, q3)
    )


def claim_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find claims with unusually high amounts for their specialty."""
    claims = read_source(spark, source_dir, "claims")
    return find_outliers(claims, read_source(spark, source_dir, "providers"))


def find_resubmissions(
    claims: DataFrame, window: timedelta = RESUBMISSION_WINDOW
) -> DataFrame:
    """Return claims that duplicate a prior claim's patient, provider and amount within ``window``.

    Only the latest version of each claim is considered. Consecutive resubmissions form a chain:
    each references the chain's original claim and has a submission number starting at 2.
    """
    latest_claims = get_latest_rows(claims, "claim_id", "loaded_at").filter(
        F.col("claim_amount") > 0
    )
    claim_groups = OrderedGroups(
        filter_not_null(claims, *_RESUBMISSION_KEY),
        _RESUBMISSION_KEY,
        ["loaded_at", "claim_id"],
    )
    numbered_claims = claim_groups.scan(
        filter_not_null(latest_claims, *_RESUBMISSION_KEY, "loaded_at"),
        before={"previous_load": F.col("loaded_at")},
        sums={"place": F.lit(1)},
    )
    is_resubmission = (
        F.col("loaded_at") - F.col("previous_load") <= window
    ).eqNullSafe(True)
    chain_start = F.when(~is_resubmission, F.struct("claim_id", "place"))
    return (
        claim_groups.scan(numbered_claims, before={"original": chain_start})
        .filter(is_resubmission)
        .select(
            "claim_id",
            *_RESUBMISSION_KEY,
            F.col("original.claim_id").alias("original_claim_id"),
            (F.col("place") - F.col("original.place") + 1)
            .cast("int")
            .alias("submission"),
        )
    )


def claim_resubmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find claims resubmitted under a new id, which inflate provider totals."""
    return find_resubmissions(read_source(spark, source_dir, "claims"))
