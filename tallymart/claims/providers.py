"""Provider peer groups for models that need exactly one specialty per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup_join


def with_specialty(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider's lowercase ``specialty``, or 'unknown', without duplicating rows."""
    specialty = F.nullif(F.lower(F.trim("specialty")), F.lit(""))
    specialties = providers.groupBy("provider_id").agg(
        F.min(specialty).alias("specialty")
    )
    return lookup_join(df, specialties, "provider_id").fillna("unknown", ["specialty"])
