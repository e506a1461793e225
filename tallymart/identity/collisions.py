"""Collision diagnostics for the name-based surrogate key of staged customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.plans.staging import read_customers


def classify_key_collisions(customers: DataFrame) -> DataFrame:
    """Return each duplicated surrogate key with the ``cause`` of the collision.

    The cause is 'ambiguous' if different names produce the key, 'namesakes' if different customers
    share the same name, and 'repeated' otherwise.
    """
    cause = (
        F.when(F.col("name_pairs") > 1, "ambiguous")
        .when(F.col("customer_ids") > 1, "namesakes")
        .otherwise("repeated")
    )
    return (
        customers.groupBy("surr_col")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("customer_id").alias("customer_ids"),
            F.count_distinct(F.struct("first_name", "last_name")).alias("name_pairs"),
        )
        .filter(F.col("n_records") > 1)
        .withColumn("cause", cause)
    )


def surrogate_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify key collisions as duplicate records, same-name customers or ambiguous names."""
    return classify_key_collisions(read_customers(spark, source_dir))
