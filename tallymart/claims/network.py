"""Provider network analysis based on shared patients and patient flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.ordered import OrderedGroups
from tallymart.operators.overlaps import find_overlapping_sets
from tallymart.operators.pagerank import pagerank
from tallymart.operators.rows import select_not_null
from tallymart.scratch import materialize
from tallymart.sources.catalog import read_source


def provider_shared_patients(
    spark: SparkSession, source_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find provider pairs with shared patients and the Jaccard similarity of their patient sets."""
    visits = read_source(spark, source_dir, "claims").select(
        "provider_id", "patient_id"
    )
    pairs = find_overlapping_sets(visits, min_shared)
    return pairs.toDF("provider_a", "provider_b", "shared_patients", "overlap")


def rank_by_patient_flow(claims: DataFrame) -> DataFrame:
    """Run PageRank on the provider transitions between each patient's consecutive claims."""
    visits = select_not_null(claims, "patient_id", "loaded_at", "provider_id")
    providers = materialize(
        visits.select(F.col("provider_id").alias("node")).distinct()
    )
    patient_groups = OrderedGroups(visits, ["patient_id"], ["loaded_at", "provider_id"])
    edges = materialize(
        patient_groups.scan(
            patient_groups.gather(visits).distinct(),
            before={"source": F.col("provider_id")},
        )
        .filter(F.col("source") != F.col("provider_id"))
        .groupBy("source", F.col("provider_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    inbound = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves")
    )
    return (
        pagerank(providers, edges)
        .join(inbound, "node", "left")
        .select(
            F.col("node").alias("provider_id"),
            F.zeroifnull("moves").alias("inbound_moves"),
            F.col("rank").alias("flow_rank"),
        )
    )


def provider_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank providers by their centrality in the patient flow graph."""
    return rank_by_patient_flow(read_source(spark, source_dir, "claims"))
