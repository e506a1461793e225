"""Weighted PageRank implemented with iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.joins import SaltedJoin, lookup_join
from tallymart.operators.rows import union_all
from tallymart.scratch import materialize
from tallymart.session import shuffle_partitions, clone_session

_STEPS_PER_CHECKPOINT = 10
_FEWEST_LINKS_PER_TASK = 100_000
_MOST_LINKS_PER_TASK = 2_000_000

# Every iteration has the same plan, so re-planning it or recompiling its code gains nothing.
_FIXED_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.codegen.useIdInClassName": False,
}


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of each bigint ``node`` after ``iterations`` updates from uniform ranks.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. A node
    distributes its rank in proportion to these weights, and a dangling node distributes it evenly
    over all nodes. Both inputs are read several times, so they should be materialized.

    The total rank of the dangling nodes is tracked in a virtual node, the pool, which receives a
    copy of every contribution to them and links to every node. Each iteration is then one join and
    one sum, with no total to collect in between, and consecutive iterations reuse one link shuffle.
    """
    spark = edges.sparkSession
    outgoing = materialize(
        union_all([nodes, edges.select(F.col("source").alias("node"), "weight")])
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.count("*").alias("links"))
    )
    node_count, dangling_count, link_count = outgoing.agg(
        F.count("*"), F.count_if(F.isnull("out_weight")), F.sum("links")
    ).first()
    if not node_count:
        return nodes.withColumn("rank", F.lit(0.0))

    shuffle_conf = {"spark.sql.shuffle.partitions": _task_count(spark, link_count)}
    iteration_session = clone_session(spark, _FIXED_PLAN_CONF | shuffle_conf)
    links = materialize(
        _build_transition_weights(edges, outgoing, node_count), reader=iteration_session
    )
    salted_join = SaltedJoin(["source", "from_pool"], links)

    uniform_rank = F.when(F.col("to_pool"), dangling_count).otherwise(1) / node_count
    incoming_rank = F.zeroifnull(F.sum(F.col("share") * F.col("rank")))
    new_rank = ((1 - damping) * uniform_rank + damping * incoming_rank).alias("rank")
    ranks = (
        links.select("target", "to_pool").distinct().withColumn("rank", uniform_rank)
    )
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
        # Rank partitions are bounded in size, so use a shuffle hash join to avoid sorting links.
        sources = ranks.toDF("source", "from_pool", "rank").hint("shuffle_hash")
        ranks = (
            salted_join.join(links, sources, "left")
            .groupBy("target", "to_pool")
            .agg(new_rank)
        )
    ranks = ranks.filter(~F.col("to_pool")).select(
        F.col("target").alias("node"), "rank"
    )
    return materialize(ranks, reader=spark)


def _build_transition_weights(
    edges: DataFrame, outgoing: DataFrame, node_count: int
) -> DataFrame:
    """Compute each link's transition probability as ``share``, including the pool's links."""
    out_weights = outgoing.select(F.col("node").alias("source"), "out_weight")
    between_nodes = lookup_join(edges, out_weights, "source", "inner").select(
        "source",
        F.lit(False).alias("from_pool"),
        "target",
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    from_pool = outgoing.select(F.lit(0), F.lit(True), "node", F.lit(1 / node_count))
    to_nodes = between_nodes.union(from_pool).withColumn("to_pool", F.lit(False))
    dangling_nodes = outgoing.filter(F.isnull("out_weight")).select(
        F.col("node").alias("target")
    )
    to_pool = (
        lookup_join(to_nodes, dangling_nodes, "target", "left_semi", probe=edges)
        .groupBy("source", "from_pool")
        .agg(
            F.sum("share").alias("share"),
            F.lit(0).alias("target"),
            F.lit(True).alias("to_pool"),
        )
    )
    return to_nodes.unionByName(to_pool)


def _task_count(spark: SparkSession, link_count: int) -> int:
    """Return the session's shuffle partition count, clamped to avoid tiny or oversized tasks."""
    capped_count = min(
        shuffle_partitions(spark), link_count // _FEWEST_LINKS_PER_TASK + 2
    )
    return max(capped_count, link_count // _MOST_LINKS_PER_TASK + 1)
