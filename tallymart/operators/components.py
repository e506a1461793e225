"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of a bounded chunk of edges and contracts
each to a representative node. Nodes that appear in multiple chunks link those representatives,
forming the next, smaller graph. Representatives are chosen by a hash that is salted per iteration,
so a chain shrinks by a constant factor regardless of id order. A high-degree node produces one row
per chunk, not per edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup_join
from tallymart.scratch import materialize

CHUNK_EDGES = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = CHUNK_EDGES
) -> DataFrame:
    """Find the connected components of undirected ``edges``, given as two non-null bigint columns.

    Returns ``node``, ``component`` (the component's smallest node) and ``size``.
    """
    edges = materialize(edges.toDF("a", "b"))
    levels = []
    while num_edges := edges.count():
        salt = F.lit(len(levels))
        local_components = materialize(
            edges.repartition(math.ceil(num_edges / edges_per_chunk), "a", "b")
            .select("a", "b", F.xxhash64("a", salt), F.xxhash64("b", salt))
            .mapInArrow(_contract_chunks(edges_per_chunk), "node bigint, piece bigint")
        )
        leaders = local_components.groupBy("node").agg(F.min("piece").alias("leader"))
        levels.append(leaders)
        if num_edges <= edges_per_chunk:
            break
        edges = materialize(
            local_components.join(leaders, "node")
            .filter(F.col("piece") != F.col("leader"))
            .select(F.col("piece").alias("a"), F.col("leader").alias("b"))
            .distinct()
        )

    labels = levels.pop() if levels else edges.toDF("node", "leader")
    for leaders in reversed(levels):
        labels = materialize(
            lookup_join(leaders, labels.toDF("leader", "root"), "leader").select(
                "node", F.coalesce("root", "leader").alias("leader")
            )
        )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "leader", "inner").drop("leader")


def _contract_chunks(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_hash, b_hash = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.append(a_hash, b_hash)[first_idx])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "piece": nodes[parent]})

    def contract_partition(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(buffered.num_rows for buffered in chunk) >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition
