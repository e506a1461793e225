"""Exact top-k search by inner product over a bit-sliced index.

The index stores a block of rows as bitmaps: one per attribute and bit of its quantized value
(Rinfret, O'Neil and O'Neil, 2001). Adding two attributes is then a ripple-carry adder over bitmaps,
which handles 64 rows per machine word, and a query's weights become shifts and additions. The sum
is also bit-sliced, and the top rows are selected from it, most significant bit first. No bits are
truncated, so the remaining candidates have equal scores, and ties are broken by id.

Each pair of a query block and an index block forms one tile. A tile returns k rows per query, and
Spark merges them. Neither the queries nor the index are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.words import expand_ranges
from tallymart.scratch import materialize
from tallymart.session import shuffle_partitions

BLOCK_ROWS, BLOCK_QUERIES = 4096, 128

# Number of 64-row words that the adders process at once, across all queries in a chunk.
_WORDS_PER_CHUNK = 512

_INDEX_SCHEMA = (
    "block bigint, ids array<bigint>, lowest array<bigint>, bits int, slices binary"
)


def quantize_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with floor(scale * x) for each x in ``embedding``.

    Rows with a null id or vector, or a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(F.col("vec_id").isNotNull() & all_finite).select(
        F.col("vec_id").cast("bigint"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build an index of quantized ``vectors``, one row per block. It can be stored like any table.

    ``slices`` holds the ``bits`` bitmaps of each attribute's delta from its minimum, ``lowest``.
    """
    return (
        _assign_blocks(vectors, block_rows)
        .groupBy("block")
        .applyInArrow(_build_index_block, _INDEX_SCHEMA)
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` other rows with the highest inner product for each quantized query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, up to ``k`` rows per query.
    Ties go to the smaller id, and rows with the query's own id are excluded. Shorter vectors are
    zero-padded. Duplicate index rows are separate candidates, and queries that share an id share
    one ranking. Empty queries or an empty index give no rows. Vectors so large that a score could
    overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    index = materialize(index)
    batches = materialize(
        _assign_blocks(queries.select("vec_id", "vector").distinct(), block_queries)
        .groupBy(F.col("block").alias("batch"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    )
    join_keys = ["block", "batch"]
    num_partitions = shuffle_partitions(index.sparkSession)
    join_sides = [
        index.withColumn("batch", _explode_value_range(batches, "batch")).repartition(
            num_partitions, *join_keys
        ),
        batches.withColumn("block", _explode_value_range(index, "block")).repartition(
            num_partitions, *join_keys
        ),
    ]
    candidates = (
        join_sides[0]
        .join(join_sides[1].hint("merge"), join_keys)
        .mapInArrow(
            partial(_search_tiles, k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def add_slices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays, least significant slice first. The sum has one extra slice."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, slice_ in enumerate(left):
        half_sum = slice_ ^ right[bit] if bit < len(right) else slice_
        np.bitwise_xor(half_sum, carry, total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= slice_ & right[bit]
    return total


def _assign_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Hash rows into blocks by id, salted with the input partition to spread duplicate ids."""
    num_blocks = max(1, math.ceil(vectors.count() / rows))
    salted_hash = F.xxhash64("vec_id", F.spark_partition_id())
    return vectors.select(
        F.pmod(salted_hash, F.lit(num_blocks)).alias("block"), "vec_id", "vector"
    )


def _explode_value_range(rows: DataFrame, col_name: str) -> Column:
    max_value = rows.agg(F.max(col_name)).first()[0] or 0
    return F.explode(F.sequence(F.lit(0), F.lit(max_value).cast("bigint")))


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())), np.int64)
    matrix[expand_ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, one bit per row."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    values = _to_matrix(rows["vector"].combine_chunks(), 1)
    min_values = values.min(axis=0)
    deltas = (values - min_values).view(np.uint64).T
    num_bits = max(1, int(deltas.max()).bit_length())
    slices = np.array(
        [
            _pack_bitmaps(deltas >> np.uint64(bit) & np.uint64(1))
            for bit in range(num_bits)
        ]
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "lowest": [min_values],
            "bits": pa.array([num_bits], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        ids = tile["ids"].values.to_numpy()
        min_values = tile["lowest"].values.to_numpy()
        slices = np.frombuffer(tile["slices"].as_py(), np.uint64)
        slices = slices.reshape(tile["bits"].as_py(), len(min_values), -1)
        query_ids, vectors = tile["queries"].values.flatten()
        query_ids, weights = (
            query_ids.to_numpy(),
            _to_matrix(vectors, len(min_values))[:, : len(min_values)],
        )
        offsets = _score_offsets(weights, min_values, len(slices))

        chunk_size = max(1, _WORDS_PER_CHUNK // slices.shape[-1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(weights), chunk_size)
        ):
            sums = _weighted_sums(slices, weights[chunk])
            queries, rows = _select_top_k(
                sums, _pack_bitmaps(ids != query_ids[chunk, None]), k
            )
            score_bits = sums[:, queries, rows // 64] >> (rows % 64).astype(
                np.uint64
            ) & np.uint64(1)
            scores = (
                (score_bits.T << np.arange(len(sums), dtype=np.uint64))
                .sum(axis=1)
                .view(np.int64)
            )
            columns = (
                query_ids[chunk][queries],
                ids[rows],
                scores + offsets[chunk][queries],
            )
            yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


def _score_offsets(
    weights: np.ndarray, min_values: np.ndarray, num_bits: int
) -> np.ndarray:
    """Return the per-query offset to add to ``_weighted_sums`` results to get exact scores."""
    score_bounds = np.abs(weights.astype(float)) @ (
        np.abs(min_values.astype(float)) + 2.0**num_bits
    )
    if num_bits > 62 or score_bounds.max() >= 2.0**62:
        raise ValueError(
            "The vectors are too large for exact 64-bit scores; lower the scale."
        )
    return weights @ min_values + np.minimum(weights, 0).sum(axis=1) * (2**num_bits - 1)


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the attributes times their absolute weights, as bitmaps indexed by bit and query.

    An attribute with a negative weight is complemented, so that all terms are non-negative.
    """
    num_attributes = slices.shape[1]
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    term_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    abs_weights = np.abs(weights)
    low_slices = []
    total = np.zeros((1, len(weights), slices.shape[2]), np.uint64)
    for bit in range(int(abs_weights.max()).bit_length()):
        is_set = abs_weights >> bit & 1
        # Sort each query's active terms first, padding with zero bitmaps.
        selected = np.sort(np.where(is_set, term_indices, 2 * num_attributes)).T
        total = add_slices(
            total, _tree_sum(terms[:, selected[: is_set.sum(axis=1).max() or 1]])
        )
        low_slices.append(total[0])
        total = total[1:]
    return np.array([*low_slices, *total])[:63]


def _tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis by tree reduction, vectorizing the additions at each level."""
    while (count := terms.shape[1]) > 1:
        if count % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = add_slices(*np.split(terms, 2, axis=1))
    return terms[:, 0]


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` highest sums among ``candidates``."""
    selected = np.zeros_like(candidates)
    for slice_ in sums[::-1]:
        higher = candidates & slice_
        exceeds_k = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, selected | higher)
        candidates = np.where(exceeds_k, higher, candidates ^ higher)
    # Rows are sorted by id, so filling the remaining slots in order breaks ties by smallest id.
    selected = _unpack_bitmaps(selected)
    tied = _unpack_bitmaps(candidates)
    remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(selected | tied & (np.cumsum(tied, axis=1) <= remaining))
