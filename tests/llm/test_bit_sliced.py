"""Tests that compare bit-sliced search with brute-force inner product search."""

import math
import random

import pytest

from tallymart.llm.bit_sliced import build_index, quantize_vectors, top_k
from tallymart.session import SPARK_ERRORS, create_local_df
from tests.support import to_multiset

SCHEMA = "vec_id bigint, embedding array<double>, vector string, block string"


def search(spark, rows, k, every=1, block_rows=100):
    vectors = quantize_vectors(
        create_local_df(spark, [(*row, "x", "y") for row in rows], SCHEMA)
    )
    return top_k(
        build_index(vectors, block_rows), vectors.filter(f"vec_id % {every} = 0"), k, 8
    )


def brute_force_top_k(rows, k, every=1):
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = []
    for query_id, query in {row for row in vectors if row[0] % every == 0}:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        result += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return result


def test_top_k_matches_brute_force_across_blocks(spark, as_if_large_corpus):
    rng = random.Random(0)
    rows = [
        (n, [rng.gauss(0, 1 + n % 3 * 50) for _ in range(17)]) for n in range(-100, 600)
    ]
    assert to_multiset(search(spark, rows, 10, every=20)) == to_multiset(
        brute_force_top_k(rows, 10, every=20)
    )


def test_breaks_ties_by_smallest_id(spark):
    rng = random.Random(1)
    rows = [(n, rng.choices([-1.0, 0.0, 1.0], k=2)) for n in range(400)]
    assert to_multiset(search(spark, rows, 70, every=25)) == to_multiset(
        brute_force_top_k(rows, 70, every=25)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -0.25]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 0.0, 9.0]),
        (2, [1.0]),
        (5, None),
    ]
    rows += [
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
        (9, [-1e-9, 1e5]),
    ]
    assert to_multiset(search(spark, rows, 10, block_rows=2)) == to_multiset(
        brute_force_top_k(rows, 10)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert search(spark, rows, 3).collect() == []


def test_raises_on_score_overflow(spark):
    with pytest.raises(SPARK_ERRORS, match="too large"):
        search(spark, [(1, [1e12]), (2, [1e12])], 1).collect()
