"""Tests comparing connected components, PageRank and similarity joins with brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallymart.claims.network import provider_flow_rank
from tallymart.operators.components import connected_components
from tallymart.operators.overlaps import find_overlapping_sets
from tallymart.operators.pagerank import pagerank
from tallymart.operators.typos import find_typo_pairs
from tallymart.session import create_local_df
from tests.brute_force import brute_force_components, brute_force_pagerank
from tests.support import to_multiset, run_sql, collect_tuples

TEXT_SCHEMA = "id bigint, block string, text string"


def brute_force_similar_pairs(texts_df):
    return (
        texts_df.toDF("id_a", "block", "a")
        .join(texts_df.toDF("id_b", "block", "b"), "block")
        .select("id_a", "id_b", F.levenshtein("a", "b").alias("distance"))
        .filter("id_a < id_b AND distance <= 2")
    )


@pytest.mark.parametrize("chunk_edges", [150, 10_000])
def test_components_handle_long_chain_star_self_loop_and_duplicate_edges(
    spark, chunk_edges
):
    chain = random.Random(5).sample(range(1000, 1400), 400)
    edges = [
        *pairwise(chain),
        *[(0, n) for n in range(1, 200)],
        (-5, -5),
        (2**40, 900),
    ] * 2
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), chunk_edges
    )
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in brute_force_components(edges).items()
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_pagerank_handles_hub_dangling_and_isolated_nodes(spark, at_either_size):
    weights = (
        {(0, n): n for n in range(1, 40)}
        | {(n, 0): 1 for n in range(1, 30)}
        | {(1, 2): 5}
    )
    nodes = range(41)
    edges = [(*pair, weight) for pair, weight in weights.items()]
    result_df = pagerank(
        create_local_df(spark, [(node,) for node in nodes], "node bigint"),
        create_local_df(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    assert dict(collect_tuples(result_df)) == pytest.approx(
        brute_force_pagerank(nodes, weights), rel=1e-9
    )


def test_providers_are_ranked_by_patient_flow(spark, odd_dir, as_if_large):
    claims = collect_tuples(
        run_sql(odd_dir, "SELECT patient_id, loaded_at, provider_id FROM claims")
    )
    visits = sorted({claim for claim in claims if None not in claim})
    transitions = Counter(
        (a[2], b[2]) for a, b in pairwise(visits) if a[0] == b[0] and a[2] != b[2]
    )
    expected = [
        (
            provider,
            sum(n for (_, target), n in transitions.items() if target == provider),
            rank,
        )
        for provider, rank in brute_force_pagerank(
            {provider for *_, provider in visits}, transitions
        ).items()
    ]
    assert to_multiset(provider_flow_rank(spark, odd_dir)) == to_multiset(expected)


@pytest.mark.parametrize("crowd", [12, 1000])
def test_typo_pairs_are_complete_with_many_similar_texts(spark, crowd):
    rng = random.Random(6)
    suffixes = {"".join(rng.choices("abé𠮷", k=rng.randint(0, 5))) for _ in range(150)}
    texts = sorted(
        prefix + suffix for prefix in ("", "the long road ") for suffix in suffixes
    )
    rows = [(n, str(n % 2), text) for n, text in enumerate(texts)]
    df = create_local_df(spark, rows, TEXT_SCHEMA)
    assert to_multiset(find_typo_pairs(df, crowd)) == to_multiset(
        brute_force_similar_pairs(df)
    )


def test_typo_pairs_are_unaffected_by_long_common_prefix_and_suffix(spark):
    rng = random.Random(13)
    codes = sorted({"".join(rng.choices("0123456789", k=4)) for _ in range(200)})
    short_df = create_local_df(
        spark, [(n, "", code) for n, code in enumerate(codes)], TEXT_SCHEMA
    )
    padding = "".join(rng.choices("abcdefgh ", k=1000))
    long_df = short_df.withColumn(
        "text", F.concat(F.lit(padding[:250]), "text", F.lit(padding[250:]))
    )
    assert (
        to_multiset(find_typo_pairs(long_df))
        == to_multiset(brute_force_similar_pairs(short_df))
        != {}
    )


@pytest.mark.parametrize(("busy", "least"), [(0, 3), (5, 3), (1000, 3), (5, 1), (3, 4)])
def test_overlaps_are_exact_for_any_number_of_frequent_members(
    spark, at_either_size, busy, least
):
    rng = random.Random(7)
    sets = {n: {0, n % 2, *rng.sample(range(25), rng.randint(0, 6))} for n in range(30)}
    sets[30] = set(range(25))
    rows = [
        (n, member) for n, members in sets.items() for member in [*members, 0, None]
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= least
    ]
    result_df = find_overlapping_sets(
        create_local_df(spark, rows, "id bigint, member bigint"), least, busy
    )
    assert to_multiset(result_df) == to_multiset(expected)
