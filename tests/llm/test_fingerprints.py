"""Tests for edit-distance fingerprints, using a naive random walk and full DP edit distance as references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymart.llm import banding, fingerprints, queries
from tallymart.llm.fingerprints import (
    Embedding,
    cluster_by_edit_distance,
    fingerprint,
    fingerprint_similarity,
    is_within_edit_distance,
)
from tallymart.llm.neighbours import with_predecessor
from tallymart.llm.words import combine_hashes, random_bits
from tallymart.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_multiset, collect_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(text, count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", text[pos] + "#"]) + text[pos + 1 :]
    return text


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 13))
def test_bounded_edit_distance_matches_reference(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


def test_bounded_edit_distance_matches_reference_after_many_edits():
    # The texts and typos are synthetic.
    for seed in range(40):
        text = random_text(seed, 60, vocabulary=[2, 5000][seed % 2])
        variant = add_typos(text, 1 + seed, seed)
        distance = edit_distance(text, variant)
        assert is_within_edit_distance(
            text, variant, distance
        ) and not is_within_edit_distance(text, variant, distance - 1)


def test_vectorized_walks_match_sequential_walks():
    embedding = Embedding(walks=3)
    texts = ["a", random_text(1, 20), random_text(2, 7000)]
    lengths = np.array([len(text) for text in texts])
    positions = fingerprints._sample_positions(lengths, embedding)
    code_points = fingerprints._code_points("".join(texts))
    starts = np.cumsum(lengths) - lengths
    char_indices = fingerprints._walk(
        code_points, starts, lengths, positions, embedding
    )

    step_bits = (random_bits(2, 2**16 + 64) & np.uint64(1)).tolist()
    for walk, key in enumerate(random_bits(3, 3)):
        offsets = combine_hashes(
            np.full(128, key), np.arange(128, dtype=np.uint64)
        ).tolist()
        for text_idx, text in enumerate(texts):
            output = []
            for char_idx, char in enumerate(text):
                bit_idx = (len(output) + offsets[ord(char)]) % 2**16
                output += [char_idx] * (step_bits.index(1, bit_idx) - bit_idx + 1)
            expected = [
                output[min(p, len(output) - 1)] for p in positions[text_idx, walk]
            ]
            assert char_indices[text_idx, walk].tolist() == expected


def test_similarity_decreases_with_edits_at_any_position(spark):
    text = random_text(1, 600)
    long_text = random_text(2, 50_000)
    half = len(long_text) // 2
    pairs = [(text, add_typos(text, count, count)) for count in (0, 2, 300)]
    pairs += [
        (text, random_text(3, 600)),
        (long_text, long_text[:half] + "z" * half),
        (None, ""),
    ]
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    similarities = collect_tuples(
        pairs_df.select(fingerprint_similarity(fingerprint("a"), fingerprint("b")))
    )
    identical, few_edits, many_edits, unrelated, half_replaced, empty = (
        value for (value,) in similarities
    )
    assert (
        identical == empty == 1
        and 0.7 < few_edits
        and many_edits < 0.2
        and unrelated < 0.02
    )
    assert 0.35 < half_replaced < 0.65


def test_fingerprint_is_independent_of_other_rows(spark, as_if_large_corpus):
    texts = [*EDGE_CASE_TEXTS, *[random_text(n, n * 30) for n in range(1, 12)]] * 3
    result = documents(spark, list(enumerate(texts))).select(
        "text", fingerprint("text").alias("f")
    )
    assert result.distinct().count() == len(set(texts))
    assert collect_tuples(result.select(F.size("f")).distinct()) == [
        (Embedding().bands,)
    ]


def test_clusters_texts_within_edit_limit(spark):
    rows = [(None, "no id"), (-2, None), (-1, ""), (-1, "")]
    expected = [(-2, -2), (-1, -2)]
    for base_id in range(0, 200, 10):
        text = random_text(base_id, 300)
        rows += [(base_id + n, add_typos(text, n, base_id + n)) for n in range(4)]
        rows.append(
            (base_id + 9, text + " and an ending of more than eight characters")
        )
        expected += [
            *[(base_id + n, base_id) for n in range(4)],
            (base_id + 9, base_id + 9),
        ]
    assert to_multiset(
        cluster_by_edit_distance(documents(spark, rows), max_edits=8, block_rows=3)
    ) == to_multiset(expected)


def test_large_bucket_clusters_direct_and_transitive_matches(spark):
    text = random_text(1, 300)
    rows = [(n, add_typos(text, min(n, 2), n)) for n in range(60)]
    rows += [
        (60, f"{text}1234"),
        (61, f"{text}12345678"),
        (62, f"{text} ends otherwise"),
    ]
    expected = [(n, 0) for n in range(62)] + [(62, 62)]
    assert to_multiset(
        cluster_by_edit_distance(documents(spark, rows), max_edits=4, block_rows=4)
    ) == to_multiset(expected)


def run_edit_distance_classes(spark, source_dir, rows):
    documents(spark, rows).write.parquet(f"{source_dir}/documents.parquet")
    return dict(collect_tuples(queries.edit_distance_clusters(spark, str(source_dir))))


def test_edit_limit_scales_with_text_length(spark, tmp_path):
    # The texts and typos are synthetic.
    rows, expected = [], {}
    for base_id, num_words in [(0, 400), (10, 1000), (20, 4000)]:
        text = random_text(base_id, num_words)
        max_edits = len(text) // 9
        variants = [
            text,
            add_typos(text, len(text) // 30, base_id),
            text + "!" * max_edits,
        ]
        rows += enumerate([*variants, text + "?" * (max_edits + 2)], base_id)
        expected |= {base_id + n: base_id for n in range(3)} | {
            base_id + 3: base_id + 3
        }
    assert run_edit_distance_classes(spark, tmp_path, rows) == expected


def test_large_bucket_uses_length_based_edit_limit(spark):
    text = random_text(1, 300)[:900]
    rows = [(0, text), *[(n, text + chr(200 + n) * 100) for n in range(1, 30)]]
    docs = documents(spark, [*rows, (30, text + "?" * 101)])
    expected = [(n, 0) for n in range(30)] + [(30, 30)]
    assert to_multiset(
        cluster_by_edit_distance(docs, edit_rate=0.1, block_rows=4)
    ) == to_multiset(expected)


def test_job_links_short_texts_within_edit_limit(spark, tmp_path):
    # The texts and typos are synthetic.
    texts = [random_text(n, 200)[: 300 + 4 * n] for n in range(60)]
    pairs = [
        (text, add_typos(text, 32 if n % 6 else 90, n)) for n, text in enumerate(texts)
    ]
    pairs.append(("abc", "z" * 32))
    rows = [
        (2 * n + side, text)
        for n, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    class_ids = run_edit_distance_classes(spark, tmp_path, rows)
    limits = [max(32, len(a) // 10, len(b) // 10) for a, b in pairs]
    within_limit = {
        n for n, pair in enumerate(pairs) if edit_distance(*pair) <= limits[n]
    }
    linked = {n for n in range(len(pairs)) if class_ids[2 * n] == class_ids[2 * n + 1]}
    assert (
        linked <= within_limit
        and len(linked) >= 0.98 * len(within_limit)
        and 60 in linked
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows sent to pairwise verification."""
    counts, original_tiles = [], banding._tiles

    def tiles_spy(df):
        counts.append(original_tiles(df).count())
        return original_tiles(df)

    monkeypatch.setattr(banding, "_tiles", tiles_spy)
    return counts


def test_unrelated_texts_sharing_a_band_skip_pairwise_verification(spark, tile_rows):
    # The texts and typos are synthetic.
    boilerplate = random_text(999, 40)[:120]
    texts = [boilerplate + random.Random(n).randbytes(500).hex() for n in range(200)]
    rows = [*enumerate(texts), (200, add_typos(texts[7], 40, 1))]
    bands = fingerprints._band_hashes(
        texts, Embedding(32), fingerprints.EditLimit(32, 0.1), 0.99
    )
    assert (bands == bands[0]).all(axis=0).any()

    result = cluster_by_edit_distance(documents(spark, rows), edit_rate=0.1)
    assert to_multiset(result) == to_multiset([(n, n) for n in range(200)] + [(200, 7)])
    assert tile_rows == [0]


@pytest.mark.parametrize("block_rows", [2, 512])
def test_variants_linked_to_original_skip_pairwise_verification(
    spark, tile_rows, block_rows
):
    # Each synthetic variant is 60 edits from the original and 120 from most other variants.
    text = random_text(1, 400)[:1000]
    rows = [
        (n, text[: 9 * n] + chr(300 + n) * 60 + text[9 * n + 60 :])
        for n in range(40, 100)
    ]
    docs = documents(spark, [*rows, (100, text)])
    result = cluster_by_edit_distance(docs, edit_rate=0.1, block_rows=block_rows)
    assert to_multiset(result) == to_multiset(
        [(n, 40) for n in range(40, 101)]
    ) and tile_rows == [0]


def test_sketch_filter_keeps_pairs_at_edit_limit():
    # The texts and typos are synthetic.
    limit = fingerprints.EditLimit(32, 0.1)
    texts = [random_text(n, 10 + 2 * n) for n in range(300)]
    variants = [add_typos(text, limit.at(len(text)), n) for n, text in enumerate(texts)]
    sketches = fingerprints._compute_sketches([*texts, "", *variants, "z" * 32], limit)
    indices = np.arange(301)
    assert fingerprints._may_link(sketches, indices, indices + 301).all()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("a é", max_size=40),
    st.lists(st.text("a é", max_size=40), min_size=1, max_size=5),
)
def test_batched_edit_distances_match_reference(text, candidates):
    distances = [edit_distance(text, candidate) for candidate in candidates]
    assert fingerprints._edit_distances(text, candidates).tolist() == distances
    assert not any(
        fingerprints._lower_bound_exceeds(text, *pair)
        for pair in zip(candidates, distances)
    )


def test_banded_edit_distance_matches_reference(monkeypatch):
    # The texts and typos are synthetic.
    monkeypatch.setattr(fingerprints, "_BLOCK_CHARACTERS", 7)
    for seed in range(60):
        text = random_text(seed, 40, vocabulary=[2, 5000][seed % 2])
        variant = add_typos(text, seed % 7, seed)[seed % 20 :] + "!" * (seed % 23)
        distance = edit_distance(text, variant)
        for pair in [(text, variant), (variant, text)]:
            assert fingerprints._banded_distance(*pair, distance) == distance


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_edit_distance(documents(spark, [])).isEmpty()


def test_with_predecessor_returns_previous_row_with_wraparound(spark):
    keys = sorted([*random.Random(0).sample(range(-(2**61), 2**61), 1000), 2**63 - 1])
    for subset in (keys, keys[:1], []):
        df = create_local_df(
            spark, [(key, str(key)) for key in subset], "id bigint, row string"
        )
        result = with_predecessor(df.repartition(5), "id", "prior").select(
            "id", "prior.row"
        )
        assert to_multiset(result) == to_multiset(
            [(key, str(subset[n - 1])) for n, key in enumerate(subset)]
        )
