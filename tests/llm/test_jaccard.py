"""Tests for the n-gram Jaccard similarity join, using a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from tallymart.llm import banding, jaccard
from tallymart.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    split,
)
from tests.support import to_multiset, collect_tuples


def brute_force_jaccard_classes(rows, threshold=0.8):
    ngrams = {}
    for doc_id, text in rows:
        words = split(text)
        ngrams[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
    class_ids, link_counts = {doc_id: doc_id for doc_id in ngrams}, dict.fromkeys(
        ngrams, 0
    )
    for a, b in combinations(ngrams, 2):
        overlap = len(ngrams[a] & ngrams[b])
        if overlap / (len(ngrams[a]) + len(ngrams[b]) - overlap) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted([class_ids[a], class_ids[b]])
            if min_id != max_id:
                class_ids = {
                    doc_id: min_id if c == max_id else c
                    for doc_id, c in class_ids.items()
                }
    return [(doc_id, class_ids[doc_id], link_counts[doc_id]) for doc_id in ngrams]


def edited(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_link_counts_and_clusters_match_brute_force(spark):
    rng, base = random.Random(1), random_words(0, 104)
    texts = [
        edited(random_words(seed, 150), rng, rng.randrange(5))
        for seed in range(1, 30)
        for _ in range(seed % 6)
    ]
    texts += [" ".join(base), " ".join(base[:84]), " ".join(base[21:]), "\n".join(base)]
    texts += [*EDGE_CASE_TEXTS * 2, random_text(99, 200_000), random_text(99, 190_000)]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    assert to_multiset(jaccard_join(documents(spark, rows))) == to_multiset(
        brute_force_jaccard_classes(rows)
    )


def test_tiling_large_bucket_preserves_all_links(spark, as_if_large_corpus):
    rng, base = random.Random(2), random_words(7, 160)
    rows = [(n, edited(base, rng, rng.randrange(4))) for n in range(120)]
    assert to_multiset(
        jaccard_join(documents(spark, rows), block_rows=16)
    ) == to_multiset(brute_force_jaccard_classes(rows))


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows each join sends to tiled pairwise verification."""
    counts, original_tiles = [], banding._tiles

    def tiles_spy(df):
        counts.append(original_tiles(df).count())
        return original_tiles(df)

    monkeypatch.setattr(banding, "_tiles", tiles_spy)
    return counts


def get_class_assignments(spark, rows, block_rows):
    result = jaccard._cluster_by_jaccard(
        documents(spark, rows), SimilarityConfig(), False, block_rows
    )
    return to_multiset(result.select("doc_id", "class_id"))


def test_cliques_and_shared_boilerplate_need_few_tiles(spark, tile_rows):
    rng = random.Random(3)
    base = random_words(8, 300)
    boilerplate = random_text(9, 100)
    texts = [edited(base, rng, 2) for _ in range(400)] + [edited(base, rng, 5)]
    texts += [f"{boilerplate} {random_text(100 + n, 35)}" for n in range(400)]
    rows = list(enumerate([*texts, texts[0], f"{texts[-1]} again"]))
    assert to_multiset(
        jaccard_join(documents(spark, rows), block_rows=8)
    ) == to_multiset(brute_force_jaccard_classes(rows))
    assert tile_rows[0] < 8 * len(rows)


def test_templated_texts_compared_via_representatives_keep_all_links(spark, tile_rows):
    def fill_template(template, slots, text_idx):
        return " ".join(
            f"id{text_idx}" if n in slots else word for n, word in enumerate(template)
        )

    short = random_words(10, 60)
    long = random_words(11, 70)
    # Slots near either end change fewer n-grams, so some texts match within or across templates.
    templates = [
        (short, {30}),
        (short, {2}),
        (short, {31}),
        (short, {10, 40}),
        (short, {0, 59}),
    ]
    templates += [(long, {20, 24}), (long, {20, 50})]
    texts = [
        fill_template(*templates[text_idx % len(templates)], text_idx)
        for text_idx in range(1400)
    ]
    texts += [*texts[:20], " ".join(long), f"{texts[3]} again", f"again {texts[6]}"]
    rows = list(zip(random.Random(4).sample(range(9000), len(texts)), texts))
    expected = brute_force_jaccard_classes(rows)
    assert to_multiset(
        jaccard_join(documents(spark, rows), block_rows=8)
    ) == to_multiset(expected)
    assert get_class_assignments(spark, rows, 8) == to_multiset(
        [row[:2] for row in expected]
    )
    assert max(tile_rows) < len(rows)


def test_sparse_cluster_connects_through_original_with_few_tiles(spark, tile_rows):
    rng = random.Random(5)
    base = random_words(12, 180)
    texts = [edited(base, rng, 3) for _ in range(600)]
    rows = list(enumerate([*texts, " ".join(base), edited(base, rng, 12)]))
    assert get_class_assignments(spark, rows, 8) == to_multiset(
        [row[:2] for row in brute_force_jaccard_classes(rows)]
    )
    assert tile_rows[0] < 4 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = random_text(1, 200)
    other = random_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, other),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, [*rows, (6, "one id"), (6, "two texts")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "key")) == to_multiset(
        [(n, "extra") for n in (1, None, 3, 4, 6)]
    )


def test_input_with_only_null_ids_returns_no_rows(spark):
    assert collect_tuples(jaccard_join(documents(spark, [(None, "no id")]))) == []


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.9), (0.95, 0.99), (1, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).bands_and_rows()
    miss_probability = 1 - threshold**rows_per_band
    assert 1 - miss_probability**bands >= recall > 1 - miss_probability ** (bands - 1)


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, permutations=4)
