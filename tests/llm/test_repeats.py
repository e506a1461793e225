"""Tests for de Bruijn and suffix array passage deduplication, using a brute-force n-gram reference."""

import random

import pytest

from tallymart.llm.de_bruijn import nonbranching_paths, remove_repeated_paths
from tallymart.llm.suffix_array import (
    remove_repeated_passages,
    build_sparse_suffix_array,
)
from tallymart.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    split,
)
from tests.support import to_multiset, largest_partition_share, collect_tuples

parametrize_removal_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_paths, remove_repeated_passages]
)
REGIONS_SCHEMA = "doc_id bigint, variant int, start int, text string"


def brute_force_remove_repeats(rows, size):
    def get_ngrams(words):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    result = []
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for start, ngram in enumerate(get_ngrams(words) if doc_id is not None else []):
            if min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + size))
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def assert_matches_brute_force(spark, remove, rows, size):
    assert to_multiset(
        remove(documents(spark, rows), size).drop("removed")
    ) == to_multiset(brute_force_remove_repeats(rows, size))


@parametrize_removal_methods
def test_handles_repeated_passages_duplicates_and_edge_cases(spark, remove):
    passage = random_words(1, 80)
    long_text = random_text(2, 200_000)
    rows = [
        (10, " ".join(passage)),
        (11, "\n\t".join(["before", *passage[:50], "after"])),
        (12, " ".join(["before", *passage[:49], "after"])),
        (13, " ".join(passage)),
        (13, " ".join(passage)),
        (-(2**62), " ".join(passage[20:75])),
        (None, " ".join(passage)),
        (20, random_text(3, 60) + " " + random_text(3, 60)),
        (21, random_text(4, 70)),
        (21, random_text(4, 70) + " and more"),
        (30, long_text),
        (31, long_text.replace(" w77 ", " changed ")),
        (40, "to be " * 300),
        (41, "be to " * 40),
        *[(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)],
    ]
    assert_matches_brute_force(spark, remove, rows, 50)


@parametrize_removal_methods
@pytest.mark.parametrize("size, vocabulary", [(1, 300), (8, 2), (12, 40)])
def test_removes_overlapping_repeats_across_chunks(
    spark, as_if_large_corpus, remove, size, vocabulary
):
    rng = random.Random(size)
    fragments = [
        random_words(seed, rng.randrange(1, 25), vocabulary) for seed in range(12)
    ]
    rows = [
        (
            n,
            " ".join(
                w for fragment in rng.choices(fragments, k=4) for w in fragment[n % 3 :]
            ),
        )
        for n in rng.sample(range(500), 80)
    ]
    assert_matches_brute_force(spark, remove, rows, size)


@parametrize_removal_methods
def test_empty_input_returns_no_rows(spark, remove):
    result = remove(documents(spark, []))
    assert result.columns == ["doc_id", "n_words", "n_removed", "removed", "text"]
    assert result.isEmpty()


def test_long_shared_passage_forms_single_path(spark):
    shared = random_text(5, 1000, 10**9)
    regions = create_local_df(
        spark, [(1, 0, 0, f"a b {shared} c"), (2, 0, 7, f"d {shared}")], REGIONS_SCHEMA
    )
    paths = collect_tuples(
        nonbranching_paths(regions, 3).orderBy("doc_id", "start").drop("variant")
    )
    expected_spans = [
        (1, 0, 4),
        (1, 2, 1002),
        (1, 1000, 1003),
        (2, 7, 10),
        (2, 8, 1008),
    ]
    assert [path[:3] for path in paths] == expected_spans
    assert paths[1][3] == paths[4][3]


def test_suffix_array_is_sparse_sorted_and_not_skewed(spark):
    regions = create_local_df(
        spark, [(n, 0, 0, random_text(6, 300)) for n in range(200)], REGIONS_SCHEMA
    )
    suffix_array = build_sparse_suffix_array(regions, 50)
    suffixes = [suffix for (suffix,) in collect_tuples(suffix_array.select("suffix"))]
    assert suffixes == sorted(suffixes)
    assert len(suffixes) < 200 * 300 / 10
    assert largest_partition_share(suffix_array) < 0.3
