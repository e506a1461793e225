"""Tests for raking (iterative proportional fitting) to target weights, using hand-computed marginals."""

import random

import pytest
from pyspark.sql import functions as F

from tallymart.llm.mixing import Axis, fit_mixture, vocabulary_topic, split_words
from tallymart.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, split
from tests.support import to_multiset, collect_tuples

SCHEMA = (
    "doc_id bigint, source string, lang string, topic int, tokens bigint, cell string"
)
AXES = [
    Axis("source", {"web": 2, "books": 1, None: 1}),
    Axis("lang", {"en": 3, "fr": 2}),
    Axis("topic", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [8, 2] if source == "web" else [5, 5])[0]
        topic = rng.choice([0, 0, 1])
        tokens = rng.randrange(99)
        rows.append((doc_id, source, lang, topic, tokens, "x"))
    return create_local_df(spark, rows, SCHEMA)


def compute_shares(df, axis, weight_col):
    totals = dict(collect_tuples(df.groupBy(axis).agg(F.sum(weight_col))))
    return {
        value: total / sum(totals.values()) for value, total in totals.items() if total
    }


def test_expected_and_sampled_tokens_match_target_marginals(docs):
    mixture = fit_mixture(docs, "tokens", AXES, keep_share=0.4)
    weighted_df = mixture.with_probability(docs)
    sampled_df = mixture.sample(docs)
    expected_tokens = F.col("tokens") * F.col("probability")
    targets = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": {0: 0.5, 1: 0.5},
    }
    for axis, target in targets.items():
        assert compute_shares(weighted_df, axis, expected_tokens) == pytest.approx(
            target, abs=2e-4
        )
        assert compute_shares(sampled_df, axis, "tokens") == pytest.approx(
            target, abs=0.02
        )
    assert weighted_df.agg(F.sum(expected_tokens) / F.sum("tokens")).first()[
        0
    ] == pytest.approx(0.4, 1e-3)
    assert sampled_df.dtypes == docs.dtypes
    assert (
        to_multiset(sampled_df)
        == to_multiset(mixture.sample(docs.repartition(5)))
        != to_multiset(mixture.sample(docs, 1))
    )


def test_distributed_raking_matches_single_task_raking(docs, as_if_large_corpus):
    def fit_probabilities(one_task_cells):
        mixture = fit_mixture(
            docs, "tokens", AXES, max_sweeps=2, one_task_cells=one_task_cells
        )
        return to_multiset(
            mixture.cells.select(F.col("cell").cast("string"), "probability")
        )

    assert fit_probabilities(0) == fit_probabilities(1000)


def test_rare_value_is_fully_sampled_and_shortfall_is_redistributed(spark):
    token_counts = [
        ("rare", 10),
        ("mid", 190),
        ("big", 400),
        ("big", 400),
        ("mute", None),
        ("mute", -5),
    ]
    docs = create_local_df(
        spark, [(None, s, "en", 0, n, "x") for s, n in token_counts], SCHEMA
    )
    weighted_df = fit_mixture(
        docs, "tokens", [Axis("source", 0)], 0.2
    ).with_probability(docs)
    expected = {"rare": 1, "mid": 95 / 190, "big": 95 / 800, "mute": 0}
    assert dict(
        collect_tuples(weighted_df.select("source", "probability"))
    ) == pytest.approx(expected)


def test_conflicting_targets_report_residual_error(spark):
    docs = create_local_df(
        spark, [(1, "a", "en", 0, 100, "x"), (2, "b", "fr", 0, 100, "x")], SCHEMA
    )
    axes = [Axis("source", {"a": 9, "b": 1}), Axis("lang", {"en": 1, "fr": 9})]
    assert fit_mixture(docs, "tokens", axes, max_sweeps=3).error == pytest.approx(0.8)


def test_empty_input_returns_empty_sample(spark):
    docs = create_local_df(spark, [], SCHEMA)
    assert fit_mixture(docs, "tokens", AXES).sample(docs).isEmpty()


def test_tokenization_and_topics_handle_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        "several longer words",
        "longer, words several",
    ]
    words_col = split_words("text")
    docs = documents(spark, list(enumerate(texts)))
    for text, actual_words, topic in collect_tuples(
        docs.select("text", words_col, vocabulary_topic(words_col))
    ):
        assert actual_words == split(text)
        assert (topic in range(8)) == any(
            len(word.encode()) >= 6 for word in actual_words
        )
