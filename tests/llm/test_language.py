"""Tests for recurrent network gradients and language identification on held-out texts."""

import random

import numpy as np
import pytest

from tallymart.llm.language import TrainingConfig, fit_language_model
from tallymart.llm.recurrent import PADDING, RecurrentNetwork
from tallymart.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_tuples

# Synthetic languages. The first two have the same letter frequencies and differ only in letter order.
SYLLABLES = {
    "forth": ["abc", "bca", "cab"],
    "back": ["cba", "acb", "bac"],
    "other": ["ño", "zu"],
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_CONFIG = TrainingConfig(steps=150, sample_rows=90)


def generate_text(language, num_words, seed):
    rng = random.Random(seed)
    syllables = rng.choices(SYLLABLES[language], k=num_words)
    return " ".join(syllable * rng.randint(1, 2) for syllable in syllables)


def make_labelled_rows():
    rows = [
        (n, generate_text(language, 60, n), language)
        for n, language in enumerate([*SYLLABLES] * 60)
    ]
    return [
        *rows,
        *rows[:5],
        (500, None, "mute"),
        (501, "123", "mute"),
        (None, "abc", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_local_df(spark, make_labelled_rows(), LABELLED_SCHEMA), TRAINING_CONFIG
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    predictions_df = docs.withColumns(
        {"p": model.predict("text"), "a": model.accepts("text")}
    )
    return [
        row[1:]
        for row in sorted(collect_tuples(predictions_df.select("doc_id", "p.*", "a")))
    ]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = RecurrentNetwork(
        *(weights.astype(float) for weights in RecurrentNetwork.random(4, 3, rng))
    )
    sequences = rng.integers(3, size=(7, 5)).astype(np.uint8)
    labels = np.arange(5) % 3
    sequences[4:, 0] = PADDING
    _, gradients = network.gradients(sequences, labels)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        (loss_plus, _), (loss_minus, _) = (
            network._replace(**{name: getattr(network, name) + step}).gradients(
                sequences, labels
            )
            for step in (perturbation, -perturbation)
        )
        assert np.count_nonzero(gradient) >= 3
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-5
        )


def test_classifies_held_out_texts_by_byte_sequence(spark, model):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_text(language, 10 + n**3, 1000 + n)
        for n, language in enumerate(languages)
    ]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == ("back", "forth", "other")
    assert [language for language, _, _ in predictions] == languages
    assert all(0.8 < score <= 1 and accepted for _, score, accepted in predictions)


def test_prediction_and_segments_cover_entire_text(spark, model):
    prefix = generate_text("back", 3000, 1)
    text = f"{prefix} {generate_text('forth', 7000, 2)}"
    [(language, score, _)] = predict_languages(spark, model, [text])
    assert language == "forth" and 0.6 < score < 0.75

    docs = documents(spark, [(1, text), (2, None)]).orderBy("doc_id")
    [(segments,), (null_text_segments,)] = collect_tuples(
        docs.select(model.segments("text"))
    )
    back_length = sum(
        s["end"] - s["start"] for s in segments if s["language"] == "back"
    )
    assert (segments[0]["start"], segments[-1]["end"], null_text_segments) == (
        0,
        len(text),
        [],
    )
    assert back_length == pytest.approx(len(prefix), rel=0.03)


def test_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS * 2,
        predict_languages(spark, model, EDGE_CASE_TEXTS * 2),
        strict=True,
    ):
        assert (prediction == ("und", 0, False)) != any(map(str.isalpha, text or ""))


def test_training_is_independent_of_partitioning(spark, model):
    df = create_local_df(
        spark, make_labelled_rows()[::-1], LABELLED_SCHEMA
    ).repartition(5)
    assert all(
        map(
            np.array_equal,
            fit_language_model(df, TRAINING_CONFIG).network,
            model.network,
        )
    )


def test_untrained_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["abc", "1"]) == [
        ("und", 0, True),
        ("und", 0, False),
    ]
    assert predict_languages(spark, model, []) == []
