"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled texts. At inference, each text is split into
consecutive byte windows that are processed in batches, giving every byte a probability per
language. A document's probabilities are the mean over its letter positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.corpus import broadcast_join_if_small
from tallymart.llm.recurrent import PADDING, RecurrentNetwork, train
from tallymart.llm.tasks import to_list_array, make_arrow_udf, to_utf8_buffer
from tallymart.llm.words import expand_ranges, find_run_bounds

UNDETERMINED = "und"

_WINDOW_BYTES = 128

# Windows per inference batch, sized to keep each time step's arrays in the CPU cache.
_LANES = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a network with ``units`` hidden units per direction.

    At most ``sample_rows`` documents are sampled, stratified evenly by language. Each contributes a
    random excerpt of up to ``excerpt_chars`` characters. Each of the ``steps`` trains on
    ``batch_size`` sequences of ``sequence_bytes``, with languages sampled uniformly.
    """

    sample_rows: int = 4000
    excerpt_chars: int = 1024
    units: int = 8
    steps: int = 300
    batch_size: int = 64
    sequence_bytes: int = 48
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``. Without training data, it has no languages or network."""

    languages: tuple[str, ...]
    network: RecurrentNetwork | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the text's most likely ``language`` and its probability, ``score``.

        Returns 'und' and zero if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically. The prediction depends only on the text.
        """
        return make_arrow_udf(self._predict, "language string, score double")(text)

    def accepts(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Check that a text has a letter and, if the model has languages, reaches ``min_score``."""

        def compute_accepted(texts: pa.Array) -> dict:
            is_confident = self._predict(texts)["score"] >= min_score
            return {
                "accepted": _has_letter(texts) & (is_confident | (not self.languages))
            }

        return make_arrow_udf(compute_accepted, "accepted boolean")(text)["accepted"]

    def segments(self, text: Column | str) -> Column:
        """Split a text into byte spans by most likely language, to detect mixed-language texts.

        Each has a ``start``, an exclusive ``end`` and a ``language``. Null or empty text has none.
        """
        schema = "segments array<struct<start: bigint, end: bigint, language: string>>"
        return make_arrow_udf(self._segments, schema)(text)["segments"]

    def _predict(self, texts: pa.Array) -> dict:
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for text_indices, windows, probabilities in self._label_positions(texts):
            # Count ASCII letters and every byte of a non-ASCII character.
            is_letter = ((windows | 0x20) - np.uint8(ord("a")) < 26) | (windows >= 0x80)
            weights = (is_letter & (windows != PADDING)).astype(probabilities.dtype)
            np.add.at(
                totals[:, 1:],
                text_indices,
                np.einsum("lsw,sw->wl", probabilities, weights),
            )
        totals[~_has_letter(texts)] = 0
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        names = pa.array([UNDETERMINED, *self.languages])
        return {"language": names.take(totals.argmax(axis=1)), "score": scores.round(4)}

    def _segments(self, texts: pa.Array) -> dict:
        text_indices = [np.zeros(0, np.int64)]
        labels = [np.zeros(0, np.int64)]
        for window_text_indices, windows, probabilities in self._label_positions(texts):
            valid_mask = (windows != PADDING).T
            text_indices.append(np.repeat(window_text_indices, valid_mask.sum(axis=1)))
            labels.append(probabilities.argmax(axis=0).T[valid_mask])
        text_indices = np.concatenate(text_indices)
        labels = np.concatenate(labels)
        first, last = find_run_bounds(text_indices, labels)
        text_starts = np.searchsorted(text_indices, text_indices[first])
        names = pa.array(self.languages, pa.string()).take(labels[first])
        spans = pa.StructArray.from_arrays(
            [first - text_starts, last + 1 - text_starts, names],
            ["start", "end", "language"],
        )
        return {
            "segments": to_list_array(
                spans, np.bincount(text_indices[first], minlength=len(texts))
            )
        }

    def _label_positions(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text indices, bytes, probabilities) for each batch of windows, in order."""
        if self.network is None:
            return
        data, offsets = to_utf8_buffer(texts, bytes([PADDING]) * _WINDOW_BYTES)
        text_indices, window_indices = expand_ranges(
            0, (np.diff(offsets) - 1) // _WINDOW_BYTES
        )
        starts = offsets[text_indices] + window_indices * _WINDOW_BYTES
        for batch_start in range(0, len(starts), _LANES):
            batch = slice(batch_start, batch_start + _LANES)
            windows = data[starts[batch] + np.arange(_WINDOW_BYTES)[:, None]]
            yield text_indices[batch], windows, self.network.probabilities(windows)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of ``docs``. ``doc_id`` is only used for sampling.

    Rows with a null label or no letters are skipped, excerpts are deduplicated, and other columns
    are ignored. The result does not depend on how the rows are partitioned.
    """
    sort_keys = [("lang", "ascending"), ("text", "ascending")]
    sample = _sample_excerpts(docs, config).toArrow().sort_by(sort_keys)
    if not sample.num_rows:
        return LanguageModel((), None)
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded.dictionary.to_pylist())
    rng = np.random.default_rng(config.seed)
    texts = sample["text"].combine_chunks()
    labels = encoded.indices.to_numpy()
    batches = _iter_training_batches(texts, labels, config, rng)
    learning_rates = np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ).tolist()
    network = RecurrentNetwork.random(config.units, len(languages), rng)
    return LanguageModel(languages, train(network, batches, learning_rates))


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    labelled_df = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    counts_df = labelled_df.groupBy("lang").agg(F.count("*").alias("documents"))
    rows_per_language = max(1, config.sample_rows // max(1, counts_df.count()))

    def hash_bucket(salt: str, num_buckets: Column) -> Column:
        return F.pmod(
            F.xxhash64("doc_id", F.lit(config.seed), F.lit(salt)), num_buckets
        )

    max_offset = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    start = (1 + hash_bucket("excerpt", max_offset + 1)).cast("int")
    return (
        broadcast_join_if_small(labelled_df, counts_df, ["lang"])
        .filter(hash_bucket("row", F.col("documents")) < rows_per_language)
        .select(
            "lang",
            F.substring("text", start, F.lit(config.excerpt_chars)).alias("text"),
        )
        .distinct()
        .orderBy(F.xxhash64("text", "lang"))
        .limit(config.sample_rows)
        .filter(F.col("text").rlike(r"\p{L}"))
    )


def _iter_training_batches(
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely. ``texts`` must be sorted by label."""
    seq_len = config.sequence_bytes
    data, offsets = to_utf8_buffer(texts, bytes([PADDING]) * seq_len)
    num_starts = np.maximum(np.diff(offsets) - 2 * seq_len, 0) + 1
    label_offsets = np.searchsorted(labels, np.arange(labels[-1] + 2))
    while True:
        batch_labels = rng.integers(len(label_offsets) - 1, size=config.batch_size)
        rows = rng.integers(
            label_offsets[batch_labels], label_offsets[batch_labels + 1]
        )
        starts = offsets[rows] + rng.integers(num_starts[rows])
        yield data[starts + np.arange(seq_len)[:, None]], batch_labels


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)
