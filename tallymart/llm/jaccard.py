"""Jaccard similarity self-join on word n-grams, using MinHash locality-sensitive hashing (LSH).

Documents that share a MinHash band become candidate pairs. Every pair is then verified on its full
n-gram sets, so there are no false positives. N-grams are compared by 64-bit hashes.

A text with fewer than n words has a single n-gram containing all its words. Null, empty and blank
texts therefore share the same n-gram and form one cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.banding import (
    BLOCK_ROWS,
    MAX_BANDS,
    Verifier,
    deduplicate_by_cluster,
    cluster_documents,
)
from tallymart.llm.corpus import broadcast_join_if_small
from tallymart.llm.tasks import to_list_array, make_arrow_udf
from tallymart.llm.words import (
    TokenizedTexts,
    combine_hashes,
    random_bits,
    expand_ranges,
    rolling_hashes,
)
from tallymart.scratch import materialize

# Small enough to keep a chunk's hashes in the CPU cache across all permutations.
_CHUNK_BYTES = 512 * 1024

# Number of texts sampled from a large candidate group to compute its centre.
_CENTRE_SAMPLE = 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``ngram``-word shingles reach a Jaccard ``threshold``.

    A pair exactly at the threshold is found with a probability of at least ``recall``, which rises
    with similarity. At most ``permutations`` MinHash values are computed per text.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    permutations: int = 144
    seed: int = 0

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "Choose ngram >= 1, threshold in (0, 1] and recall in (0, 1)."
            )
        self.bands_and_rows()

    def bands_and_rows(self) -> tuple[int, int]:
        """Return the most selective banding that meets the recall: most rows, then fewest bands."""
        for rows in range(self.permutations, 0, -1):
            for bands in range(1, min(self.permutations // rows, MAX_BANDS) + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.permutations} permutations cannot reach recall {self.recall}."
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Self-join ``docs`` (``doc_id``, ``text``) on Jaccard similarity, ignoring other columns.

    Returns ``doc_id``, ``class_id`` (the smallest id in the connected component) and ``n_links``
    (the number of other documents at or above the threshold, including exact duplicates). Rows with
    a null id are skipped, and rows that share an id are one document. Empty input returns no rows.
    """
    clusters_df = _cluster_by_jaccard(
        docs, similarity, count_links=True, block_rows=block_rows
    )
    return clusters_df.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, from the document with the smallest id, with all its columns.

    Rows with a null id cannot be ranked and are all kept.
    """
    return deduplicate_by_cluster(
        docs, _cluster_by_jaccard(docs, similarity, count_links=False)
    )


def band_hashes(
    text: Column | str, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Return the hashes of a text's MinHash bands as an array of bigint."""
    bands, rows = similarity.bands_and_rows()
    multipliers = random_bits(similarity.seed, rows, bands).astype(
        np.uint32
    ) | np.uint32(1)

    def compute_bands(texts: pa.Array) -> dict:
        text_indices, ngrams = _ngram_hashes(texts, similarity.ngram)
        starts = np.searchsorted(text_indices, np.arange(len(texts)))
        values = ngrams.astype(np.uint32)
        permuted = np.empty(len(ngrams), np.uint32)
        hashes = np.zeros((bands, len(texts)), np.uint64)
        for row in multipliers:
            minhashes = [
                np.minimum.reduceat(np.multiply(values, m, permuted), starts)
                for m in row
            ]
            hashes = combine_hashes(hashes, np.array(minhashes, np.uint64))
        return {
            "bands": to_list_array(
                hashes.T.ravel().view(np.int64), np.full(len(texts), bands)
            )
        }

    return make_arrow_udf(compute_bands, "bands array<bigint>", _CHUNK_BYTES)(text)[
        "bands"
    ]


def _cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    return cluster_documents(
        docs,
        partial(band_hashes, similarity=similarity),
        partial(_make_verifier, similarity),
        partial(_resolve_large_groups, similarity, count_links),
        count_links=count_links,
        block_rows=block_rows,
    )


def _ngram_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and hash, including repeats. Every text has at least one."""
    words = TokenizedTexts.of(texts, fillers=ngram_size)
    text_indices, starts = expand_ranges(
        words.firsts, np.maximum(words.counts - ngram_size + 1, 1)
    )
    return text_indices, rolling_hashes(words.hashes(), ngram_size)[starts]


def _ngram_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode each text's distinct n-grams as (vocabulary, codes, per-text offsets)."""
    text_indices, ngrams = _ngram_hashes(texts, ngram_size)
    vocabulary, codes = np.unique(ngrams, return_inverse=True)
    entries = np.sort(text_indices * len(vocabulary) + codes)
    text_indices, codes = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(vocabulary)
    )
    return vocabulary, codes, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _resolve_large_groups(
    similarity: SimilarityConfig, count_links: bool, members: DataFrame
) -> DataFrame:
    """Find cliques, isolated texts and equivalent texts in large candidate groups, by exact rules.

    Jaccard distance (one minus the similarity) obeys the triangle inequality, so all texts within
    half the allowed distance of a group's centre set are linked to each other. If only connectivity
    is needed, it is enough that they are linked to the text nearest to the centre.

    For n-grams unique to one text, only their count matters. A text with more than the allowed
    fraction of them cannot be linked (``is_loner``), e.g. when it shares only boilerplate. Texts
    with the same number of unique n-grams and otherwise identical sets are equivalent (same
    ``form``), e.g. when they fill in the same template. ``linked_to_twins`` says whether such
    equivalent texts are linked to each other.
    """

    def compute_ngrams(texts: pa.Array) -> dict:
        vocabulary, codes, offsets = _ngram_sets(texts, similarity.ngram)
        ngrams = vocabulary[codes].view(np.int64)
        checksums = np.bitwise_xor.reduceat(ngrams, offsets[:-1])
        return {
            "ngrams": to_list_array(ngrams, np.diff(offsets)),
            "checksum": checksums,
        }

    features = make_arrow_udf(compute_ngrams, "ngrams array<bigint>, checksum bigint")(
        "text"
    )
    ngrams_df = materialize(
        members.withColumn("found", features).select("doc_id", "crowd", "found.*")
    )
    size = F.size("ngrams")
    overlap = F.size(F.array_intersect("ngrams", "centre"))
    centre_similarity = overlap / (size + F.size("centre") - overlap)

    with_centre_df = broadcast_join_if_small(
        ngrams_df, _compute_centres(ngrams_df), ["crowd"], "left"
    )
    in_clique = centre_similarity > (1 + similarity.threshold) / 2
    if not count_links:
        nearest = F.max_by("ngrams", F.struct(centre_similarity, "doc_id")).alias(
            "centre"
        )
        with_centre_df = broadcast_join_if_small(
            ngrams_df, with_centre_df.groupBy("crowd").agg(nearest), ["crowd"]
        )
        in_clique = centre_similarity >= similarity.threshold

    num_unique = F.zeroifnull("unshared")
    shared_checksum = F.col("checksum").bitwiseXOR(F.zeroifnull("unshared_checksum"))
    return broadcast_join_if_small(
        with_centre_df, _unique_ngram_stats(ngrams_df), ["doc_id"], "left"
    ).select(
        "doc_id",
        in_clique.alias("in_clique"),
        ((size - num_unique) / size < similarity.threshold).alias("is_loner"),
        F.struct(shared_checksum, size, num_unique).alias("form"),
        ((size - num_unique) / (size + num_unique) >= similarity.threshold).alias(
            "linked_to_twins"
        ),
    )


def _compute_centres(ngrams_df: DataFrame) -> DataFrame:
    """Return the majority n-grams of each group's sample. Centres affect speed, not results."""
    sample_rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.xxhash64("doc_id"))
    )
    return (
        ngrams_df.withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= _CENTRE_SAMPLE)
        .select("crowd", F.explode("ngrams").alias("ngram"))
        .groupBy("crowd", "ngram")
        .count()
        .filter(F.col("count") > _CENTRE_SAMPLE // 2)
        .groupBy("crowd")
        .agg(F.collect_list("ngram").alias("centre"))
    )


def _unique_ngram_stats(ngrams_df: DataFrame) -> DataFrame:
    """Return the count and checksum of the n-grams unique to each text in ``ngrams_df``."""
    return (
        ngrams_df.select("doc_id", F.explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("texts"))
        .filter("texts = 1")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("unshared"),
            F.bit_xor("ngram").alias("unshared_checksum"),
        )
    )


def _make_verifier(similarity: SimilarityConfig, texts: pa.Array) -> Verifier:
    vocabulary, codes, offsets = _ngram_sets(texts, similarity.ngram)
    sizes = np.diff(offsets)

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        in_row = np.zeros(len(vocabulary), np.int32)
        in_row[codes[offsets[row] : offsets[row + 1]]] = 1
        counts = sizes[candidates]
        _, positions = expand_ranges(offsets[candidates], counts)
        overlap = np.add.reduceat(in_row[codes[positions]], np.cumsum(counts) - counts)
        return overlap / (sizes[row] + counts - overlap) >= similarity.threshold

    return is_linked
