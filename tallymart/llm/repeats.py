"""Pre- and post-processing shared by both passage deduplication implementations.

A window is a fixed number of consecutive words in one document. A word is removed if it belongs to
a window that also occurs in a document with a smaller id.

Most of a corpus is unique and can be filtered out without shuffling its text. Identical windows
have the same minimiser: the short n-gram in the window with the smallest hash. Only about one word
in sixteen starts a minimiser, so minimisers are compared first. Every duplicate lies in a region
whose windows share a minimiser with another document, so only those regions are searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.corpus import TEXT_KEY, broadcast_join_if_small, select_keyed_texts
from tallymart.llm.tasks import to_list_array, map_chunks, make_arrow_udf
from tallymart.llm.words import (
    TokenizedTexts,
    find_minimisers,
    rolling_hashes,
    find_run_bounds,
)
from tallymart.scratch import materialize

SPAN_COLUMNS = "doc_id bigint, variant int, start int, end int"

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``size`` words, with minimiser n-grams two fifths of that length."""

    size: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("A window has at least one word.")

    def anchors(self, tokens: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return each window's text index, start, minimiser start and minimiser hash."""
        ngram_size = max(1, 2 * self.size // 5)
        hashes = rolling_hashes(tokens.hashes(), ngram_size)
        text_idx, starts = tokens.windows(self.size)
        minimiser_starts = find_minimisers(hashes, self.size - ngram_size + 1)[starts]
        return text_idx, starts, minimiser_starts, hashes[minimiser_starts]


class CandidateRegions:
    """The regions of ``docs`` that may contain duplicate windows.

    ``regions`` holds the text key, the region's word offset as ``start``, and its words as
    ``text``. An exact duplicate of an earlier document has no regions, since all its windows are
    duplicates and none is a first occurrence.
    """

    def __init__(self, docs: DataFrame, windows: WordWindows) -> None:
        self._texts = select_keyed_texts(docs)
        texts_with_id = self._texts.filter(F.col("doc_id").isNotNull())
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        with_sketch = texts_with_id.select(
            *TEXT_KEY, digest, _sketch(windows).alias("sketch")
        )
        sketches = materialize(with_sketch.select(*TEXT_KEY, "digest", "sketch.*"))

        self._copies = materialize(
            find_later_occurrences(
                sketches.filter(F.col("n_words") >= windows.size), "digest"
            ).select(*TEXT_KEY, F.lit(0).alias("start"), F.col("n_words").alias("end"))
        )
        deduplicated = broadcast_join_if_small(
            sketches, self._copies.select(*TEXT_KEY), TEXT_KEY, "left_anti"
        )
        seeds = deduplicated.select(*TEXT_KEY, F.inline("seeds"))
        shared_seeds = broadcast_join_if_small(
            seeds,
            _find_shared_content(seeds, "seed").select("seed"),
            ["seed"],
            "left_semi",
        )
        with_spans = broadcast_join_if_small(
            texts_with_id, _merge_spans(shared_seeds), TEXT_KEY
        )
        schema = "doc_id bigint, variant int, start int, text string"
        self.regions = materialize(map_chunks(with_spans, _extract_regions, schema))

    def remove(self, spans: DataFrame) -> DataFrame:
        """Return every document with the words in ``spans`` (schema ``SPAN_COLUMNS``) removed."""
        with_spans = broadcast_join_if_small(
            self._texts, _merge_spans(spans.unionByName(self._copies)), TEXT_KEY, "left"
        )
        removed_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        remove_udf = make_arrow_udf(
            _remove_spans, "n_words bigint, n_removed bigint, text string"
        )
        result = with_spans.select(
            "doc_id",
            removed_spans.alias("removed"),
            remove_udf("text", removed_spans).alias("cut"),
        )
        return result.select(
            "doc_id", "cut.n_words", "cut.n_removed", "removed", "cut.text"
        )


def find_later_occurrences(df: DataFrame, content_col: str) -> DataFrame:
    """Return the rows whose ``content_col`` value also occurs under a smaller ``doc_id``."""
    with_first_id = broadcast_join_if_small(
        df, _find_shared_content(df, content_col), [content_col]
    )
    return with_first_id.filter("doc_id > first_id").drop("first_id", content_col)


def take_text_keys(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the text key columns of ``batch`` at the given row indices."""
    return {name: batch[name].take(indices) for name in TEXT_KEY}


def _find_shared_content(df: DataFrame, content_col: str) -> DataFrame:
    """Return each ``content_col`` value found in multiple documents, with their smallest id."""
    return (
        df.groupBy(content_col)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )


def _sketch(windows: WordWindows) -> Column:
    """Compute a text's word count and its minimisers, each with the span its windows cover."""

    def compute_sketches(texts: pa.Array) -> dict:
        tokens = TokenizedTexts.of(texts)
        text_idx, starts, _, hashes = windows.anchors(tokens)
        first, last = find_run_bounds(text_idx, hashes)
        starts = (starts - tokens.firsts[text_idx]).astype(np.int32)
        seeds = pa.StructArray.from_arrays(
            [hashes[first].view(np.int64), starts[first], starts[last] + windows.size],
            ["seed", "start", "end"],
        )
        seeds_per_text = np.bincount(text_idx[first], minlength=len(texts))
        return {"n_words": tokens.counts, "seeds": to_list_array(seeds, seeds_per_text)}

    schema = "n_words int, seeds array<struct<seed: bigint, start: int, end: int>>"
    return make_arrow_udf(compute_sketches, schema)("text")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's spans into a sorted, disjoint array. Text length bounds the span count."""
    collected = spans.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    # With starts and ends sorted independently, a start beyond the previous end marks a gap.
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    return collected.select(
        *TEXT_KEY,
        F.sort_array("spans.start").alias("starts"),
        F.sort_array("spans.end").alias("ends"),
    ).select(
        *TEXT_KEY,
        F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE).alias("spans"),
    )


def _flatten_spans(
    tokens: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return each span's text index, and its start and end as word indices into ``tokens``."""
    text_idx = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    starts, ends = (
        field.to_numpy() + tokens.firsts[text_idx]
        for field in spans.flatten().flatten()
    )
    return text_idx, starts, ends


def _extract_regions(batch: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts.of(batch["text"])
    text_idx, starts, ends = _flatten_spans(tokens, batch["spans"])
    regions = {
        "start": starts - tokens.firsts[text_idx],
        "text": tokens.phrases(starts, ends),
    }
    return take_text_keys(batch, text_idx) | regions


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    tokens = TokenizedTexts.of(texts)
    text_idx, starts, ends = _flatten_spans(tokens, spans)
    n_removed = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    # Removing n spans from a text leaves n + 1 segments, some of which may be empty.
    text_idx = np.sort(np.append(text_idx, np.arange(len(texts))))
    segment_starts = np.sort(np.append(tokens.firsts, ends))
    segment_ends = np.sort(np.append(starts, tokens.firsts + tokens.counts))
    non_empty = segment_starts < segment_ends
    segments = pa.array(
        tokens.phrases(segment_starts[non_empty], segment_ends[non_empty]), pa.string()
    )
    cleaned_texts = pc.binary_join(
        to_list_array(segments, np.bincount(text_idx[non_empty], minlength=len(texts))),
        " ",
    )
    return {"n_words": tokens.counts, "n_removed": n_removed, "text": cleaned_texts}
