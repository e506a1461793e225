"""Passage deduplication using a sparse suffix array.

Only suffixes that start at a minimiser are indexed (Grabowski and Raniszewski, 2015). Identical
windows have their minimiser at the same offset, so each duplicate appears as two indexed suffixes
that match for some words to the right and for the rest of the window to the left.

Suffixes are range-partitioned and sorted, which spreads even the most frequent phrase over many
tasks. Each task computes the longest common prefix (LCP) of adjacent suffixes in a chunk, then
extends the matches to the left one word at a time. A suffix is only compared within the windows
that selected its minimiser, and overlapping matches are merged into passages of any length.

A match can only continue in another chunk if it includes its chunk's first or last suffix. The
earliest window of each such match is emitted, and this small set is compared across chunks.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.repeats import (
    SPAN_COLUMNS,
    CandidateRegions,
    WordWindows,
    take_text_keys,
    find_later_occurrences,
)
from tallymart.llm.tasks import map_chunks
from tallymart.llm.words import TokenizedTexts, expand_ranges, find_run_bounds
from tallymart.scratch import materialize
from tallymart.session import shuffle_partitions

_SUFFIX_SCHEMA = (
    "doc_id bigint, variant int, position int, suffix string, preceding string"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` that also occur in a document with a smaller id.

    Returns one row per row of ``docs`` (``doc_id``, ``text``), with ``doc_id``, ``n_words``,
    ``n_removed``, ``removed`` (spans of word offsets, end exclusive) and ``text`` (the remaining
    words joined by single spaces). Null text is treated as empty. Rows with a null id are excluded
    from matching, rows with the same id are not matched against each other, and duplicates within
    a document are kept. Other columns are ignored; empty input gives empty output.
    """
    candidates = CandidateRegions(docs, WordWindows(min_words))
    suffixes = build_sparse_suffix_array(candidates.regions, min_words)
    schema = f"{SPAN_COLUMNS}, window binary"
    matches = materialize(
        map_chunks(
            suffixes, partial(_find_chunk_repeats, min_words), schema, by="suffix"
        )
    )
    within_chunks = matches.filter(F.col("window").isNull()).drop("window")
    across_chunks = find_later_occurrences(
        matches.filter(F.col("window").isNotNull()), "window"
    )
    return candidates.remove(within_chunks.unionByName(across_chunks))


def build_sparse_suffix_array(regions: DataFrame, window: int) -> DataFrame:
    """Return the sorted suffixes that start at minimisers, each with its ``preceding`` words.

    Every word has a trailing space so that suffixes with the same leading words sort together.
    """
    suffixes = map_chunks(
        regions, partial(_extract_suffixes, WordWindows(window)), _SUFFIX_SCHEMA
    )
    sort_cols = ["suffix", "doc_id", "position"]
    num_partitions = shuffle_partitions(regions.sparkSession)
    return suffixes.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _extract_suffixes(windows: WordWindows, regions: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts.of(regions["text"])
    region_idx, starts, minimiser_starts, _ = windows.anchors(tokens)
    first, last = find_run_bounds(minimiser_starts)
    region_idx = region_idx[first]
    minimiser_starts = minimiser_starts[first]
    data = tokens.data.tobytes()
    suffix_starts = tokens.starts[minimiser_starts].tolist()
    preceding_starts = tokens.starts[starts[first]].tolist()
    suffix_ends = (tokens.ends[starts[last] + windows.size - 1] + 1).tolist()
    return take_text_keys(regions, region_idx) | {
        "position": regions["start"].to_numpy()[region_idx]
        + minimiser_starts
        - tokens.firsts[region_idx],
        "suffix": [data[start:end] for start, end in zip(suffix_starts, suffix_ends)],
        "preceding": [
            data[start:end] for start, end in zip(preceding_starts, suffix_starts)
        ],
    }


def _find_chunk_repeats(window: int, chunk: pa.RecordBatch) -> dict:
    """Find duplicate spans in a sorted chunk, and boundary windows to compare across chunks."""
    doc_ids = chunk["doc_id"].to_numpy()
    right, right_counts = _encode_phrases(chunk["suffix"], window)
    left, left_counts = _encode_phrases(chunk["preceding"], window, backwards=True)
    lcp = np.append(0, ((right[1:] != right[:-1]) | (right[1:] < 0)).argmax(axis=1))

    rows = np.arange(len(doc_ids))
    left_class = np.zeros(len(doc_ids), np.int64)
    # All spans of a suffix contain its first word, so they merge into a single span.
    starts = np.zeros(len(doc_ids), np.int64)
    ends = np.zeros(len(doc_ids), np.int64)
    boundary_rows, boundary_lookbacks = [], []
    for lookback in range(left_counts.max() + 1):
        if lookback:
            can_extend = left_counts[rows] >= lookback
            rows = rows[can_extend]
            left_class = _factorize_pairs(
                left_class[can_extend], left[rows, lookback - 1]
            )
        right_class = np.cumsum(lcp < window - lookback)
        has_full_window = right_counts[rows] >= window - lookback
        window_rows = rows[has_full_window]
        window_class = _factorize_pairs(
            left_class[has_full_window], right_class[window_rows]
        )
        min_doc_id = np.full(len(window_rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, window_class, doc_ids[window_rows])

        is_duplicate = doc_ids[window_rows] > min_doc_id[window_class]
        duplicates = window_rows[is_duplicate]
        originals = window_rows[~is_duplicate]
        starts[duplicates], ends[duplicates] = -lookback, np.maximum(
            ends[duplicates], window - lookback
        )
        at_boundary = originals[np.isin(right_class[originals], right_class[[0, -1]])]
        boundary_rows += at_boundary.tolist()
        boundary_lookbacks += [lookback] * len(at_boundary)

    duplicate_rows = np.flatnonzero(ends)
    rows = np.append(duplicate_rows, boundary_rows).astype(np.int64)
    lookbacks = np.array(boundary_lookbacks, np.int64)
    positions = chunk["position"].to_numpy()[rows]
    return take_text_keys(chunk, rows) | {
        "start": positions + np.append(starts[duplicate_rows], -lookbacks),
        "end": positions + np.append(ends[duplicate_rows], window - lookbacks),
        "window": [None] * len(duplicate_rows)
        + _hash_windows(chunk, boundary_rows, boundary_lookbacks, window),
    }


def _encode_phrases(
    phrases: pa.Array, max_words: int, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrases as rows of dictionary-encoded word ids padded with -1, and their lengths."""
    word_lists = pc.split_pattern(phrases, " ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    counts = word_lists.value_lengths().to_numpy() - 1
    rows, positions = expand_ranges(0, counts)
    offsets = np.cumsum(counts + 1) - counts - 1
    encoded = np.full((len(phrases), max_words + 1), -1, np.int32)
    encoded[rows, counts[rows] - 1 - positions if backwards else positions] = word_ids[
        offsets[rows] + positions
    ]
    return encoded, counts


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a zero-based integer code to each distinct ``(first, second)`` pair."""
    return (
        pa.array((first << 32) + second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _hash_windows(
    chunk: pa.RecordBatch, rows: list[int], lookbacks: list[int], window: int
) -> list[bytes]:
    """Hash the windows that start ``lookbacks`` words before the suffixes at ``rows``."""
    words_by_row = {
        row: [
            chunk[name][row].as_buffer().to_pybytes().split()
            for name in ("preceding", "suffix")
        ]
        for row in set(rows)
    }

    def hash_window(row: int, lookback: int) -> bytes:
        left, right = words_by_row[row]
        return hashlib.sha256(
            b" ".join(left[len(left) - lookback :] + right[: window - lookback])
        ).digest()

    return list(map(hash_window, rows, lookbacks))
