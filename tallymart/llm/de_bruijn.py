"""Passage-level deduplication using a compacted de Bruijn graph of the corpus.

Each k-gram of words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk. Where the graph does not branch, every walk through one edge also takes the next, so the path
can be processed as a unit. As in TwoPaCo (Minkin, Pham and Medvedev, 2017), paths are compacted by
finding their endpoints rather than by traversal, so the number of joins is small and independent
of path length:

1. Group by edge to find the junctions, where walks have different incoming or outgoing edges.
2. Join the junctions to the walks to get the source offsets at which to split each walk. The
   resulting segments are the maximal nonbranching paths.
3. Read the words at each segment's offsets and compare them by SHA-256. Distinct edges with a hash
   collision form a junction on both sides, and this step distinguishes them.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.corpus import TEXT_KEY, broadcast_join_if_small
from tallymart.llm.repeats import (
    SPAN_COLUMNS,
    CandidateRegions,
    WordWindows,
    take_text_keys,
    find_later_occurrences,
)
from tallymart.llm.tasks import map_chunks
from tallymart.llm.words import TokenizedTexts, rolling_hashes, find_run_bounds
from tallymart.scratch import materialize

_REGION_KEY = [*TEXT_KEY, "start"]
_STEPS_SCHEMA = "doc_id bigint, variant int, start int, step int, edge bigint, before bigint, after bigint"


def remove_repeated_paths(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``n_removed``, ``removed`` (end-exclusive spans of word indices) and ``text`` (the remaining
    words joined by single spaces). Windows are matched against the original input. A null text has
    no words. Rows with a null id neither lose words nor cause removals, rows that share an id do
    not affect each other, and duplicates within a document are kept. Other columns are ignored.
    Empty input produces empty output.
    """
    candidates = CandidateRegions(docs, WordWindows(window))
    paths_df = materialize(nonbranching_paths(candidates.regions, window))
    return candidates.remove(find_later_occurrences(paths_df, "path"))


def nonbranching_paths(regions: DataFrame, k: int) -> DataFrame:
    """Return the span and content digest (``path``) of each occurrence of a compacted path."""
    steps_df = map_chunks(regions, partial(_extract_steps, k), _STEPS_SCHEMA)
    junctions_df = (
        steps_df.groupBy("edge")
        .agg(
            (F.min("before") != F.max("before")).alias("joins"),
            (F.min("after") != F.max("after")).alias("forks"),
        )
        .filter("joins OR forks")
    )
    cut_before = F.collect_set(F.when(F.col("joins"), F.col("step")))
    cut_after = F.collect_set(F.when(F.col("forks"), F.col("step") + 1))
    cuts_df = (
        broadcast_join_if_small(steps_df, junctions_df, ["edge"])
        .groupBy(*_REGION_KEY)
        .agg(F.array_union(cut_before, cut_after).alias("cuts"))
    )
    walks_df = broadcast_join_if_small(regions, cuts_df, _REGION_KEY, "left")
    return map_chunks(
        walks_df, partial(_extract_paths, k), f"{SPAN_COLUMNS}, path binary"
    )


def _extract_steps(k: int, regions: pa.RecordBatch) -> dict:
    """Return each walk's edges with the previous and next word hashes (zero at either end)."""
    words = TokenizedTexts.of(regions["text"])
    hashes = words.hashes()
    walk_ids, starts = words.windows(k)
    steps = starts - words.firsts[walk_ids]
    padded_hashes = np.append(hashes, np.uint64(0)).view(np.int64)
    return take_text_keys(regions, walk_ids) | {
        "start": regions["start"].take(walk_ids),
        "step": steps,
        "edge": rolling_hashes(hashes, k)[starts].view(np.int64),
        "before": np.where(steps > 0, padded_hashes[starts - 1], 0),
        "after": np.where(
            steps + k < words.counts[walk_ids], padded_hashes[starts + k], 0
        ),
    }


def _extract_paths(k: int, regions: pa.RecordBatch) -> dict:
    words = TokenizedTexts.of(regions["text"])
    cuts = regions["cuts"]
    cut_walk_ids = np.repeat(
        np.arange(len(cuts)), cuts.value_lengths().fill_null(0).to_numpy()
    )
    is_cut = np.zeros(len(words.starts) + 1, bool)
    is_cut[words.firsts[cut_walk_ids] + cuts.flatten().to_numpy()] = True

    walk_ids, starts = words.windows(k)
    first_edges, last_edges = find_run_bounds(walk_ids, np.cumsum(is_cut[starts]))
    walk_ids, starts, ends = (
        walk_ids[first_edges],
        starts[first_edges],
        starts[last_edges] + k,
    )
    # A region's words are joined by single spaces, so equal word sequences have identical bytes.
    data = memoryview(words.data)
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    offsets = regions["start"].to_numpy()[walk_ids] - words.firsts[walk_ids]
    return take_text_keys(regions, walk_ids) | {
        "start": starts + offsets,
        "end": ends + offsets,
        "path": [
            hashlib.sha256(data[start:end]).digest() for start, end in byte_ranges
        ],
    }
