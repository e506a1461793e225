"""Text fingerprints that embed edit distance into Hamming distance.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016). A random walk emits its
current character, then advances or stays based on a random bit for that output position and
character. All texts share the same random bits. After an edit, two walks are misaligned and drift
randomly until they realign, after which they stay aligned. A small number of edits therefore leaves
most output positions equal.

A fingerprint samples positions from several such walks. Two properties make a fixed-size
fingerprint work for any text length:

- Sample positions are uniform over the whole walk, but identical for most walks of similar length.
- Each sample is a 16-bit hash of a character and the few preceding it (its context), because single
  characters match by chance too often.

As in the similarity join of Zhang and Zhang (2017), texts that share an LSH band become candidate
pairs, which are verified by exact edit distance. For this join, a band is one sample with a longer
context. That is about as selective as several short samples, but requires the walks to be aligned
at only one position, which matters because alignment is rare after many edits. Each band buckets
texts by length and gives each bucket the longest context that still meets the target recall for
pairs at its edit limit.

A context covers only a word or two, so false positive candidates increase with corpus size. A small
sketch of each text's character shingles filters them out before any text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.banding import (
    BLOCK_ROWS,
    MAX_BANDS,
    PairPrefilter,
    Verifier,
    cluster_documents,
)
from tallymart.llm.corpus import broadcast_join_if_small
from tallymart.llm.tasks import BATCH_BYTES, to_list_array, make_arrow_udf
from tallymart.llm.words import combine_hashes, mix64, random_bits
from tallymart.scratch import materialize
from tallymart.session import shuffle_partitions

_SAMPLE_BITS, _SAMPLES_PER_BAND = 16, 4
_CONTEXT_CHARACTERS = 8

# Length of the exact matches that anchor a fast approximate alignment of two texts.
_ANCHOR_CHARACTERS = 16

# The band of reachable rows in the edit distance matrix is recomputed after this many columns.
_BLOCK_CHARACTERS = 512

# The random bits repeat with this period, so positions within a block of steps fit in 16 bits.
_PERIOD = 2**16
_MOST_BLOCK_STEPS, _BLOCK_CELLS = 1024, 2**21

# Number of candidate positions per sample, enough to exceed any text length.
_POSITION_JUMPS = 80

# Shingle sizes. Candidates must share enough shingles before their edit distance is computed.
_RUN_CHARACTERS, _LONG_RUN_CHARACTERS = 5, 6

# The Hamming distance allowed between two sketches is the expected number of bits flipped by a
# worst-case placement of the allowed edits, plus _SKETCH_DEVIATIONS standard deviations.
_SKETCH_BITS, _SKETCH_DEVIATIONS = 1024, 3

# Shingles filter poorly up to this length, so a short text is compared with all candidates at once.
_SHORT_CHARACTERS = 512

# Width of a length bucket, in multiples of the edit limit. Bucket boundaries differ per band.
_LIMITS_PER_CLASS = 4

# A band's minimum context grows with text length within this range. Shorter contexts cause
# collisions between unrelated texts.
_LEAST_CONTEXT, _MOST_CONTEXT = (8, 12), 24


@dataclass(frozen=True)
class Embedding:
    """Embedding parameters: ``walks`` random walks with ``bands_per_walk`` four-sample bands each.

    Fingerprints are only comparable if they use the same embedding.
    """

    walks: int = 16
    bands_per_walk: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.walks, self.bands_per_walk) < 1 or self.bands > MAX_BANDS:
            raise ValueError(f"An embedding has between 1 and {MAX_BANDS} bands.")

    @property
    def bands(self) -> int:
        """The number of 64-bit integers in a fingerprint."""
        return self.walks * self.bands_per_walk


@dataclass(frozen=True)
class EditLimit:
    """Edit distance threshold: the larger of ``edits`` and ``rate`` times the longer length."""

    edits: int
    rate: float = 0.0

    def __post_init__(self) -> None:
        if self.edits < 0 or not 0 <= self.rate < 1:
            raise ValueError("An edit limit is not negative, and its rate is below 1.")

    def at(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for each text length."""
        return np.maximum(self.edits, np.floor(self.rate * lengths)).astype(np.int64)

    def steps_to(self, lengths: np.ndarray) -> np.ndarray:
        """Convert each length to its distance from zero, measured in steps of one edit limit."""
        edits = max(self.edits, 1)
        if not self.rate:
            return lengths / edits
        crossover = edits / self.rate
        return (
            np.minimum(lengths, crossover) / edits
            + np.log(np.maximum(lengths / crossover, 1)) / self.rate
        )

    def length_after(self, steps: np.ndarray) -> np.ndarray:
        """Convert steps back to text lengths (the inverse of ``steps_to``)."""
        edits = max(self.edits, 1)
        if not self.rate:
            return steps * edits
        linear_steps = np.minimum(steps, 1 / self.rate)
        return linear_steps * edits * np.exp((steps - linear_steps) * self.rate)


def fingerprint(text: Column | str, embedding: Embedding = Embedding()) -> Column:
    """Compute a whole-text fingerprint with one bigint per band, treating null as empty.

    Identical texts get identical fingerprints, regardless of the other rows in the batch.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        bands = _compute_samples(texts.fill_null("").to_pylist(), embedding).view("<i8")
        return {"bands": to_list_array(bands, np.full(len(texts), embedding.bands))}

    return make_arrow_udf(compute_fingerprints, "bands array<bigint>", BATCH_BYTES)(
        text
    )["bands"]


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching samples: one minus the normalized Hamming distance."""

    def count_matches(band_xor: Column) -> Column:
        fields = (
            F.shiftright(band_xor, _SAMPLE_BITS * n) for n in range(_SAMPLES_PER_BAND)
        )
        return sum(
            (field.bitwiseAND(2**_SAMPLE_BITS - 1) == 0).cast("int") for field in fields
        )

    band_xors = F.zip_with(first, second, lambda a, b: a.bitwiseXOR(b))
    n_matches = F.aggregate(band_xors, F.lit(0), lambda acc, x: acc + count_matches(x))
    return n_matches / (_SAMPLES_PER_BAND * F.size(first))


def as_hex(bands: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(F.transform(bands, lambda band: F.lpad(F.hex(band), 16, "0")), "")
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int = 32,
    embedding: Embedding = Embedding(walks=32),
    block_rows: int = BLOCK_ROWS,
    *,
    edit_rate: float = 0.0,
    recall: float = 0.99,
) -> DataFrame:
    """Cluster near-duplicate ``docs`` (``doc_id``, ``text``) by edit distance.

    Two texts are linked if they share a band and their character-level Levenshtein distance is at
    most ``max_edits`` or ``edit_rate`` times the longer text's length, whichever is greater. There
    are no false positive links. Banding targets the given ``recall`` for pairs with that many
    scattered edits. Recall falls short when the edits exceed a sixth of a text longer than
    ``max_edits``, or four times the square root of its length. The sketch prefilter misses about
    0.1% of pairs whose edits are at the limit and evenly spaced, and far fewer of any others.

    Returns ``doc_id`` and ``class_id``, the smallest id in the document's connected component. Null
    text is treated as empty, rows with a null id are excluded, rows that share an id count as one
    document, and other columns are ignored. Empty input produces empty output.
    """
    if not 0 < recall < 1:
        raise ValueError("The recall to aim for lies between 0 and 1.")
    limit = EditLimit(max_edits, edit_rate)
    bands_fn = partial(_bands_column, embedding, limit, recall)
    make_verifier = partial(_make_verifier, limit)
    resolver = partial(_resolve_large_groups, limit)
    prefilter = PairPrefilter(
        partial(_sketch_column, limit),
        _may_link,
        _differing_bits,
        partial(_is_within_edit_limit, limit),
    )
    clusters_df = cluster_documents(
        docs,
        bands_fn,
        make_verifier,
        resolver,
        count_links=False,
        block_rows=block_rows,
        screen=prefilter,
    )
    return clusters_df.select("doc_id", "class_id")


def is_within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``."""
    if abs(len(first) - len(second)) > limit:
        return False
    # The diagonal algorithm is quadratic in the edit count, so it is only faster for small limits.
    diagonal_limit = min(limit, max(isqrt(len(first)) // 2, len(first) // 100))
    if diagonal_limit == limit:
        return _is_within_distance_diagonal(first, second, limit)
    return not _lower_bound_exceeds(first, second, limit) and (
        _anchored_upper_bound(first, second, limit) <= limit
        or _is_within_distance_diagonal(first, second, diagonal_limit)
        or _banded_distance(first, second, limit) <= limit
    )


def _lower_bound_exceeds(first: str, second: str, limit: int) -> bool:
    """Return whether a cheap lower bound on the edit distance exceeds ``limit``."""
    # An edit changes only the shingles that contain it, and shifts others by at most one position.
    source, target = (
        _positional_shingles(_code_points(text)) for text in (first, second)
    )
    len_diff = len(second) - len(first)
    nearest = np.append(target, 2**63 - 1)[
        np.searchsorted(target, source - (limit - len_diff) // 2)
    ]
    lower_bound = (
        np.count_nonzero(nearest > source + (limit + len_diff) // 2)
        / _LONG_RUN_CHARACTERS
    )
    # Trimming equal-length suffixes from both texts never increases their distance.
    trim_length = max(len(first), len(second)) - 2 * limit
    if limit / 2 < lower_bound <= limit and trim_length > 0:
        lower_bound = _edit_distance(first[:-trim_length], second[:-trim_length])
    return lower_bound > limit


def _anchored_upper_bound(first: str, second: str, max_shift: int) -> int:
    """Compute an upper bound on the edit distance by summing edits between exact-match anchors."""
    edits = row = column = 0
    for end in range(_ANCHOR_CHARACTERS, len(first) + 1, _ANCHOR_CHARACTERS):
        start = end - _ANCHOR_CHARACTERS
        match_start = second.find(
            first[start:end], column, column + end - row + max_shift
        )
        if match_start >= 0:
            if (start, match_start) != (row, column):
                edits += _edit_distance(first[row:start], second[column:match_start])
            row = end
            column = match_start + _ANCHOR_CHARACTERS
    return edits + _edit_distance(first[row:], second[column:])


def _edit_distance(first: str, second: str) -> int:
    char_masks: dict[str, int] = {}
    for index, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    column_mask = (1 << len(first)) - 1
    vp, vn = _myers_last_column(second, char_masks, column_mask, column_mask, 0)
    return len(second) + vp.bit_count() - vn.bit_count()


def _banded_distance(first: str, second: str, limit: int) -> int:
    """Compute the banded edit distance: exact up to ``limit``, and an upper bound beyond it."""
    code_points = _code_points(first)
    len_diff = len(second) - len(first)
    top_delta = top = bottom = vp = vn = 0
    for start in range(0, len(second), _BLOCK_CHARACTERS):
        block = second[start : start + _BLOCK_CHARACTERS]
        shift = max(start - (limit + len_diff) // 2 - 1, 0) - top
        top_delta += (vp % (1 << shift)).bit_count() - (vn % (1 << shift)).bit_count()
        top, overlap = top + shift, bottom - top - shift
        bottom = min(start + len(block) + (limit - len_diff) // 2 + 1, len(first))
        column_mask = (1 << bottom - top) - 1
        vp = vp >> shift | column_mask >> overlap << overlap
        vn = vn >> shift
        char_masks = {
            char: _pack_bits(code_points[top:bottom] == ord(char))
            for char in set(block)
        }
        vp, vn = _myers_last_column(block, char_masks, column_mask, vp, vn)
    return (
        len(second) + top_delta + vp.bit_count() - vn.bit_count() + len(first) - bottom
    )


def _edit_distances(text: str, others: list[str]) -> np.ndarray:
    """Compute the distance to each of ``others``, packed in one bit vector with separator bits."""
    code_points = _code_points(" ".join([*others, ""]))
    separators = np.cumsum([len(other) + 1 for other in others]) - 1

    def count_bits_per_text(bits: int) -> np.ndarray:
        data = np.frombuffer(
            bits.to_bytes(len(code_points) // 8 + 1, "little"), np.uint8
        )
        flags = np.unpackbits(data, bitorder="little")
        return np.add.reduceat(flags, np.append(0, separators[:-1] + 1), dtype=np.int64)

    column_mask = _pack_bits(np.bincount(separators) == 0)
    char_masks = {
        char: _pack_bits(code_points == ord(char)) & column_mask for char in set(text)
    }
    vp, vn = _myers_last_column(text, char_masks, column_mask, column_mask, 0)
    return len(text) + count_bits_per_text(vp) - count_bits_per_text(vn)


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _myers_last_column(
    text: str, char_masks: dict[str, int], column_mask: int, vp: int, vn: int
) -> tuple[int, int]:
    """Compute the distance matrix's last column with the bit-vector algorithm of Myers (1999).

    A column is encoded as bitmasks of its positive (``vp``) and negative (``vn``) vertical deltas.
    """
    first_row_mask = column_mask & ~(column_mask << 1)
    for char in text:
        matches = char_masks.get(char, 0)
        diagonal_zero = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = (vn | (column_mask ^ (diagonal_zero | vp))) << 1 | first_row_mask
        vp = (
            (diagonal_zero & vp) << 1 | (column_mask ^ (diagonal_zero | hp))
        ) & column_mask
        vn = diagonal_zero & hp & column_mask
    return vp, vn


def _is_within_distance_diagonal(first: str, second: str, limit: int) -> bool:
    """Check that the edit distance is at most ``limit`` using furthest-reaching diagonal paths."""
    target_diag = len(second) - len(first)
    furthest = {0: _extend_match(first, second, 0, 0)}
    for edits in range(1, limit + 1):
        if furthest.get(target_diag) == len(first):
            break
        remaining_edits = limit - edits
        previous = furthest
        furthest = {}
        min_diag = max(-edits, target_diag - remaining_edits, -len(first))
        for diag in range(
            min_diag, min(edits, target_diag + remaining_edits, len(second)) + 1
        ):
            row = max(previous.get(diag, -2), previous.get(diag + 1, -2)) + 1
            row = min(
                max(row, previous.get(diag - 1, -1)), len(first), len(second) - diag
            )
            furthest[diag] = _extend_match(first, second, row, diag)
    return furthest.get(target_diag) == len(first)


def _extend_match(first: str, second: str, row: int, diag: int) -> int:
    """Return the index in ``first`` where ``first[row:]`` stops matching ``second[row+diag:]``."""
    end, step = min(len(first), len(second) - diag), 1
    while step := min(step, end - row):
        if first[row : row + step] == second[row + diag : row + diag + step]:
            row, step = row + step, step * 2
        else:
            step //= 2
    return row


def _bands_column(
    embedding: Embedding, limit: EditLimit, recall: float, text: Column
) -> Column:
    def compute_bands(texts: pa.Array) -> dict:
        bands = _band_hashes(texts.fill_null("").to_pylist(), embedding, limit, recall)
        return {
            "bands": to_list_array(bands.ravel(), np.full(len(texts), embedding.bands))
        }

    return make_arrow_udf(compute_bands, "bands array<bigint>")(text)["bands"]


def _sketch_column(limit: EditLimit, text: Column) -> Column:
    def compute_sketch_batch(texts: pa.Array) -> dict:
        sketches = _compute_sketches(texts.fill_null("").to_pylist(), limit)
        return {"sketch": to_list_array(sketches.ravel(), np.full(*sketches.shape))}

    return make_arrow_udf(compute_sketch_batch, "sketch array<bigint>")(text)["sketch"]


def _compute_sketches(texts: list[str], limit: EditLimit) -> np.ndarray:
    """Return one row per text: length, edit limit, Hamming distance threshold, then the signature.

    The signature is a 1-bit MinHash: shingles are hashed into bins, and each bin keeps one bit of
    its minimum hash.
    """

    def compute_minhash(text: str) -> np.ndarray:
        hashes = _numbered_shingles(_code_points(text), _LONG_RUN_CHARACTERS)
        min_hashes = np.full(_SKETCH_BITS, 2**62)
        np.minimum.at(min_hashes, hashes % _SKETCH_BITS, hashes // _SKETCH_BITS)
        return np.packbits(min_hashes & 1).view(np.int64)

    lengths = np.array([len(text) for text in texts])
    max_edits = limit.at(lengths)
    n_shingles = np.maximum(lengths - _LONG_RUN_CHARACTERS + 1, 1)
    n_changed = _LONG_RUN_CHARACTERS * max_edits
    # A bit differs with probability 1/2 if its bin's minimum hash occurs in only one of the texts.
    p_flip = (
        -np.expm1(-(n_shingles + n_changed) / _SKETCH_BITS)
        * n_changed
        / (n_shingles + n_changed)
    )
    mean = _SKETCH_BITS * p_flip
    max_hamming = np.ceil(
        mean + _SKETCH_DEVIATIONS * np.sqrt(mean * (1 - p_flip))
    ).astype(np.int64)
    max_hamming[n_changed >= n_shingles] = _SKETCH_BITS
    return np.column_stack(
        [
            lengths,
            max_edits,
            max_hamming,
            np.array([compute_minhash(text) for text in texts]),
        ]
    )


def _may_link(sketches: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    lengths, max_edits, max_hamming = sketches[:, :3].T
    len_diff = lengths[others] - lengths[rows]
    longer_rows = np.where(len_diff > 0, others, rows)
    may_match = np.abs(len_diff) <= max_edits[longer_rows]
    hamming_distances = _differing_bits(sketches, rows[may_match], others[may_match])
    may_match[may_match] = hamming_distances <= max_hamming[longer_rows[may_match]]
    return may_match


def _differing_bits(
    sketches: np.ndarray, rows: np.ndarray, others: np.ndarray
) -> np.ndarray:
    signatures = sketches.view(np.uint64)[:, 3:]
    return np.bitwise_count(signatures[rows] ^ signatures[others]).sum(
        axis=1, dtype=np.int16
    )


def _is_within_edit_limit(
    limit: EditLimit, first: Column | str, second: Column | str
) -> Column:
    def verify_pairs(first_texts: pa.Array, second_texts: pa.Array) -> dict:
        pairs = zip(first_texts.to_pylist(), second_texts.to_pylist())
        return {
            "close": [
                is_within_edit_distance(a, b, int(limit.at(max(len(a), len(b)))))
                for a, b in pairs
            ]
        }

    return make_arrow_udf(verify_pairs, "close boolean")(first, second)["close"]


def _resolve_large_groups(limit: EditLimit, members: DataFrame) -> DataFrame:
    """Mark texts as connected if within the edit limit of their group's lowest-id text."""
    members = materialize(members)
    representatives_df = members.groupBy("crowd").agg(
        F.min_by("text", "doc_id").alias("first")
    )
    repartitioned_df = members.repartition(
        shuffle_partitions(members.sparkSession), "doc_id"
    )
    return broadcast_join_if_small(
        repartitioned_df, representatives_df, ["crowd"]
    ).select(
        "doc_id",
        _is_within_edit_limit(limit, "text", "first").alias("in_clique"),
        F.lit(False).alias("is_loner"),
        F.col("doc_id").alias("form"),
        F.lit(False).alias("linked_to_twins"),
    )


def _make_verifier(limit: EditLimit, texts: pa.Array) -> Verifier:
    texts = texts.to_pylist()
    lengths = np.array([len(text) for text in texts])
    bigram_counts = np.array([_bigram_counts(_code_points(text)) for text in texts])
    n_words = int(lengths.mean()) // 8 + 1
    bitmaps = np.array([_shingle_bitmap(_code_points(text), n_words) for text in texts])
    bit_counts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int32)

    def check_distances(
        text: str, others: list[str], max_edits: np.ndarray
    ) -> np.ndarray | list[bool]:
        if others and len(text) <= _SHORT_CHARACTERS:
            return _edit_distances(text, others) <= max_edits
        return [
            is_within_edit_distance(text, other, threshold)
            for other, threshold in zip(others, max_edits.tolist())
        ]

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        max_lengths = np.maximum(lengths[candidates], lengths[row])
        max_edits = limit.at(max_lengths)
        may_match = np.abs(lengths[candidates] - lengths[row]) <= max_edits
        # An edit changes only the shingles that contain it, and each bit set in just one of the
        # bitmaps implies a changed shingle.
        remaining = candidates[may_match]
        n_shared = np.bitwise_count(bitmaps[remaining] & bitmaps[row]).sum(
            axis=1, dtype=np.int32
        )
        n_changed = np.maximum(bit_counts[remaining], bit_counts[row]) - n_shared
        may_match[may_match] = n_changed <= _RUN_CHARACTERS * max_edits[may_match]
        # An edit removes at most two character bigrams and adds at most two.
        bigram_diff = np.abs(
            bigram_counts[candidates[may_match]] - bigram_counts[row]
        ).sum(axis=1)
        may_match[may_match] = bigram_diff <= 4 * max_edits[may_match]
        needs_exact_check = may_match & (max_lengths > max_edits)
        others = [texts[other] for other in candidates[needs_exact_check].tolist()]
        may_match[needs_exact_check] = check_distances(
            texts[row], others, max_edits[needs_exact_check]
        )
        return may_match

    return verify_candidates


def _shingle_hashes(code_points: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(max(len(code_points) - size + 1, 0), np.uint32)
    for offset in range(size):
        hashes = (
            hashes * np.uint32(1_000_003) + code_points[offset : offset + len(hashes)]
        )
    return hashes


def _numbered_shingles(code_points: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that duplicates get distinct hashes."""
    hashes = np.sort(_shingle_hashes(code_points, size))
    indices = np.arange(len(hashes), dtype=np.uint64)
    run_starts = indices.copy()
    run_starts[1:] *= hashes[1:] != hashes[:-1]
    return mix64((indices - np.maximum.accumulate(run_starts)) << 32 | hashes).view(
        np.int64
    )


def _positional_shingles(code_points: np.ndarray) -> np.ndarray:
    """Return the long shingles as packed (hash, position) integers in ascending order."""
    hashes = _shingle_hashes(code_points, _LONG_RUN_CHARACTERS).astype(np.int64)
    return np.sort(hashes << 31 | np.arange(len(hashes)))


def _shingle_bitmap(code_points: np.ndarray, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words in which each shingle sets one bit."""
    bits = np.zeros(64 * n_words, bool)
    bits[_numbered_shingles(code_points, _RUN_CHARACTERS) % len(bits)] = True
    return np.packbits(bits).view(np.uint64)


def _bigram_counts(code_points: np.ndarray) -> np.ndarray:
    bigram_hashes = (code_points[:-1] * np.uint32(31) + code_points[1:]) % 512
    return np.bincount(bigram_hashes, minlength=512).astype(np.int32)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compute_samples(texts: list[str], embedding: Embedding) -> np.ndarray:
    """Return the 16-bit samples of all texts as a flat array, ordered by text and then by walk."""
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths) - lengths
    code_points = _code_points("".join([*texts, " "]))
    indices = _walk(
        code_points, starts, lengths, _sample_positions(lengths, embedding), embedding
    )

    hashes = random_bits(4 * embedding.seed, *indices.shape[1:])
    for lag in range(_CONTEXT_CHARACTERS):
        chars = code_points.take(starts[:, None, None] + indices - lag, mode="clip")
        hashes = combine_hashes(
            hashes, np.where(indices >= lag, chars + np.uint64(1), np.uint64(0))
        )
    return hashes.astype("<u2").ravel()


def _band_hashes(
    texts: list[str], embedding: Embedding, limit: EditLimit, recall: float
) -> np.ndarray:
    """For each text and band, hash the text's length bucket with one sample and its context."""
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths) - lengths
    code_points = _code_points("".join([*texts, " "]))
    positions = _sample_positions(lengths, embedding)[:, :, ::_SAMPLES_PER_BAND]
    indices = _walk(code_points, starts, lengths, positions, embedding).reshape(
        len(texts), -1
    )

    offsets = np.arange(embedding.bands) / embedding.bands
    buckets = np.floor(limit.steps_to(lengths)[:, None] / _LIMITS_PER_CLASS + offsets)
    midpoints = limit.length_after((buckets + 0.5 - offsets) * _LIMITS_PER_CLASS)
    context_lengths = _context_lengths(
        np.maximum(midpoints, 1), embedding, limit, recall
    )
    # Require a full context, or all texts with the same first character could collide in a band.
    indices = np.maximum(indices, np.minimum(lengths[:, None], context_lengths) - 1)

    hashes = combine_hashes(
        random_bits(4 * embedding.seed, embedding.bands), buckets.astype(np.uint64)
    )
    for lag in range(context_lengths.max()):
        chars = code_points.take(starts[:, None] + indices - lag, mode="clip")
        in_context = (indices >= lag) & (context_lengths > lag)
        hashes = np.where(
            in_context, combine_hashes(hashes, chars + np.uint64(1)), hashes
        )
    # Texts no longer than the edit limit all match each other, even with no characters in common.
    hashes[lengths <= limit.edits, -1] = 0
    return hashes.astype(np.int64)


def _context_lengths(
    lengths: np.ndarray, embedding: Embedding, limit: EditLimit, recall: float
) -> np.ndarray:
    """For each length, return the longest context that meets ``recall`` at the edit limit.

    After k scattered edits in n characters, two walks are aligned at about 1 / (1 + k / sqrt(n))
    of their positions, and a context of c characters is intact with probability (1 - k / n) ** c.
    """
    max_edits = limit.at(lengths)
    p_required = 1 - (1 - recall) ** (1 / embedding.bands)
    p_aligned = 1 / (1 + max_edits / np.sqrt(lengths))
    p_intact = 1 - max_edits / lengths
    max_context = np.log(p_required / p_aligned) / np.log(
        np.clip(p_intact, 1e-9, 1 - 1e-9)
    )
    min_context = np.clip(np.ceil(np.log2(lengths)), *_LEAST_CONTEXT)
    return np.clip(max_context, min_context, _MOST_CONTEXT).astype(np.int64)


def _sample_positions(lengths: np.ndarray, embedding: Embedding) -> np.ndarray:
    """Return the output positions to sample, indexed by text, walk and sample.

    A walk emits two positions per character on average. As in jump consistent hashing, each sample
    has an increasing sequence of candidates and uses the last one within that output length.
    """
    n_samples = embedding.bands * _SAMPLES_PER_BAND
    draws = random_bits(4 * embedding.seed + 1, _POSITION_JUMPS, n_samples) / 2.0**64
    jumps = [np.zeros(n_samples)]
    for draw in draws:
        jumps.append(np.floor((jumps[-1] + 1) / draw))
    output_lengths = np.maximum(2 * lengths, 1)
    positions = [
        seq[np.searchsorted(seq, output_lengths) - 1] for seq in np.transpose(jumps)
    ]
    return np.array(positions, np.int64).T.reshape(len(lengths), embedding.walks, -1)


def _walk(
    code_points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    embedding: Embedding,
) -> np.ndarray:
    """Map each walk's sampled output ``positions`` to character indices in its text.

    All walks over all texts advance in lockstep, one character per step. Each character reads a
    shared random bit sequence from its own offset, so a lookup table gives the number of times it
    is emitted. Positions past the end of a walk map to the text's last character.
    """
    set_bits = np.flatnonzero(
        random_bits(4 * embedding.seed + 2, _PERIOD + 64) & np.uint64(1)
    )
    phases = np.arange(_PERIOD)
    repeat_counts = (set_bits[np.searchsorted(set_bits, phases)] - phases + 1).astype(
        np.uint16
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    walk_keys = random_bits(4 * embedding.seed + 3, embedding.walks)
    offsets = np.zeros((alphabet[-1] + 1, embedding.walks), np.uint16)
    offsets[alphabet] = combine_hashes(walk_keys, alphabet[:, None].astype(np.uint64))

    indices = np.broadcast_to(lengths[:, None, None] - 1, positions.shape).copy()
    n_emitted = np.zeros(positions.shape[:2], np.int64)
    n_read = 0
    while len(active := np.flatnonzero(lengths > n_read)):
        steps = np.clip(
            _BLOCK_CELLS // (len(active) * embedding.walks), 1, _MOST_BLOCK_STEPS
        )
        block = code_points.take(
            starts[active] + n_read + np.arange(steps)[:, None], mode="clip"
        )
        base = n_emitted[active]
        step_ends = offsets.take(block, axis=0) + base.astype(np.uint16)
        advance = np.zeros(base.shape, np.uint16)
        for row in step_ends:
            row += advance
            advance = np.add(advance, repeat_counts.take(row), row)

        relative_pos = positions[active] - base[:, :, None]
        text, walk, sample = np.nonzero(
            (relative_pos >= 0) & (relative_pos < advance[:, :, None])
        )
        step = _first_step_past(step_ends, text, walk, relative_pos[text, walk, sample])
        indices[active[text], walk, sample] = np.minimum(
            n_read + step, lengths[active[text]] - 1
        )
        n_emitted[active] += advance
        n_read += steps
    return indices


def _first_step_past(
    step_ends: np.ndarray, text: np.ndarray, walk: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Binary search for the first step at which each given walk passes its output ``position``."""
    low = np.zeros(len(text), np.int64)
    high = np.full(len(text), len(step_ends) - 1)
    for _ in range(len(step_ends).bit_length()):
        mid = (low + high) // 2
        is_past = step_ends[mid, text, walk] > position
        low = np.where(is_past, low, mid + 1)
        high = np.where(is_past, mid, high)
    return low
