"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, and decoding.

Dropping the last token of an encoding leaves the encoding of the shorter text (Berglund and van
der Merwe, 2023). So the last token of each prefix fully determines a word's encoding, and it can be
derived from the last tokens of shorter prefixes: it is the only token that ends there and is
compatible with the preceding token under the merge rules. Each task builds a trie of its distinct
words and propagates these states along the branches, so a shared prefix is encoded only once.
"""

from __future__ import annotations

import sys
import weakref
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallymart.llm.byte_level import END_OF_TEXT, Vocabulary
from tallymart.llm.tasks import (
    chunk_slices,
    to_list_array,
    make_arrow_udf,
    to_utf8_buffer,
)
from tallymart.llm.words import expand_ranges

# Approximate size of a text chunk whose uncached words go into one trie.
TRIE_BYTES = 1024 * 1024

# A task clears its caches once they exceed this many words or token pairs.
_REMEMBERED = 230_000

# Splitting and decoding need about 20x their input size in memory, so they use smaller chunks.
_SPLIT_BYTES, _CHUNK_IDS = 128 * 1024, 64 * 1024


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a whole text as an array of int token ids. Null and empty texts give an empty array.

    The ids match those of the tokenizers library: a special token's string becomes its id, and
    nothing is added, truncated or padded. A row's result depends on no other row or column.
    """
    codec = Codec(vocabulary)
    encode_udf = make_arrow_udf(
        lambda rows: {"ids": codec.encode(rows)}, "ids array<int>", TRIE_BYTES
    )
    return encode_udf(text)["ids"]


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null input returns null. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = Codec(vocabulary)
    return make_arrow_udf(lambda rows: {"text": codec.decode(rows)}, "text string")(
        ids
    )["text"]


class Codec:
    """Encodes and decodes Arrow chunks, for a task that needs both operations in one worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._encoder = vocabulary, None
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        self._encoder = self._encoder or TrieEncoder(self._vocabulary)
        return self._encoder.encode_texts(texts)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [self._decode(rows[chunk]) for chunk in chunk_slices(rows, _CHUNK_IDS)]
        )

    def _decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        token_lists = to_list_array(
            tokens, rows.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(token_lists, pa.scalar(b"", tokens.type)).to_pylist()
        texts = pa.array(
            [data.decode(errors="replace") for data in joined], pa.string()
        )
        return pc.if_else(rows.is_valid(), texts, None)


class Trie(NamedTuple):
    """A trie of distinct words, stored as branches in depth-first order.

    Words are inserted in sorted order, so each adds one branch to the previous word's path.
    Branch ``i`` diverges from that path at ``depths[i]``, has the edge label ``labels[i]``, and
    completes the word at input index ``words[i]``.
    """

    depths: list[int]
    labels: list[bytes]
    words: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty ``words``."""
        order = pc.sort_indices(words).to_numpy()
        data, offsets = to_utf8_buffer(words.take(order), END_OF_TEXT)
        depths = np.zeros(len(order), np.int64)
        matching = np.arange(1, len(order))
        while len(matching):
            positions = offsets[matching] + depths[matching]
            prev_positions = offsets[matching - 1] + depths[matching]
            matching = matching[data[positions] == data[prev_positions]]
            depths[matching] += 1
        raw_bytes = data.tobytes()
        bounds = zip((offsets[:-1] + depths).tolist(), offsets[1:].tolist())
        return cls(
            depths.tolist(),
            [raw_bytes[start : end - 1] for start, end in bounds],
            order,
        )


class _SuffixState(NamedTuple):
    """Automaton state for the longest suffix of the input so far that is a prefix of some token.

    ``endings`` lists the tokens that end there, longest first, each with its length and its cached
    compatibility with preceding tokens. ``after`` maps the next byte to the next state.
    """

    endings: list[tuple[int, int, dict[int, bool]]]
    after: dict[int, _SuffixState]
    spelt: bytes


def _break_reference_cycles(tails: dict[bytes, _SuffixState]) -> None:
    """Free the suffix states now; reference cycles would keep them in the worker after the task."""
    for state in tails.values():
        state.after.clear()
    tails.clear()


class TrieEncoder:
    """Encodes texts within one task, using a bounded cache of word encodings."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._lengths = [len(token) for token in vocabulary.tokens]
        left_ids, right_ids, merged_ids = vocabulary.merges.T.tolist()
        self._ranks = {
            left << 32 | right: n
            for n, (left, right) in enumerate(zip(left_ids, right_ids))
        }
        # For each token that can appear in an encoding: its merge rank and its two parts.
        self._origins = [
            (-1, n, n) if length == 1 and n not in vocabulary.special.values() else None
            for n, length in enumerate(self._lengths)
        ]
        for rank, (left, right, merged) in enumerate(
            zip(left_ids, right_ids, merged_ids)
        ):
            if (
                self._origins[left]
                and self._origins[right]
                and self._stay(left, right, rank)
            ):
                self._origins[merged] = rank, left, right
        self._ids = {
            token: n for n, token in enumerate(vocabulary.tokens) if self._origins[n]
        }
        self._in_order = sorted(self._ids)
        self._tails = {}
        weakref.finalize(self, _break_reference_cycles, self._tails)
        self._forget()

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Only uncached words are added to the trie."""
        if max(len(self._known), self._pairs_tried) > _REMEMBERED:
            self._forget()
        word_chunks = [
            self._vocabulary.words(texts[chunk])
            for chunk in chunk_slices(texts, _SPLIT_BYTES)
        ]
        dict_encoded = pa.concat_arrays(word_chunks).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        encoded = self._encodings.take(cache_indices)
        text_ends = encoded.offsets.to_numpy()[np.flatnonzero(cache_indices == 0)]
        return to_list_array(encoded.values, np.diff(text_ends, prepend=0))

    def encode_trie(self, trie: Trie) -> pa.ListArray:
        """Return the token ids of each word, visiting each trie node once."""
        # Indexed by depth on the current path: each prefix's last token and its suffix state.
        last_tokens = [-1]
        states = [self._tail(b"")]
        lengths = self._lengths
        reversed_ids, ends = [], [0]
        for depth, label in zip(trie.depths, trie.labels):
            del last_tokens[depth + 1 :], states[depth + 1 :]
            state = states[-1]
            for byte in label:
                state = state.after.get(byte) or self._tail_after(state, byte)
                for token, length, pair_cache in state.endings:
                    is_compatible = pair_cache.get(last_tokens[-length])
                    if (
                        is_compatible
                        or is_compatible is None
                        and self._can_follow(last_tokens[-length], token)
                    ):
                        break
                else:
                    raise ValueError(
                        "The merges are not in the order in which their parts arise."
                    )
                last_tokens.append(token)
                states.append(state)
            depth += len(label)
            while depth:
                reversed_ids.append(last_tokens[depth])
                depth -= lengths[last_tokens[depth]]
            ends.append(len(reversed_ids))

        branches = np.argsort(trie.words)
        ends = np.array(ends)
        counts = np.diff(ends)[branches]
        _, indices = expand_ranges(len(reversed_ids) - ends[branches + 1], counts)
        return to_list_array(np.array(reversed_ids, np.int32)[::-1][indices], counts)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return each word's cache index."""
        matches = pc.index_in(self._known, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = distinct_words.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_words))
        self._known = pa.concat_arrays([self._known, new_words])
        self._encodings = pa.concat_arrays(
            [self._encodings, self.encode_trie(Trie.of(new_words))]
        )
        return cache_indices

    def _forget(self) -> None:
        special = self._vocabulary.special
        self._known = pa.array(
            [END_OF_TEXT, *map(str.encode, special)], pa.large_binary()
        )
        self._encodings = pa.array(
            [[], *[[n] for n in special.values()]], pa.list_(pa.int32())
        )
        self._follows, self._pairs_tried = {}, 0
        _break_reference_cycles(self._tails)

    def _begins_token(self, prefix: bytes) -> bool:
        index = bisect_left(self._in_order, prefix)
        return index < len(self._in_order) and self._in_order[index].startswith(prefix)

    def _tail(self, text: bytes) -> _SuffixState:
        suffixes = list(
            filter(self._begins_token, (text[start:] for start in range(len(text) + 1)))
        )
        if suffixes[0] not in self._tails:
            tokens = [self._ids[suffix] for suffix in suffixes if suffix in self._ids]
            endings = [
                (t, self._lengths[t], self._follows.setdefault(t, {})) for t in tokens
            ]
            self._tails[suffixes[0]] = _SuffixState(endings, {}, suffixes[0])
        return self._tails[suffixes[0]]

    def _tail_after(self, state: _SuffixState, byte: int) -> _SuffixState:
        state.after[byte] = self._tail(state.spelt + bytes([byte]))
        return state.after[byte]

    def _can_follow(self, prev_token: int, token: int) -> bool:
        self._pairs_tried += 1
        is_compatible = self._follows[token][prev_token] = prev_token < 0 or self._stay(
            prev_token, token
        )
        return is_compatible

    def _stay(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Return whether merges ranked below ``rank_limit`` preserve these two adjacent tokens.

        Undoes their own merges, latest first, to check whether a merge across the token boundary
        would have applied earlier. Among merges of equal rank, the leftmost applies first.
        """
        while self._ranks.get(left << 32 | right, rank_limit) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False
