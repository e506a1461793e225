"""Byte-level BPE vocabularies and pre-tokenization (splitting text into words before merging).

Text is split on special tokens, then into words that match this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from tallymart.llm.tasks import to_utf8_buffer

DEFAULT_FILE = "byte_bpe_50k.json"

# Sentinel word appended to each text. This byte never occurs in valid UTF-8.
END_OF_TEXT = b"\xff"

# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. Special tokens and end-of-text sentinels are classified as _BREAK.
_OTHER, _LETTER, _NUMBER, _SPACE, _BREAK = range(5)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, ordered merge rules as (left, right, merged) id
    rows, special token ids, and the character class of each code point."""

    tokens: list[bytes]
    merges: np.ndarray
    special: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE file in ``tokenizers`` format, by default from $TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer."
            )
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        special = {token["content"]: token["id"] for token in added_tokens}
        byte_decoder = _byte_alphabet()
        tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, token_id in (vocab | special).items():
            if token in special:
                tokens[token_id] = token.encode()
            else:
                tokens[token_id] = token.translate(byte_decoder).encode("latin-1")
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            tokens,
            np.array(merges, np.int32).reshape(-1, 3),
            special,
            _character_kinds(),
        )

    def words(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Split ``texts`` into words and special tokens, with ``END_OF_TEXT`` after each text."""
        data, _ = to_utf8_buffer(texts, END_OF_TEXT)
        joined_text = data.tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            joined_text.encode("utf-32-le", "surrogatepass"), "<u4"
        )
        kinds = self.kinds[code_points]
        boundaries = np.flatnonzero(kinds == _BREAK).tolist()
        special_patterns = map(re.escape, sorted(self.special, key=len, reverse=True))
        for match in re.finditer("|".join(special_patterns) or "(?!)", joined_text):
            kinds[slice(*match.span())] = _BREAK
            boundaries.append(match.start())

        is_start = _word_start_mask(code_points, kinds)
        is_start[boundaries] = True
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[is_start], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _word_start_mask(code_points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a word."""
    is_start = np.append(True, kinds[1:] != kinds[:-1])[: len(kinds)]
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    before_word = (kinds[:-1] == _SPACE) & (kinds[1:] < _SPACE)
    is_start[:-1] |= before_word
    is_start[1:] &= ~(before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(
        is_start & (code_points == ord("'")) & (kinds == _OTHER)
    )
    for suffix in _CONTRACTIONS:
        hits = apostrophes
        for i, letter in enumerate(suffix, 1):
            hits = hits[
                (code_points[hits + i] == ord(letter)) & (kinds[hits + i] == _LETTER)
            ]
        is_start[hits + 1], is_start[hits + 1 + len(suffix)] = False, True
    return is_start


def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(kinds), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for kind, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            kinds[slice(*match.span())] = kind
    # The tokenizers library may use an older Unicode version, so defer to it for new characters.
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char in map(chr, np.flatnonzero(kinds).tolist()):
        if unicodedata.category(char) == "Cn":
            if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1:
                kinds[ord(char)] = _OTHER
    kinds[ord(END_OF_TEXT.decode(errors="surrogateescape"))] = _BREAK
    return kinds


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


def _byte_alphabet() -> dict[int, int]:
    """Map a vocabulary file's placeholder characters (U+0100 and up) to non-printable bytes."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(non_printable)}
