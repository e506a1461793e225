"""Tests that compare trie-based byte-pair encoding with the reference ``tokenizers`` library."""

import gc
import os
import random
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymart.llm.bpe import Trie, TrieEncoder, decode, encode
from tallymart.llm.byte_level import DEFAULT_FILE, Vocabulary
from tallymart.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TrieEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def assert_same_ids(encoder, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode_texts(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("elrst '\n\t.-01") | st.just("<|endoftext|>"), max_size=6
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, fragments):
    assert_same_ids(encoder, library, [*fragments, "".join(fragments)])


def test_token_ids_match_reference_for_repeated_and_concatenated_tokens(
    encoder, library, vocabulary
):
    rng = random.Random(0)
    words = [token.decode(errors="ignore").strip() for token in vocabulary.tokens]
    texts = ["".join(rng.choices(words, k=3)) for _ in range(20_000)]
    texts += [
        unit * count
        for unit in ("a", "-", "=", " ", "ab", "0", ".")
        for count in range(140)
    ]
    assert_same_ids(encoder, library, texts)


def test_unicode_pretokenization_matches_reference(encoder, library):
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x34000))))
    newly_assigned = [c for c in alphanumerics if unicodedata.category(c) == "Cn"]
    characters = [
        *map(chr, [*range(0x3100), *range(0x3100, 0xD800, 7)]),
        *newly_assigned,
    ]
    assert_same_ids(encoder, library, [f"a{c}'s 1{c} {c}!" for c in characters])


def test_encodes_shared_prefix_once(encoder, library):
    words = ["internet", "inter", "internal", "interned"]
    trie = Trie.of(pa.array(words))
    assert (trie.depths, trie.labels) == ([0, 5, 6, 7], [b"inter", b"nal", b"ed", b"t"])
    assert encoder.encode_trie(trie).to_pylist() == [
        library.encode(word).ids for word in words
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr("tallymart.llm.bpe._REMEMBERED", 3)
    for seed in range(3):
        assert_same_ids(
            encoder, library, [random_text(seed, 30), "it's <|endoftext|>'ll"]
        )


def test_encoder_leaves_no_reference_cycles(vocabulary):
    encoder = TrieEncoder(vocabulary)
    encoder.encode_texts(pa.array([random_text(0, 3000), "a" * 99, "ab" * 99]))
    gc.collect()
    del encoder
    assert gc.collect() == 0


def test_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 250_000),
        "a<|endoftext|> b",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    encoded = docs.withColumn("ids", encode("text", vocabulary))
    rows = collect_tuples(
        encoded.select("text", "ids", decode("ids", vocabulary).alias("decoded"))
    )
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    assert documents(spark, []).select(encode("text", vocabulary)).isEmpty()


def test_decoding_invalid_ids_matches_reference(spark, vocabulary, library):
    df = create_local_df(
        spark, [([127, 64, 99_999, None, -1],), ([],), (None,)], "ids array<int>"
    )
    expected = library.decode([127, 64, 99_999], skip_special_tokens=False)
    assert collect_tuples(df.select(decode("ids", vocabulary))) == [
        (expected,),
        ("",),
        (None,),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
