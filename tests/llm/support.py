"""Helpers for building small synthetic test corpora."""

import random
import re

from tallymart.session import create_local_df

# Edge cases for code that splits, encodes or counts characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 !!",
    "no break space \x00 nul \x1c\x85",
    "é \U0001f600\U0001f600 中文 שלום ﻿",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "variant digest bands start end spans cell key chance class_id ids n_words".split()
)


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed, count, vocabulary=5000):
    return " ".join(random_words(seed, count, vocabulary))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test name clashes."""
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_local_df(
        spark, padded_rows, f"doc_id bigint, text string, {extra_schema}"
    ).repartition(3)
