"""Helpers for keying corpus texts and joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.scratch import materialize

# Composite key that identifies a text, even when rows with different texts share an id.
TEXT_KEY = ["doc_id", "variant"]

# Broadcast threshold for `broadcast_join_if_small`, in bytes of uncompressed rows.
BROADCAST_BYTES_SETTING = "spark.tallymart.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 24 * 1024 * 1024


def keyed_text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def text_key() -> list[Column]:
    """Build the ``TEXT_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("bigint")
    variant = F.hash(keyed_text_or_empty())
    return [doc_id.alias("doc_id"), variant.alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the key and null-filled text, so other columns cannot cause name collisions."""
    return docs.select(*text_key(), keyed_text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large or wide ``df`` to ``lookup_df``, broadcasting the latter if it is small enough.

    ``lookup_df`` is materialized and its size estimated. If it fits within
    ``spark.tallymart.llm.broadcastBytes``, it is broadcast to avoid shuffling ``df``. Otherwise
    both sides are reshuffled, which lets adaptive query execution split a skewed key. Array
    columns in ``lookup_df`` must contain numbers, pairs or short labels.
    """
    lookup_df = materialize(lookup_df)
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    can_broadcast = _estimate_size_bytes(lookup_df) <= int(threshold)
    return df.join(
        lookup_df.hint("broadcast" if can_broadcast else "merge"), list(on), how
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    def estimate_column_bytes(name: str, dtype: str) -> Column:
        if dtype.startswith("array"):
            return 16 * F.coalesce(F.array_size(name), F.lit(0)).cast("bigint") + 16
        if dtype in ("string", "binary"):
            return F.coalesce(F.octet_length(name), F.lit(0)).cast("bigint") + 8
        return F.lit(32 if dtype.startswith("struct") else 8)

    row_bytes = sum((estimate_column_bytes(*column) for column in df.dtypes), F.lit(8))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
