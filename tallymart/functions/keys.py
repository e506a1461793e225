"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.columns import as_column


def surrogate_key(*columns: Column | str, null_token: str = "<null>") -> Column:
    """Return a deterministic, non-null key: the MD5 hash of the values joined with hyphens.

    Values are not escaped, so ``("a-b", "c")`` and ``("a", "b-c")`` collide.
    """
    parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_token))
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
