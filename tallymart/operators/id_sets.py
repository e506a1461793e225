"""Bitmap filtering of a large table by millions of ids, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.columns import bit_mask
from tallymart.operators.rows import filter_not_null
from tallymart.scratch import materialize


class IdBitmap:
    """A bitmap of the non-null values in bigint column ``key``, with 64 consecutive ids per word.

    For dense ids, the bitmap fits far more values under Spark's broadcast threshold than a plain
    list would. Sparse ids take one word each.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        grouped = filter_not_null(rows, key).groupBy(
            F.shiftright(key, 6).alias("_word")
        )
        self._key = key
        self._words = materialize(grouped.agg(F.bit_or(bit_mask(key)).alias("_bits")))

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in the bitmap."""
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is null or not in the bitmap."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        is_set = F.col("_bits").bitwiseAND(bit_mask(self._key)) != 0
        return rows.join(
            self._words, (F.shiftright(self._key, 6) == F.col("_word")) & is_set, how
        )
