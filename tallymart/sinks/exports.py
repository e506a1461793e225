"""Text and CSV exports for consumers outside Spark.

Each export is written directly to ``<path>/delivery-<n>``, so no rename or copy is needed. The
current export is the highest-numbered one with a ``_SUCCESS`` marker. The marker is written last,
so the previous export stays current if a write is interrupted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymart.folders import Folder

# RFC 4180 quoting. Null is written as an empty field and the empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

_EXPORT_PREFIX = "delivery-"


def export_text(df: DataFrame, path: str) -> str:
    """Export a string column as newline-terminated text and return the export path."""
    return _write_export(df.sparkSession, path, df.write.text)


def export_csv(df: DataFrame, path: str, partition_by: str) -> str:
    """Export CSV files partitioned by the ``partition_by`` column and return the export path."""
    writer = (
        df.hint("rebalance", partition_by)
        .write.partitionBy(partition_by)
        .options(**_CSV_OPTIONS)
    )
    return _write_export(df.sparkSession, path, writer.csv)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any record that does not match ``schema``."""
    # Spark reads even a quoted field as null if it equals nullValue, so use a unique sentinel.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        path, schema, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )


def latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete export under ``path``."""
    folder = Folder(spark, path)
    for number in folder.numbers(_EXPORT_PREFIX):
        if folder.exists(f"{_EXPORT_PREFIX}{number}/_SUCCESS"):
            return folder.path(f"{_EXPORT_PREFIX}{number}")
    raise FileNotFoundError(f"Nothing has been delivered to {path}.")


def _write_export(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    folder = Folder(spark, path)
    name = f"{_EXPORT_PREFIX}{max(folder.numbers(_EXPORT_PREFIX), default=0) + 1}"
    write_fn(folder.path(name))
    if not folder.exists(f"{name}/_SUCCESS"):
        folder.create_text(f"{name}/_SUCCESS", "")
    return folder.path(name)
