"""Size heuristics for skipping optimizations on small inputs. They never affect results.

Sizes are based on a DataFrame's input files. Whether a join broadcasts is left to Spark.
"""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallymart.folders import Folder
from tallymart.scratch import materialize

# An input up to this size fits easily in one task, so its partitioning is not tuned.
LARGE_INPUT_SETTING = "spark.tallymart.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 8 * 1024 * 1024

# Target row count for a task that holds its rows in memory.
TASK_ROWS_SETTING = "spark.tallymart.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000

_COSTLY_BYTES_PER_TASK = 128 * 1024
_MAX_SHRINK_FACTOR = 10


def input_bytes(rows: DataFrame, enough: float = math.inf) -> float:
    """Sum the input file sizes of ``rows``, stopping early once the total exceeds ``enough``.

    A DataFrame without input files, such as a micro-batch, counts as infinite unless it is local.
    """
    files, total_bytes = rows.inputFiles(), 0
    if not files:
        return 1 if rows.isLocal() else math.inf
    for file in files:
        folder, _, name = unquote(file).rpartition("/")
        total_bytes += Folder(rows.sparkSession, folder).size(name)
        if total_bytes > enough:
            break
    return total_bytes


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` reads enough data for skew or an extra shuffle to matter."""
    threshold = _large_input_threshold(rows.sparkSession)
    return input_bytes(rows, threshold) > threshold


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` are within the session's broadcast threshold."""
    threshold = _broadcast_threshold(rows.sparkSession)
    return input_bytes(rows, threshold) <= threshold


def prevent_large_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``rows`` is too large to broadcast but could be underestimated.

    Column pruning shrinks Spark's size estimate, which can lead it to broadcast millions of rows.
    """
    threshold = _broadcast_threshold(rows.sparkSession)
    is_borderline = (
        threshold
        < input_bytes(rows, _MAX_SHRINK_FACTOR * threshold)
        <= _MAX_SHRINK_FACTOR * threshold
    )
    return rows.hint("merge") if is_borderline else rows


def with_accurate_size(rows: DataFrame) -> DataFrame:
    """Materialize a small subset of a large table so that Spark knows its actual size.

    Spark's size estimate ignores filters, so it would otherwise shuffle both sides of a join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its input is large, to avoid rescanning it on every use."""
    return materialize(rows) if is_large(rows) else rows


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work, such as parsing.

    A large input already has enough splits and is not shuffled.
    """
    threshold = _large_input_threshold(rows.sparkSession)
    size = input_bytes(rows, threshold)
    if not 2 * _COSTLY_BYTES_PER_TASK <= size <= threshold:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(min(cores, size // _COSTLY_BYTES_PER_TASK))


def estimate_task_count(*inputs: DataFrame, growth: int = 1) -> int:
    """Count the rows of ``inputs`` and estimate the tasks needed for ``growth`` times as many.

    Spark sizes partitions by compressed bytes, which can give a task ten million narrow rows or more.
    """
    spark = inputs[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    required_tasks = math.ceil(
        growth * sum(rows.count() for rows in inputs) / rows_per_task
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def _large_input_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_INPUT_SETTING, str(DEFAULT_LARGE_INPUT_BYTES)))


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
