"""Storage locations, partitioning and catalog names for a job's tables."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymart.folders import Folder
from tallymart.scratch import checkpoint_dir
from tallymart.sinks.tables import Partitioning, Table

# If set, every table is registered in this catalog schema.
CATALOG_SCHEMA_SETTING = "spark.tallymart.catalogSchema"

# Updates rewrite whole partitions, so use a shorter period for larger tables.
PERIOD_SETTING = "spark.tallymart.partitionPeriod"
_PERIODS = ("day", "week", "month")

# Number of consecutive ids per partition in tables that are updated by key.
RANGE_SETTING = "spark.tallymart.keysPerPartition"
DEFAULT_KEYS_PER_PARTITION = 2**24

# Key ranges wrap around at this partition count, so sparse ids cannot create one directory per row.
_RANGE_FOLDERS = 2**16

# Compaction thresholds per partition: minimum file count and upper bound on average file size.
_MANY_FILES = 2
_SMALL_FILE_BYTES = 16 * 1024 * 1024


class Warehouse:
    """The root directory for a job's tables and exports.

    Defaults to a new subdirectory of the checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        catalog_schema: str | None = None,
    ) -> None:
        self.spark, self._output_dir = spark, output_dir
        self.catalog_schema = catalog_schema or spark.conf.get(
            CATALOG_SCHEMA_SETTING, None
        )
        self._default_name = f"tallymart-output-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of a table or export."""
        root = self._output_dir or f"{checkpoint_dir(self.spark)}/{self._default_name}"
        return f"{root}/{name}"

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        catalog_name = self.catalog_schema and (
            self.catalog_schema,
            re.sub(r"\W", "__", name),
        )
        return Table(self.spark, self.path(name), partitioning, catalog_name)

    def dated_table(self, name: str, date_col: str, **subpartitions: str) -> Table:
        """Return a table partitioned by period of ``date_col``, then by any ``subpartitions``."""
        period = self.spark.conf.get(PERIOD_SETTING, "month")
        if period not in _PERIODS:
            raise ValueError(f"{PERIOD_SETTING} must be one of {', '.join(_PERIODS)}.")
        period_start = date_col if period == "day" else f"trunc({date_col}, '{period}')"
        return self.table(
            name, {f"{period}_of_{date_col}": period_start, **subpartitions}
        )

    def keyed_table(self, name: str, key: str) -> Table:
        """Return a table that is range-partitioned on a bigint key.

        Partition size stays constant as the table grows. If ids increase over time, a load touches
        only the latest partitions.
        """
        range_size = int(
            self.spark.conf.get(RANGE_SETTING, str(DEFAULT_KEYS_PER_PARTITION))
        )
        return self.table(
            name, {f"range_of_{key}": f"pmod({key} div {range_size}, {_RANGE_FOLDERS})"}
        )


def compact(table: Table) -> Table:
    """Compact partitions that have accumulated small files from repeated appends."""
    folder = Folder(table.spark, table.location)
    file_counts = Counter()
    sizes = Counter()
    for file in folder.data_files(""):
        partition = file.rpartition("/")[0]
        file_counts[partition] += 1
        sizes[partition] += folder.size(file)
    fragmented = [
        p
        for p, n in file_counts.items()
        if n >= _MANY_FILES and sizes[p] < n * _SMALL_FILE_BYTES
    ]
    return (
        rewrite(table, table.read(fragmented).hint("rebalance"), fragmented)
        if fragmented
        else table
    )


def rewrite(
    table: Table, df: DataFrame, partitions: Collection[str] = ("",), **progress: Any
) -> Table:
    """Overwrite ``partitions`` (all by default) with ``df`` within the current version."""
    if not table.exists():
        return table.replace(df, **progress)
    return table.update(
        partitions, lambda existing_df: existing_df.limit(0), df, **progress
    )
