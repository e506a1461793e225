"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymart.folders import Folder

_SCRATCH_DIR: ContextVar[str] = ContextVar("folder of short-lived results", default="")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using the ``reader`` session if given.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics. The
    files go into a new directory, which is deleted at application exit at the latest.
    """
    spark = df.sparkSession
    parent = _SCRATCH_DIR.get()
    folder = Folder(spark, checkpoint_dir(spark))
    with folder.new_entry(
        f"{parent}tallymart-step-", until=None if parent else "exit"
    ) as name:
        df.write.parquet(folder.path(name))
    return (reader or spark).read.schema(df.schema).parquet(folder.path(name))


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized in a block when it exits, for long-running applications."""
    with Folder(spark, checkpoint_dir(spark)).new_entry(
        "tallymart-steps-", until="block"
    ) as name:
        token = _SCRATCH_DIR.set(f"{name}/")
        try:
            yield
        finally:
            _SCRATCH_DIR.reset(token)
