"""Replay historical data from source tables through a streaming job.

This backfills a live table, after which the job can process new files from an input directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.folders import Folder
from tallymart.functions.dates import timestamp_literal
from tallymart.incremental.progress import Batch, IngestionTracker
from tallymart.session import run_in_parallel
from tallymart.sources.catalog import SOURCES
from tallymart.streaming.job import StreamJob


def replay(
    job: StreamJob, source_dir: str, stops: Sequence[datetime] = defaults.REPLAY_CUTOFFS
) -> DataFrame:
    """Replay a job's sources in load-time order and return its result.

    The job is restarted at each of the ascending load-time cutoffs in ``stops``. Rows with a null
    load time come first. An interrupted replay resumes where it left off, and later replays
    deliver only the rows added to the sources since.
    """
    folder = Folder(job.spark, job.warehouse.path(f"replays/{job.name}"))
    for batch in IngestionTracker(
        job.warehouse, f"replay_of_{job.name}", job.sources
    ).batches(source_dir):
        write_tasks = [
            partial(_write_by_period, folder, batch, source, stops)
            for source in job.sources
        ]
        staging_dirs = dict(
            zip(job.sources, run_in_parallel(job.spark, write_tasks), strict=True)
        )
        for period in range(len(stops) + 1):
            for source, staging_dir in staging_dirs.items():
                if folder.exists(partition_dir := f"{staging_dir}/period={period}"):
                    folder.move(
                        partition_dir, f"inbox/{source}/{batch.number}-{period}"
                    )
            job.catch_up(folder.path("inbox"))
    return job.result()


def _write_by_period(
    folder: Folder, batch: Batch, source: str, stops: Sequence[datetime]
) -> str:
    """Stage undelivered source rows in one pass, partitioned by period. Return the directory."""
    df = batch.rows[source]
    input_dir = f"inbox/{source}"
    staging_dir = f"dealt/{source}-{batch.number}"
    if folder.exists(staging_dir):
        return staging_dir
    if batch.starts_over and folder.exists(input_dir):
        reader = df.sparkSession.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        df = df.exceptAll(reader.parquet(folder.path(input_dir)))
    cutoff_flags = [
        F.when(F.col(SOURCES[source].load_time) >= timestamp_literal(cutoff), 1)
        for cutoff in stops
    ]
    period = sum((flag.otherwise(0) for flag in cutoff_flags), F.lit(0))
    with folder.new_entry("draft-") as temp_dir:
        df.withColumn("period", period).write.parquet(
            folder.path(temp_dir), partitionBy="period"
        )
        # Ensure there is a first batch, even an empty one, so the job creates its tables.
        df.limit(0).write.parquet(folder.path(f"{temp_dir}/period=0"), mode="ignore")
        folder.move(temp_dir, staging_dir)
    return staging_dir
