"""Bulk loads that append entire source tables to the targets listed in a control table."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable
from concurrent.futures import CancelledError, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.operators.rows import union_all
from tallymart.session import SPARK_ERRORS, create_local_df
from tallymart.sinks.registry import quote_identifier
from tallymart.sinks.tables import StagedWrite, Table
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import SOURCES, read_source

log = logging.getLogger(__name__)

LOADABLE_SOURCES = (
    "raw_customers",
    "raw_orders",
    "raw_payment",
    "revenue",
    "patients",
    "providers",
    "claims",
)

# Number of sources copied concurrently, since most tables are too small to saturate a cluster.
CONCURRENT_COPIES = 4

_CONTROL_COLUMNS = ("target_schema", "target_table", "source_schema", "source_table")

_LOAD_ERRORS = (LookupError, ValueError, OSError, *SPARK_ERRORS)

# Resolves a schema and table name to a DataFrame, or raises LookupError.
SourceResolver = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class Load:
    """One control table row. ``occurrence`` is a 1-based index that distinguishes duplicates."""

    step: int
    source: tuple[str | None, str | None]
    target: tuple[str | None, str | None]
    occurrence: int

    @property
    def source_name(self) -> str | None:
        """The source as ``schema.table``, or None if either part is missing."""
        return None if None in self.source else ".".join(self.source)

    @property
    def target_name(self) -> str | None:
        """The target as ``schema.table``, or None if either part is missing."""
        return None if None in self.target else ".".join(self.target)

    @property
    def label(self) -> str:
        """The load's key in the target's progress, stable when other control rows are corrected."""
        return f"{self.source_name} #{self.occurrence}"

    def require_names(self) -> None:
        """Raise LookupError unless both the source and target names are fully qualified."""
        if None in (*self.source, *self.target):
            raise LookupError("A schema or table name is missing.")


def load_plan(control_df: DataFrame) -> DataFrame:
    """Lowercase the control rows and number them by target, then source, with nulls last.

    Loads are applied sequentially, so they need a global order. A single-partition window is
    acceptable because the control table does not grow with data volume.
    """
    window = Window.orderBy(*map(F.asc_nulls_last, _CONTROL_COLUMNS))
    step = F.row_number().over(window)
    return control_df.select(
        *[F.lower(name).alias(name) for name in _CONTROL_COLUMNS]
    ).withColumns(
        {
            "step": step,
            "occurrence": step - F.rank().over(window) + 1,
            "source_name": F.concat("source_schema", F.lit("."), "source_table"),
            "target_name": F.concat("target_schema", F.lit("."), "target_table"),
        }
    )


def plan_loads(control_df: DataFrame) -> list[Load]:
    """Collect and log the loads from ``load_plan`` in step order."""
    rows = (
        load_plan(control_df)
        .select("step", "occurrence", *_CONTROL_COLUMNS)
        .orderBy("step")
        .collect()
    )
    loads = [Load(row.step, row[4:], row[2:4], row.occurrence) for row in rows]
    log.info("The control table has %d rows.", len(loads))
    for load in loads:
        log.info(
            "Step %d: append %r to %r.", load.step, load.source_name, load.target_name
        )
    return loads


def target_table(warehouse: Warehouse, schema: str, table: str) -> Table:
    """Return a load's target table, hashing the name if needed to get a safe, unique path."""
    name = f"{schema}.{table}"
    if not re.fullmatch(r"[a-z]\w{0,99}\.\w{1,100}", name, re.ASCII):
        name = "quoted-" + hashlib.sha256(ascii((schema, table)).encode()).hexdigest()
    return warehouse.table(f"loaded/{name}")


def run_loads(
    control_df: DataFrame,
    resolver: SourceResolver,
    warehouse: Warehouse,
    *,
    dry_run: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Report the planned loads or, if ``dry_run`` is False, execute them and report the results.

    Sources are appended by column position without deduplication, so a new run appends the same
    rows again. The run stops at the first failure and does not roll back earlier loads. Each load
    is recorded in the same commit as its data, so restarting an interrupted run with the same
    ``run_id`` executes only the remaining loads.
    """
    if dry_run:
        return _dry_run(control_df)
    loads = plan_loads(control_df)
    row_counts = _LoadRun(resolver, warehouse, run_id or uuid.uuid4().hex).carry_out(
        loads
    )
    return _build_load_report(warehouse.spark, loads, row_counts)


def append_to_catalog(
    control_df: DataFrame, resolver: SourceResolver, *, dry_run: bool = True
) -> DataFrame:
    """Like ``run_loads``, but append to existing tables in the session catalog.

    Targets are never created, replaced or altered, so a missing target fails its load. Each load is
    a single insert that adds no rows on failure. Catalog targets do not track progress, so an
    interrupted run cannot be resumed.
    """
    if dry_run:
        return _dry_run(control_df)
    spark = control_df.sparkSession
    loads = plan_loads(control_df)
    row_counts = []
    try:
        for load in loads:
            load.require_names()
            target = quote_identifier(*load.target)
            spark.catalog.refreshTable(target)
            source_df = _align_to_target(
                resolver(*load.source), spark.table(target).schema
            )
            count_before = spark.table(target).count()
            source_df.write.insertInto(target)
            count_after = spark.table(target).count()
            row_counts.append([count_after - count_before, count_after])
            log.info(
                "Step %d: %d rows appended, %d in the target.",
                load.step,
                *row_counts[-1],
            )
    except _LOAD_ERRORS as error:
        log.error("Step %d failed, so the run stops: %s", len(row_counts) + 1, error)
    return _build_load_report(spark, loads, row_counts)


def verify_targets(
    control_df: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Read back each target loaded by a run and count its loads, rows and distinct ids."""
    schema = "target_name string, loads bigint, row_count bigint, distinct_ids bigint"
    summaries = [create_local_df(warehouse.spark, [], schema)]
    targets = {
        load.target: load.target_name
        for load in plan_loads(control_df)
        if load.target_name
    }
    for target, name in targets.items():
        table = target_table(warehouse, *target)
        if completed_loads := table.progress.get(_progress_key(run_id)):
            target_df = table.read()
            summaries.append(
                target_df.agg(
                    F.lit(name).alias("target_name"),
                    F.lit(len(completed_loads)).alias("loads"),
                    F.count("*").alias("row_count"),
                    F.count_distinct(target_df[0]).alias("distinct_ids"),
                )
            )
    return union_all(summaries)


def declared_sources(spark: SparkSession, source_dir: str) -> SourceResolver:
    """Return a resolver for the raw tables in ``source_dir`` that accepts any schema name."""

    def resolve(schema: str, table: str) -> DataFrame:
        if table not in LOADABLE_SOURCES:
            raise LookupError(f"There is no source {table!r} in {schema!r}.")
        return read_source(
            spark, source_dir, table, with_extras=SOURCES[table].open_ended
        )

    return resolve


def catalog_sources(spark: SparkSession) -> SourceResolver:
    """Return a resolver that looks up tables in the session catalog by quoted identifier."""

    def resolve(schema: str, table: str) -> DataFrame:
        return spark.table(quote_identifier(schema, table))

    return resolve


def bulk_load_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the loads listed in the control table without writing anything."""
    control_df = read_source(spark, source_dir, "metadata_table")
    return run_loads(control_df, declared_sources(spark, source_dir), Warehouse(spark))


def bulk_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Execute the control table's loads, or resume run ``run_id``, and report each result."""
    control_df = read_source(spark, source_dir, "metadata_table")
    resolver = declared_sources(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    return run_loads(control_df, resolver, warehouse, dry_run=False, run_id=run_id)


def bulk_load_into_catalog(
    spark: SparkSession, source_dir: str, dry_run: bool = True
) -> DataFrame:
    """Plan the loads into existing catalog tables, and execute them if ``dry_run`` is False."""
    control_df = read_source(spark, source_dir, "metadata_table")
    return append_to_catalog(
        control_df, declared_sources(spark, source_dir), dry_run=dry_run
    )


class _LoadRun:
    """Stages sources concurrently and commits them strictly in step order."""

    def __init__(
        self, resolver: SourceResolver, warehouse: Warehouse, run_id: str
    ) -> None:
        log.info("Loading as run %s.", run_id)
        self._resolve = resolver
        self._warehouse = warehouse
        self._key = _progress_key(run_id)
        self._layouts: dict[str, StructType] = {}
        self._failed_steps: list[int] = []

    def carry_out(self, loads: list[Load]) -> list[list[int]]:
        """Execute loads until one fails, returning ``[rows appended, target rows]`` per success."""
        copy_task = inheritable_thread_target(self._warehouse.spark)(self._copy)
        scheduled, row_counts, failure = [], [], None
        with ThreadPoolExecutor(CONCURRENT_COPIES) as pool:
            try:
                for load in loads:
                    table, df = self._prepare(load)
                    future = (
                        None if df is None else pool.submit(copy_task, load, table, df)
                    )
                    scheduled.append((load, table, future))
            except _LOAD_ERRORS as error:
                failure = error
            try:
                for load, table, future in scheduled:
                    if future:
                        self._commit(load, table, future.result())
                    row_counts.append(table.progress[self._key][load.label])
                    log.info(
                        "Step %d: %d rows appended, %d in the target.",
                        load.step,
                        *row_counts[-1],
                    )
            except _LOAD_ERRORS as error:
                failure = error
            finally:
                pool.shutdown(cancel_futures=True)
        if failure:
            log.error(
                "Step %d failed, so the run stops: %s", len(row_counts) + 1, failure
            )
        return row_counts

    def _prepare(self, load: Load) -> tuple[Table, DataFrame | None]:
        """Return the target and the source aligned to it (None if already loaded by this run)."""
        load.require_names()
        table = target_table(self._warehouse, *load.target)
        if load.label in table.progress.get(self._key, {}):
            return table, None
        df = self._resolve(*load.source)
        initial_schema = table.schema if table.exists() else df.schema
        return table, _align_to_target(
            df, self._layouts.setdefault(table.path, initial_schema)
        )

    def _copy(self, load: Load, table: Table, df: DataFrame) -> StagedWrite:
        if any(step < load.step for step in self._failed_steps):
            raise CancelledError
        try:
            return table.write_draft(df)
        except _LOAD_ERRORS:
            self._failed_steps.append(load.step)
            raise

    def _commit(self, load: Load, table: Table, staged: StagedWrite) -> None:
        appended_count = table.read_draft(staged).count()
        total_count = table.progress.get("row_count", 0) + appended_count
        completed_loads = table.progress.get(self._key, {}) | {
            load.label: [appended_count, total_count]
        }
        table.append(staged, row_count=total_count, **{self._key: completed_loads})


def _align_to_target(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Rename columns by position to match ``target_schema``, raising if the types differ."""
    actual, expected = (
        [f.dataType.simpleString() for f in s] for s in (df.schema, target_schema)
    )
    if actual != expected:
        raise ValueError(f"The source has the types {actual}, the target {expected}.")
    return df.toDF(*target_schema.names)


def _dry_run(control_df: DataFrame) -> DataFrame:
    plan_loads(control_df)
    plan_df = load_plan(control_df).select("step", "source_name", "target_name")
    return plan_df.withColumn("executed", F.lit(False))


def _build_load_report(
    spark: SparkSession, loads: list[Load], row_counts: list[list[int]]
) -> DataFrame:
    outcomes = chain(
        [("loaded", *counts) for counts in row_counts],
        [("failed", None, None)],
        repeat(("not_run", None, None)),
    )
    report = [
        (load.step, load.source_name, load.target_name, *outcome)
        for load, outcome in zip(loads, outcomes)
    ]
    plan_schema = "step int, source_name string, target_name string"
    schema = f"{plan_schema}, status string, rows_appended bigint, target_rows bigint"
    return create_local_df(spark, report, schema)


def _progress_key(run_id: str) -> str:
    return f"loads of run {run_id}"
