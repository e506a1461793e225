"""Jobs that build one model, all models, or those whose sources have new rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import defaults
from tallymart.functions.dates import timestamp_literal
from tallymart.operators.rows import union_all
from tallymart.plans.models import MODELS, Project, upstream_sources
from tallymart.quality.contracts import ContractError
from tallymart.session import run_in_parallel, create_local_df
from tallymart.sources.catalog import SOURCES, read_source

_WATERMARK_SCHEMA = "source_name string, newest_load timestamp_ntz"


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customers staging view, with a name-based surrogate key."""
    return Project(spark, source_dir).build_model("stg_customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the orders staging view."""
    return Project(spark, source_dir).build_model("stg_orders")


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payments staging view, with dollar amounts and the coupon discount rate."""
    return Project(spark, source_dir).build_model("stg_payments")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension view, with order dates and counts."""
    return Project(spark, source_dir).build_model("dim_customers")


def revenue_passthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build ``descendent``, a passthrough view of the revenue source."""
    return Project(spark, source_dir).build_model("descendent")


def downstream_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a passthrough view of the new-order notifications source."""
    return Project(spark, source_dir).build_model("downstream_orders")


def fct_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact table of orders joined to payments, and read it back."""
    return Project(spark, source_dir, output_dir).build_model("fct_orders")


def order_analytics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the upstream views and fact table, and return the report rows derived from them.

    The contract is not enforced here, so the result may contain null keys.
    """
    project = Project(spark, source_dir, output_dir)
    return project.build_upstream("order_analytics").define("order_analytics")


def build_all_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    models: Collection[str] = tuple(MODELS),
) -> DataFrame:
    """Build the models and return the build status and row count of each."""
    results = Project(spark, source_dir, output_dir).build(models)
    built = {name: r.relation for name, r in results.items() if r.status == "success"}
    counts = dict(
        zip(built, run_in_parallel(spark, [df.count for df in built.values()]))
    )
    report = [
        (name, MODELS[name].materialized, result.status, counts.get(name))
        for name, result in results.items()
    ]
    schema = "model string, materialized string, status string, row_count bigint"
    return create_local_df(spark, report, schema)


def rebuild_fresher_sources(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    previous_check: datetime | None = defaults.PREVIOUS_CHECK,
) -> DataFrame:
    """Rebuild the models downstream of sources that were loaded since the last run.

    Each source's watermark is stored in ``source_load_marks``. The first run uses
    ``previous_check`` as the watermark; if it is None, every row with a load time is new.
    Returns one row per model that depends on a source: whether it was selected, and the new
    row count and latest load time across its upstream sources.
    """
    return rebuild_fresher(spark, source_dir, output_dir, previous_check).drop("status")


def rebuild_fresher(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    previous_check: datetime | None = defaults.PREVIOUS_CHECK,
) -> DataFrame:
    """Rebuild models with new source rows, and include each build's ``status`` in the report."""
    project = Project(spark, source_dir, output_dir)
    sources_by_model = {
        model: [
            source for source in upstream_sources(model) if SOURCES[source].load_time
        ]
        for model in MODELS
        if upstream_sources(model)
    }
    watermark_table = project.warehouse.table("source_load_marks")
    watermarks = {
        source: previous_check
        for sources in sources_by_model.values()
        for source in sources
    }
    if watermark_table.exists():
        watermarks |= dict(watermark_table.read().collect())
    loads = {
        row.source_name: row
        for row in _summarise_new_loads(spark, source_dir, watermarks).collect()
    }

    report = []
    for model, sources in sources_by_model.items():
        new_rows = sum(loads[source].new_rows for source in sources)
        latest_load = max(
            filter(None, (loads[source].newest_load for source in sources)),
            default=None,
        )
        report.append((model, new_rows > 0, new_rows, latest_load))

    results = project.build([model for model, selected, *_ in report if selected])
    # Advance the watermarks despite contract violations, which would recur on the same rows.
    # Any other failure leaves them unchanged so that the next run retries.
    if all(isinstance(r.error, ContractError) for r in results.values() if r.error):
        new_watermarks = [(source, load.newest_load) for source, load in loads.items()]
        watermark_table.replace(
            create_local_df(spark, new_watermarks, _WATERMARK_SCHEMA)
        )
    schema = "model string, selected boolean, new_source_rows bigint, newest_load timestamp_ntz"
    statuses = {model: result.status for model, result in results.items()}
    report = [(*row, statuses.get(row[0])) for row in report]
    return create_local_df(spark, report, f"{schema}, status string")


def _summarise_new_loads(
    spark: SparkSession, source_dir: str, watermarks: Mapping[str, datetime | None]
) -> DataFrame:
    """Return each source's latest load time and the number of rows loaded after its watermark."""

    def summarise_source(source: str) -> DataFrame:
        loaded_at = F.col(SOURCES[source].load_time)
        is_new = (
            loaded_at > timestamp_literal(watermarks[source])
            if watermarks[source]
            else loaded_at.isNotNull()
        )
        return read_source(spark, source_dir, source).agg(
            F.lit(source).alias("source_name"),
            F.count_if(is_new).alias("new_rows"),
            F.max(loaded_at).alias("newest_load"),
        )

    return union_all(map(summarise_source, watermarks))
