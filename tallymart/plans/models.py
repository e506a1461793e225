"""Define the warehouse's ten models and materialize them as tables and views."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import timestamp_literal
from tallymart.operators.calendar import date_spine
from tallymart.plans import marts, staging
from tallymart.plans.views import VIEW_QUERIES
from tallymart.quality.contracts import Contract, ContractError
from tallymart.session import SPARK_ERRORS
from tallymart.sinks.registry import quote_identifier, register_view
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import SOURCES, read_source, source_query

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A 'table' or 'view' built by calling ``define`` with its ``sources``, then its ``models``.

    A model without inputs receives the session instead. ``keys_from`` names the table that
    supplies the contract's not-null columns, so nulls are detected before any expensive join.
    ``dates_from`` names the model that is probed to determine a dated table's partitions.
    """

    materialized: str
    define: Callable[..., DataFrame]
    sources: tuple[str, ...] = ()
    models: tuple[str, ...] = ()
    contract: Contract | None = None
    keys_from: str | None = None
    stored_in: Callable[[Warehouse, str], Table] = Warehouse.table
    dates_from: str | None = None


@dataclass(frozen=True)
class BuildResult:
    """A build outcome: 'success' with a relation, 'error' with its cause, or 'skipped'.

    A model is skipped when an upstream model fails.
    """

    status: str
    relation: DataFrame | None = None
    error: Exception | None = None


def trigger_rows(spark: SparkSession, at: datetime | None = None) -> DataFrame:
    """Generate two order notifications timestamped ``at`` (default now) for freshness checks."""
    ids = spark.range(1, 3, numPartitions=1)
    return ids.select(
        F.col("id").cast("int"), timestamp_literal(at).alias("order_date")
    )


def unchanged(source: DataFrame) -> DataFrame:
    """Pass through every row and column of a source, including any added later."""
    return source.select("*")


# Topological order: each model comes after its dependencies.
MODELS = {
    "stg_customers": Model("view", staging.stage_customers, sources=("raw_customers",)),
    "stg_orders": Model("view", staging.stage_orders, sources=("raw_orders",)),
    "stg_payments": Model("view", staging.stage_payments, sources=("raw_payment",)),
    "dim_customers": Model(
        "view", marts.customer_dimension, models=("stg_customers", "stg_orders")
    ),
    "descendent": Model("view", unchanged, sources=("revenue",)),
    "downstream_orders": Model("view", unchanged, sources=("trigger_new_orders",)),
    "time_spine": Model("table", date_spine),
    "trigger_new_orders": Model("table", trigger_rows),
    "fct_orders": Model(
        "table",
        marts.order_facts,
        models=("stg_orders", "stg_payments"),
        stored_in=marts.fact_table,
        dates_from="stg_orders",
    ),
    "order_analytics": Model(
        "table",
        marts.report_from_marts,
        models=("fct_orders", "dim_customers", "stg_customers"),
        contract=marts.REPORT_CONTRACT,
        keys_from="fct_orders",
        stored_in=marts.report_table,
        dates_from="fct_orders",
    ),
}


def upstream_models(name: str) -> set[str]:
    """Return the models that a model depends on, directly or transitively."""
    parents = MODELS[name].models
    return set(parents).union(*map(upstream_models, parents))


def upstream_sources(name: str) -> set[str]:
    """Return the sources that a model depends on, directly or transitively."""
    return {
        source
        for model in {name, *upstream_models(name)}
        for source in MODELS[model].sources
    }


class Project:
    """Builds the models from one set of sources and stores their tables in a warehouse directory.

    If a catalog schema is passed or set in the session config, the models are also registered
    in it as persistent tables and views.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        catalog_schema: str | None = None,
    ) -> None:
        self.spark, self.source_dir = spark, source_dir
        self.warehouse = Warehouse(spark, output_dir, catalog_schema)

    def table(self, name: str) -> Table:
        """Return the warehouse table that stores a table model."""
        return MODELS[name].stored_in(self.warehouse, name)

    def define(self, name: str) -> DataFrame:
        """Return a model's query over its sources, upstream views and stored upstream tables."""
        model = MODELS[name]
        inputs = [
            read_source(
                self.spark,
                self.source_dir,
                source,
                with_extras=SOURCES[source].open_ended,
            )
            for source in model.sources
        ]
        inputs += [self.read(parent) for parent in model.models]
        return model.define(*(inputs or [self.spark]))

    def read(self, name: str) -> DataFrame:
        """Return the stored data of a table model, or the query of a view model."""
        if MODELS[name].materialized == "table":
            return self.table(name).read()
        return self.define(name)

    def build_model(self, name: str, *, quarantine: bool = False) -> DataFrame:
        """Build a model, register it as a temp view and return it.

        Tables are fully overwritten, and a failed build leaves the previous version intact.
        Rows that violate a contract fail the build unless ``quarantine`` is set. A model with
        the same name as a source gets no temp view, since it would shadow that source.
        """
        model = MODELS[name]
        probe = self.read(model.dates_from) if model.dates_from else None
        if model.contract and quarantine:
            flagged_df = self.define(name).withColumn("fit", model.contract.is_met())
            quarantine_table = model.stored_in(self.warehouse, f"{name}_quarantine")
            model.contract.publish_apart(
                flagged_df, self.table(name), quarantine_table, probe
            )
        elif model.contract:
            model.contract.require_filled(self.read(model.keys_from))
            model.contract.publish(self.define(name), self.table(name), probe)
        elif model.materialized == "table":
            self.table(name).replace(self.define(name), probe)
        elif self.warehouse.catalog_schema:
            self._register_view(name)
        df = self.read(name)
        if name not in SOURCES:
            df.createOrReplaceTempView(name)
        return df

    def build_upstream(self, name: str) -> Project:
        """Build all of a model's upstream models, raising the first error."""
        dependencies = upstream_models(name)
        for model in MODELS:
            if model in dependencies:
                self.build_model(model)
        return self

    def build(self, names: Collection[str] = tuple(MODELS)) -> dict[str, BuildResult]:
        """Build the named models. If one fails, only its downstream models are skipped."""
        if unknown := set(names) - set(MODELS):
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
        results: dict[str, BuildResult] = {}
        for name in (model for model in MODELS if model in names):
            failed = {model for model, result in results.items() if result.error}
            if failed & upstream_models(name):
                results[name] = BuildResult("skipped")
                continue
            try:
                results[name] = BuildResult("success", self.build_model(name))
                log.info("Built %s as a %s.", name, MODELS[name].materialized)
            except (ContractError, OSError, *SPARK_ERRORS) as error:
                results[name] = BuildResult("error", error=error)
                log.error("Could not build %s: %s", name, error)
        return results

    def _register_view(self, name: str) -> None:
        model = MODELS[name]
        schema = self.warehouse.catalog_schema
        inputs = {
            source: source_query(self.spark, self.source_dir, source)
            for source in model.sources
        }
        for parent in model.models:
            inputs[parent] = quote_identifier(schema, parent)
            if not self.spark.catalog.tableExists(inputs[parent]):
                self._register_view(parent)
        register_view(self.spark, schema, name, VIEW_QUERIES[name].format(**inputs))
