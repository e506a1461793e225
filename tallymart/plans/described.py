"""Publish all models to a catalog schema and profile them from a separate session."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.plans.models import MODELS, Project
from tallymart.session import run_in_parallel, create_local_df
from tallymart.sinks.registry import quote_identifier

_DESCRIPTION_SCHEMA = (
    "model string, column_name string, materialized string, data_type string, "
    "row_count bigint, null_count bigint"
)


def publish_models(project: Project) -> None:
    """Build every model, raising the first error. Rows that violate a contract are quarantined."""
    for name in MODELS:
        project.build_model(name, quarantine=True)


def describe_relations(
    spark: SparkSession, schema: str, names: Iterable[str]
) -> DataFrame:
    """Profile every column of each relation, resolving its catalog name in a new session."""
    reader_session = spark.newSession()

    def describe_relation(name: str) -> list[tuple]:
        df = reader_session.table(quote_identifier(schema, name))
        is_view = (
            reader_session.catalog.getTable(quote_identifier(schema, name)).tableType
            == "VIEW"
        )
        row_count, *non_null_counts = df.agg(
            F.count("*"), *[F.count(quote_identifier(c)) for c in df.columns]
        ).head()
        return [
            (
                name,
                column,
                "view" if is_view else "table",
                dtype,
                row_count,
                row_count - non_null_count,
            )
            for (column, dtype), non_null_count in zip(
                df.dtypes, non_null_counts, strict=True
            )
        ]

    profiles = run_in_parallel(
        reader_session, [partial(describe_relation, name) for name in names]
    )
    return create_local_df(
        spark, [row for rows in profiles for row in rows], _DESCRIPTION_SCHEMA
    )


def warehouse_catalog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    catalog_schema: str = "marts",
    publications: int = 2,
) -> DataFrame:
    """Publish all models to ``catalog_schema`` and profile their columns through the catalog.

    By default the models are published twice, to show that republishing leaves no stale rows.
    """
    project = Project(spark, source_dir, output_dir, catalog_schema)
    for _ in range(publications):
        publish_models(project)
    return describe_relations(spark, catalog_schema, MODELS)
