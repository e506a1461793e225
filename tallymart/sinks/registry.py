"""Register tables and views in the catalog so that any session or tool can query them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Ownership marker for relations registered by this library. Others are never overwritten.
_COMMENT = "Published by tallymart"


def quote_identifier(*parts: str) -> str:
    """Build a multipart SQL identifier, quoting and escaping each part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def register_table(
    spark: SparkSession, schema: str, name: str, columns: StructType, location: str
) -> None:
    """Register ``schema.name`` as an external Parquet table with exactly the given columns.

    An existing table is repointed to ``location`` atomically, or recreated if its columns changed.
    """
    table = _claim_relation_name(spark, schema, name)
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(table):
        if spark.table(table).schema.simpleString() == columns.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped_path}'")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns.toNullable().toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) COMMENT '{_COMMENT}' LOCATION '{escaped_path}'"
    )


def register_view(spark: SparkSession, schema: str, name: str, query: str) -> None:
    """Create or replace the permanent view ``schema.name`` from a SQL query."""
    view = _claim_relation_name(spark, schema, name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{_COMMENT}' AS {query}")


def _claim_relation_name(spark: SparkSession, schema: str, name: str) -> str:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}")
    relation = quote_identifier(schema, name)
    if spark.catalog.tableExists(relation):
        if spark.catalog.getTable(relation).description != _COMMENT:
            raise FileExistsError(
                f"{relation} exists, and was not published by this library."
            )
    return relation
