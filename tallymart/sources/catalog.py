"""Raw source definitions: schemas, load timestamps, freshness thresholds and locations."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.sinks.registry import quote_identifier

BATCH_BYTES_SETTING = "spark.tallymart.streamBatchBytes"

# Identifies a specific version of a file. Spark evaluates it once per file, before opening any.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class Source:
    """A raw source table. No column is assumed to be unique or non-null.

    An ``open_ended`` source may gain columns, which are passed through by the models that copy it.
    """

    schema: str
    load_time: str | None = None
    warn_after: timedelta | None = None
    business_date: str | None = None
    open_ended: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return StructType.fromDDL(self.schema).names


_CLAIM_SCHEMA = (
    "claim_id bigint, patient_id bigint, provider_id bigint, claim_amount decimal(10,2), "
    "loaded_at timestamp_ntz"
)

SOURCES = {
    "raw_customers": Source("id bigint, first_name string, last_name string"),
    "raw_orders": Source(
        "id bigint, user_id bigint, order_date date, state string, _etl_loaded_at timestamp_ntz",
        load_time="_etl_loaded_at",
        warn_after=timedelta(days=10000),
        business_date="order_date",
    ),
    "raw_payment": Source(
        "id bigint, order_id bigint, payment_method string, state string, amount bigint, "
        "created date, _batched_at timestamp_ntz",
        load_time="_batched_at",
        warn_after=timedelta(days=10000),
        business_date="created",
    ),
    "revenue": Source(
        "revenue_id bigint, order_id bigint, revenue_date date, channel string, "
        "amount decimal(12,2), is_deleted boolean, load_timestamp timestamp_ntz",
        load_time="load_timestamp",
        warn_after=timedelta(hours=6),
        business_date="revenue_date",
        open_ended=True,
    ),
    "trigger_new_orders": Source(
        "id bigint, order_date timestamp_ntz",
        load_time="order_date",
        warn_after=timedelta(hours=6),
        open_ended=True,
    ),
    "payment_landing": Source("line_id bigint, file_name string, payload string"),
    "addresses": Source(
        "id bigint, customer_id bigint, address string, updated_at timestamp_ntz"
    ),
    "patients": Source("patient_id bigint, patient_name string"),
    "providers": Source("provider_id bigint, provider_name string, specialty string"),
    "claims": Source(_CLAIM_SCHEMA, load_time="loaded_at"),
    "portal_claims": Source(_CLAIM_SCHEMA, load_time="loaded_at"),
    "app_accounts": Source(
        "id bigint, first_name string, last_name string, address string, opened_at timestamp_ntz"
    ),
    "metadata_table": Source(
        "source_table string, source_schema string, target_table string, target_schema string"
    ),
}


def read_source(
    spark: SparkSession, source_dir: str, name: str, *, with_extras: bool = False
) -> DataFrame:
    """Read a source by logical name with its declared schema, optionally keeping extra columns.

    The default location is ``<source_dir>/<name>.parquet``. Override it with a catalog table in
    ``spark.tallymart.source.<name>.table`` or a path in ``spark.tallymart.source.<name>.path``.
    """
    table, path = _locate(spark, source_dir, name)
    schema = StructType.fromDDL(SOURCES[name].schema)
    if with_extras:
        source_df = (
            spark.table(table) if table else spark.read.parquet(path, mergeSchema=True)
        )
        fields = {field.name.lower(): field for field in [*source_df.schema, *schema]}
        schema = StructType(list(fields.values()))
    if table:
        return spark.table(table).to(schema)
    # Partition discovery adds partition columns even if the schema does not declare them.
    return spark.read.schema(schema).parquet(path).to(schema)


def source_query(spark: SparkSession, source_dir: str, name: str) -> str:
    """Build a session-independent SQL subquery over a source, for use in view definitions."""
    table, path = _locate(spark, source_dir, name)
    columns = read_source(
        spark, source_dir, name, with_extras=SOURCES[name].open_ended
    ).dtypes
    select_list = ", ".join(
        f"CAST({quote_identifier(c)} AS {dtype}) AS {quote_identifier(c)}"
        for c, dtype in columns
    )
    return f"(SELECT {select_list} FROM {table or quote_identifier('parquet', path)})"


def source_files(spark: SparkSession, source_dir: str, name: str) -> list[int] | None:
    """Return a source's file ids, or None for a view or a table that is not file-based."""
    table, _ = _locate(spark, source_dir, name)
    if table:
        spark.catalog.refreshTable(table)
    files = read_source(spark, source_dir, name).inputFiles()
    if table and not (
        files and spark.catalog.getTable(table).tableType in ("MANAGED", "EXTERNAL")
    ):
        return None
    if not files:
        return []
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file)) for file in files
    ]
    file_ids_df = spark.read.load(escaped_paths, "binaryFile").selectExpr(_FILE_ID)
    return sorted(file_id for (file_id,) in file_ids_df.collect())


def is_from_files(file_ids: Collection[int]) -> Column:
    """Return a predicate matching rows from the given files. Other files are pruned unopened."""
    id_list = ", ".join(f"{file_id}L" for file_id in file_ids)
    return F.expr(f"{_FILE_ID} IN ({id_list})") if file_ids else F.lit(False)


def stream_source(
    spark: SparkSession, input_dir: str, name: str, rate_limited: bool = True
) -> DataFrame:
    """Read a source as a stream of the Parquet files that arrive under ``<input_dir>/<name>``.

    If ``rate_limited``, each micro-batch is capped at ``spark.tallymart.streamBatchBytes``.
    """
    # By default Spark skips files more than a week older than the latest one it has seen.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if rate_limited:
        options["maxBytesPerTrigger"] = spark.conf.get(BATCH_BYTES_SETTING, str(2**40))
    return spark.readStream.load(
        f"{input_dir}/{name}", "parquet", SOURCES[name].schema, **options
    )


def _locate(spark: SparkSession, source_dir: str, name: str) -> tuple[str | None, str]:
    """Return a source's configured catalog table, if any, and its fallback path."""
    table = spark.conf.get(f"spark.tallymart.source.{name}.table", None)
    path = spark.conf.get(
        f"spark.tallymart.source.{name}.path", f"{source_dir}/{name}.parquet"
    )
    return table, path
