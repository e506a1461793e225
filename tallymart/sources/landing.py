"""Ingest landed payment lines with strict JSON parsing, quarantining invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.operators.joins import lookup_join
from tallymart.operators.rows import union_all
from tallymart.operators.sizes import spread
from tallymart.scratch import materialize
from tallymart.session import settings
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import SOURCES, read_source

# JSON objects may have duplicate keys, and the last value wins. Spark requires opting in to this.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TEXT_FORMATS = {
    "date": rf"\A{_ISO_DATE}\z",
    "timestamp_ntz": rf"\A{_ISO_DATE}T\d\d:\d\d:\d\d\z",
}
_US_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"


def parse_lines(
    lines_df: DataFrame, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``payload`` as a single JSON object with the fields of ``schema``.

    Adds those fields and a ``reason`` column, which holds the validation errors or null for a valid
    line. ``from_json`` would coerce numbers to strings and parse dates leniently, so fields are
    read as variants, which preserve their JSON type. Extra fields are ignored.
    """
    dtypes = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema).fields
    }
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload
    # in an array that must end with the payload's hash as a sentinel.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("_json", "$[1]", "bigint") == sentinel
    is_object = is_single_value & F.col("payload").rlike(r"\A\s*\{")
    fields = {
        name: F.try_variant_get("_json", f"$[0].{name}", "variant") for name in dtypes
    }
    typed_df = (
        lines_df.withColumn("_json", F.try_parse_json(wrapped))
        .withColumns({"_is_object": is_object, **fields})
        .withColumns({f"_type_{name}": F.schema_of_variant(name) for name in dtypes})
        .withColumns(
            {
                name: _decode(name, f"_type_{name}", dtype)
                for name, dtype in dtypes.items()
            }
        )
    )

    errors = []
    for name, dtype in dtypes.items():
        is_null = F.col(name).isNull()
        error = F.when(
            is_null & (F.col(f"_type_{name}") != "VOID"), f"{name} is not a {dtype}"
        )
        if name in required:
            error = error.when(is_null, f"{name} is missing")
        errors.append(error)
    error_message = F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    reason = F.when(F.col("_is_object"), error_message).otherwise("not a JSON object")
    return typed_df.select(*lines_df.columns, *dtypes, reason.alias("reason"))


def ingest_payment_lines(
    lines_df: DataFrame, payments: Table, quarantine: Table
) -> None:
    """Append valid lines from new files to ``payments`` and invalid ones to ``quarantine``.

    Each table skips files it already has rows from, so ingestion is idempotent even if the job is
    interrupted between the two commits.
    """
    source = SOURCES["raw_payment"]
    is_valid = F.col("reason").isNull()
    # The payments table is committed last, so any file it contains is fully ingested.
    new_lines_df = spread(_skip_loaded_files(lines_df, payments))
    with settings(lines_df.sparkSession, {ALLOW_DUPLICATE_KEYS_SETTING: "true"}):
        parsed_df = parse_lines(new_lines_df, source.schema, required=["id"])
        flagged_df = parsed_df.withColumns(
            {"fit": is_valid, "payload": F.when(~is_valid, F.col("payload"))}
        )
        staged_valid, staged_invalid = payments.write_apart(flagged_df, quarantine)
    rejected = staged_invalid.select(*lines_df.columns, "reason")
    if quarantine.exists():
        rejected = _skip_loaded_files(quarantine.read_draft(rejected), quarantine)
    quarantine.append(rejected)
    payments.append(staged_valid.select("line_id", "file_name", *source.columns))


def payment_landing_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed lines, then read the tables back to report whether each was accepted."""
    warehouse = Warehouse(spark, output_dir)
    payments = warehouse.table("landed_payments")
    quarantine = warehouse.table("landed_payments_quarantine")
    ingest_payment_lines(
        read_source(spark, source_dir, "payment_landing"), payments, quarantine
    )
    accepted_df = payments.read().drop("file_name")
    return union_all(
        [
            quarantine.read().select("line_id", F.lit(False).alias("accepted")),
            accepted_df.withColumn("accepted", F.lit(True)),
        ]
    )


def _decode(variant_col: str, json_type_col: str, dtype: str) -> Column:
    """Cast a variant column to ``dtype``, returning null if its JSON type or format is invalid."""
    if dtype == "bigint":
        return F.when(
            F.col(json_type_col) == "BIGINT", F.col(variant_col).try_cast("bigint")
        )
    text = F.when(
        F.col(json_type_col) == "STRING", F.col(variant_col).try_cast("string")
    )
    if dtype == "string":
        return text
    if dtype == "date":
        text = F.regexp_replace(text, _US_DATE, "$3-$1-$2")
    return F.regexp_extract(text, _TEXT_FORMATS[dtype], 0).try_cast(dtype)


def _skip_loaded_files(lines_df: DataFrame, table: Table) -> DataFrame:
    if not table.exists():
        return lines_df
    loaded_files_df = materialize(table.read().select("file_name").distinct())
    return lookup_join(lines_df, loaded_files_df, "file_name", "left_anti").select(
        *lines_df.columns
    )
