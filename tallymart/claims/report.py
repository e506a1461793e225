"""Plain-text claims report with one nine-line record per claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.claims.statistics import claim_provider_stats
from tallymart.sinks.exports import export_text
from tallymart.sinks.warehouse import Warehouse

# Label-to-column mapping in output order, followed by the separator line that ends each record.
REPORT_LINES = {
    "Patient ID": "patient_id",
    "Patient Name": "patient_name",
    "Provider Name": "provider_name",
    "Specialty": "specialty",
    "Claim Amount": "claim_amount",
    "Total Claim Amount for Provider": "total_claim_amount",
    "Average Claim Amount for Provider": "avg_claim_amount",
    "Claim Count for Provider": "claim_count",
}
RECORD_END = "-" * 29


def format_records(claims: DataFrame) -> DataFrame:
    """Format each claim and its statistics as a ``report`` string. Nulls print only the label."""
    lines = [
        F.concat_ws("", F.lit(f"{label}: "), F.col(column).cast("string"))
        for label, column in REPORT_LINES.items()
    ]
    return claims.select(F.concat_ws("\n", *lines, F.lit(RECORD_END)).alias("report"))


def claim_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the report as text files under ``claim_report`` and return its records."""
    records = format_records(claim_provider_stats(spark, source_dir))
    export_text(records, Warehouse(spark, output_dir).path("claim_report"))
    return records
