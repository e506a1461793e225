"""Audit the stored reporting table to detect corruption introduced after publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.plans.marts import REPORT_CONTRACT
from tallymart.plans.staging import ORDER_STATES, PAYMENT_METHODS
from tallymart.quality.declared import (
    accepted_values,
    not_null,
    positive_amount,
    run_checks,
)
from tallymart.sinks.warehouse import Warehouse

_STORED_RELATION = "stored_order_analytics"

STORED_STATE_CHECK = accepted_values(
    _STORED_RELATION, "state", ORDER_STATES, store_failures=True
)

AUDIT_CHECKS = (
    *not_null(_STORED_RELATION, *REPORT_CONTRACT.not_null),
    STORED_STATE_CHECK,
    accepted_values(_STORED_RELATION, "payment_method", PAYMENT_METHODS),
    positive_amount(_STORED_RELATION, "amount", per="order_id"),
)


def audit_report(report_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the five audit checks on the stored reporting table without modifying it.

    No sources are read. Returns each check's ``failures`` and ``status`` along with the table's
    ``row_count``. Overwrites a failures table in ``warehouse`` with any invalid order states.
    """
    results = run_checks({_STORED_RELATION: report_df}, AUDIT_CHECKS, warehouse)
    row_count = F.lit(report_df.count()).cast("bigint").alias("row_count")
    return results.select("check_name", "column_name", row_count, "failures", "status")
