"""Exact decimal arithmetic on money. All rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.columns import as_column

# Reporting rule: reported amounts are three times the dollar amount, with 16-digit precision.
REPORTING_FACTOR = 3
REPORTING_DIGITS = 16

TOTAL_TYPE = "decimal(26,2)"


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert integer cents to dollars. The result is exact for every 64-bit value."""
    return (as_column(cents).cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(
        "decimal(24,6)"
    )


def narrow(value: Column | str, decimal_type: str) -> Column:
    """Round to ``decimal_type`` and fail the job on overflow, with or without ANSI mode."""
    value = as_column(value)
    overflow = F.raise_error(
        F.concat(value.cast("string"), F.lit(f" overflows {decimal_type}"))
    )
    return F.coalesce(value.try_cast(decimal_type), F.when(value.isNotNull(), overflow))


def reported_amount(
    dollars: Column | str, decimals: int = 2, factor: int = REPORTING_FACTOR
) -> Column:
    """Apply the reporting rule: multiply by ``factor``, then round once to ``decimals`` places."""
    return narrow(
        as_column(dollars) * factor, f"decimal({REPORTING_DIGITS},{decimals})"
    )


def total(dollars: Column | str) -> Column:
    """Return an aggregate that sums the non-null amounts, or gives 0 if there are none."""
    return amount_or_zero(F.sum(dollars))


def amount_or_zero(dollars: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(as_column(dollars), F.lit(0)).cast(TOTAL_TYPE)


def mean_in_cents(amount_sum: Column | str, count: Column | str) -> Column:
    """Return the mean from a sum and a count, rounded to cents, or null if the count is 0.

    ``avg`` first rounds to six decimal places, and that double rounding can shift the result by a
    cent. This division keeps twenty, which is enough for any realistic count.
    """
    return F.try_divide(as_column(amount_sum).cast("decimal(20,2)"), count).cast(
        "decimal(10,2)"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is null or 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
