"""Tests for money, key, date and address column expressions."""

import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymart.functions.addresses import address_stages, standardize_address
from tallymart.functions.dates import timestamp_literal, seconds_between
from tallymart.functions.keys import surrogate_key
from tallymart.functions.money import cents_to_dollars, mean_in_cents, reported_amount
from tallymart.operators.calendar import date_spine
from tallymart.session import SPARK_ERRORS, settings, create_local_df
from tests.support import collect_tuples

# Synthetic addresses mapped to their expected standardized form.
STANDARDIZED_ADDRESSES = {
    "12 Main St": "12 main street",
    "12 Main St.": "12 main street",
    "5 Park AVE.": "5 park avenue",
    "9 Oak Dr., Apt 2": "9 oak drive, apt 2",
    " 3  Elm Ln ": " 3  elm lane ",
    "1st Street.": "1st street",
    "St. Paul St": "street paul street",
    "st st,st_": "street street,st_",
    "40 West.": "40 westreet",
    "21st. Ave": "21street avenue",
    "2 Lincoln.": "2 lincolane",
    "8 Stone Rd.": "8 stone rd.",
    "Stéphane St": "stéphane street",
    "ÉST ST": "ést street",
    "𠮷st st𠮷 😀st": "𠮷st st𠮷 😀street",
    "": "",
    None: None,
}


def evaluate(spark, *expressions):
    return collect_tuples(spark.range(1).select(*expressions))[0]


def test_addresses_are_standardized(spark):
    addresses_df = create_local_df(
        spark, [(address,) for address in STANDARDIZED_ADDRESSES], "address string"
    )
    result_df = addresses_df.select(
        "address", standardize_address("address").alias("standard")
    )
    assert dict(collect_tuples(result_df)) == STANDARDIZED_ADDRESSES


def test_each_address_stage_makes_one_replacement(spark):
    stages = evaluate(spark, *address_stages(F.lit("East. St.")).values())
    assert stages[:4] == (
        "east. st.",
        "east. street.",
        "eastreet street.",
        "eastreet street",
    )
    assert set(stages[4:]) == {"eastreet street"} and len(stages) == 13


def test_cents_to_dollars_preserves_precision(spark):
    amounts = [cents_to_dollars(F.lit(cents)) for cents in (2**63 - 1, -1, None)]
    assert evaluate(spark, *amounts) == (
        Decimal("92233720368547758.07"),
        Decimal("-0.01"),
        None,
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_reported_amount_triples_and_rounds_half_away_from_zero(spark, sign):
    amounts = [
        reported_amount(F.lit(sign * Decimal("1.50")), decimals)
        for decimals in (2, 1, 0)
    ]
    assert evaluate(spark, *amounts) == (
        sign * Decimal("4.50"),
        sign * Decimal("4.5"),
        sign * 5,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reported_amount_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SPARK_ERRORS, match="overflows"):
            spark.range(1).select(reported_amount(F.lit(Decimal(10**14)))).collect()


def test_mean_just_below_half_a_cent_rounds_down(spark):
    mean = mean_in_cents(F.lit(Decimal("499.99")), F.lit(100_000).cast("bigint"))
    assert evaluate(spark, mean, mean_in_cents(F.lit(None), F.lit(0))) == (
        Decimal("0.00"),
        None,
    )


def test_surrogate_keys_distinguish_null_from_empty_string(spark):
    keys = [surrogate_key(F.lit("Zoé"), F.lit(last_name)) for last_name in (None, "")]
    expected = [
        hashlib.md5(text.encode()).hexdigest() for text in ("Zoé-<null>", "Zoé-")
    ]
    assert list(evaluate(spark, *keys)) == expected


def test_timestamp_functions_ignore_session_time_zone(spark):
    aware_start = datetime(2023, 3, 12, 3, 0, 0, 500_000, timezone(timedelta(hours=2)))
    start = timestamp_literal(aware_start)
    end = timestamp_literal(datetime(2023, 3, 12, 4))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        durations = evaluate(
            spark, seconds_between(start, end), seconds_between(end, start)
        )
    assert durations == (3 * 3600 - 1, 1 - 3 * 3600)


def test_date_spine_contains_each_day_once(spark):
    days = [day for (day,) in collect_tuples(date_spine(spark))]
    assert (len(set(days)), days[0], days[-1]) == (
        9862,
        date(2000, 1, 1),
        date(2026, 12, 31),
    )
    assert date_spine(spark, date(2000, 2, 28), date(2000, 3, 1)).count() == 3
    assert date_spine(spark, date(2000, 3, 1), date(2000, 2, 1)).isEmpty()
