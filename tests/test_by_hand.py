"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallymart.analytics import charges, customers, daily, ledger, monthly
from tallymart.identity.addresses import customer_address_history
from tallymart.quality import feeds, suite
from tallymart.sinks.warehouse import Warehouse
from tests.support import to_multiset, collect_tuples, write_sources

DEC_30, DEC_31, JAN_1, JAN_2 = (
    date(2026, 12, 30) + timedelta(days) for days in range(4)
)


def at(day, hour=12):
    return datetime(day.year, day.month, day.day, hour)


def make_payment(payment_id, order_id, dollars, day, state="completed"):
    return (payment_id, order_id, "coupon", state, dollars * 100, day, at(day))


def make_transaction(
    transaction_id, order_id, dollars, day, loaded_at=None, is_deleted=False
):
    return (
        transaction_id,
        order_id,
        day,
        "web",
        Decimal(dollars),
        is_deleted,
        loaded_at,
    )


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """Write Ann's $10 and $5 orders and Cy's returned $20 order. Reports triple these amounts."""
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[(1, "Ann", "B."), (2, "Cy", None)],
        raw_orders=[
            (10, 1, DEC_30, "completed", at(DEC_30)),
            (11, 1, JAN_2, "placed", at(JAN_2)),
            (12, 2, JAN_2, "returned", at(JAN_2)),
        ],
        raw_payment=[
            make_payment(1, 10, 10, DEC_31),
            make_payment(2, 11, 5, JAN_2),
            make_payment(3, 12, 20, JAN_2),
        ],
    )


def test_daily_series_extend_beyond_default_date_range(spark, shop_dir):
    def collect_series(job):
        return sorted(collect_tuples(job(spark, shop_dir, first=DEC_30, last=JAN_2)))

    assert collect_series(daily.daily_orders) == [
        (DEC_30, 1, 1, 0, 30),
        (DEC_31, 0, 0, 0, 0),
        (JAN_1, 0, 0, 0, 0),
        (JAN_2, 2, 2, 1, 75),
    ]
    assert collect_series(daily.cumulative_revenue) == [
        (DEC_30, 0, 0, 0, 0, 0, None),
        (DEC_31, 30, 30, 30, 30, 30, None),
        (JAN_1, 0, 30, 30, 0, 30, None),
        (JAN_2, 75, 105, 105, 75, 105, None),
    ]
    expected_active = [
        (DEC_30, 1, 1, 1),
        (DEC_31, 0, 1, 1),
        (JAN_1, 0, 1, 1),
        (JAN_2, 2, 2, 2),
    ]
    assert collect_series(daily.active_customers_rolling) == expected_active


def test_order_state_is_carried_forward_from_load_date(spark, shop_dir):
    expected = [(day, "completed", 1) for day in (DEC_30, DEC_31, JAN_1, JAN_2)]
    expected += [(JAN_2, "placed", 1), (JAN_2, "returned", 1)]
    assert to_multiset(
        daily.orders_by_state_daily(spark, shop_dir, today=JAN_2)
    ) == to_multiset(expected)


def test_monthly_reports(spark, shop_dir):
    december = date(2026, 12, 1)
    expected = {
        monthly.return_analysis: [
            (december, "coupon", 1, 0, 0, 0.0, 0),
            (JAN_1, "coupon", 2, 1, 0, 0.5, 60),
        ],
        monthly.new_vs_returning_monthly: [
            (december, 1, 0, 30, 0, None),
            (JAN_1, 1, 1, 60, 15, 1.5),
        ],
        monthly.top_customers_monthly: [
            (december, 1, 1, 30, 1.0),
            (JAN_1, 1, 2, 60, 0.8),
            (JAN_1, 2, 1, 15, 0.2),
        ],
        customers.customer_cohort_retention: [
            (december, 0, 1, 1, 1.0),
            (december, 1, 1, 1, 1.0),
            (JAN_1, 0, 1, 1, 1.0),
        ],
    }
    for job, rows in expected.items():
        assert to_multiset(job(spark, shop_dir)) == to_multiset(rows), job.__name__


def test_cube_grand_total_counts_distinct_customers(spark, shop_dir):
    monthly_and_grand_totals = monthly.order_metrics_cube(spark, shop_dir).filter(
        "rolled_up IN (3, 7)"
    )
    assert to_multiset(
        monthly_and_grand_totals.drop("state", "payment_method")
    ) == to_multiset(
        [
            (3, date(2026, 12, 1), 1, 1, 1, 30),
            (3, JAN_1, 2, 2, 2, 75),
            (7, None, 3, 3, 2, 105),
        ]
    )


def test_stores_failing_rows_for_each_check(spark, shop_dir, tmp_path):
    results = suite.dq_store_failures(spark, shop_dir, str(tmp_path)).filter(
        "status <> 'pass'"
    )
    expected_failures = [
        (f"{prefix}_customers", "not_null", "last_name", 1, "fail")
        for prefix in ("stg", "dim")
    ]
    assert to_multiset(results) == to_multiset(expected_failures)
    failures_table = Warehouse(spark, str(tmp_path)).table(
        "failures/dim_customers_last_name_not_null"
    )
    assert collect_tuples(failures_table.read()) == [
        ("last_name", 2, "Cy", None, JAN_2, JAN_2, 1)
    ]


def test_payments_settle_oldest_receivables_first(spark, tmp_path):
    last_january = date(2023, 1, 10)
    december = date(2023, 12, 15)
    yesterday = date(2024, 1, 30)
    source_dir = write_sources(
        tmp_path,
        revenue=[
            make_transaction(1, 1, 100, last_january),
            make_transaction(2, 1, 50, yesterday),
            make_transaction(3, 2, 80, last_january),
            make_transaction(4, 2, 40, december),
            make_transaction(5, 2, -30, yesterday),
            make_transaction(6, 3, 7, None),
        ],
        raw_payment=[
            make_payment(1, 1, 100, last_january),
            make_payment(2, 2, 60, december),
            make_payment(3, 3, 7, last_january, "failed"),
        ],
    )
    expected_current = [("0-30", 1, 0, 50), ("31-60", 1, 0, 30), ("undated", 1, 1, 7)]
    assert to_multiset(ledger.receivables_aging(spark, source_dir)) == to_multiset(
        expected_current
    )
    june_aging = ledger.receivables_aging(spark, source_dir, today=date(2023, 6, 1))
    assert to_multiset(june_aging) == to_multiset(
        [("older", 1, 1, 80), ("undated", 1, 1, 7)]
    )


def test_corrections_and_deletions_restate_monthly_revenue(spark, tmp_path):
    january, february, march = (date(2023, month, 1) for month in (1, 2, 3))
    revenue = [
        make_transaction(1, 1, 100, january, at(january)),
        make_transaction(2, 2, 20, january, at(january)),
        make_transaction(1, 1, 90, january, at(february)),
        make_transaction(2, 2, 20, january, at(march), is_deleted=True),
    ]
    assert to_multiset(
        ledger.revenue_restatements(spark, write_sources(tmp_path, revenue=revenue))
    ) == to_multiset(
        [
            (january, january, 120, 120),
            (january, february, -10, 110),
            (january, march, -20, 90),
        ]
    )


def test_refund_overrun_is_reported_even_if_later_charge_offsets_it(spark, tmp_path):
    dated_amounts = [(10, DEC_30), (-15, DEC_31), (20, JAN_1), (-15, JAN_1)]
    payments = [
        make_payment(payment_id, 1, *dated_amount)
        for payment_id, dated_amount in enumerate(dated_amounts)
    ]
    overruns = charges.refund_overruns(
        spark, write_sources(tmp_path, raw_payment=payments)
    )
    assert collect_tuples(overruns) == [(1, 1, DEC_31, -15, -5)]


def test_address_history_starts_new_period_only_on_real_address_change(spark, tmp_path):
    raw_addresses = [
        "12 Hovjoria St, Apt 3, Elm 40100",
        "12 Hovjooria Street, Apt 3, Elm 40100",
        "   ",
        "12  Hov jooria St. Apt 3, Elm 401 00",
        "12 Hovjoria St, Apt 4, Elm 40100",
        "12 Hovjoria St, Apt 4b, Elm 40100",
        "12 Kalmavet St, Apt 4b, Elm 40100",
    ]
    addresses = [
        (hour, 1, address, at(JAN_1, hour))
        for hour, address in enumerate(raw_addresses)
    ]
    periods = customer_address_history(
        spark, write_sources(tmp_path, addresses=addresses)
    )
    assert sorted(collect_tuples(periods)) == [
        (1, at(JAN_1, 0), at(JAN_1, 4), "12 hovjoria street, apt 3, elm 40100"),
        (1, at(JAN_1, 4), at(JAN_1, 5), "12 hovjoria street, apt 4, elm 40100"),
        (1, at(JAN_1, 5), at(JAN_1, 6), "12 hovjoria street, apt 4b, elm 40100"),
        (1, at(JAN_1, 6), None, "12 kalmavet street, apt 4b, elm 40100"),
    ]


def test_order_notice_gaps_and_state_transitions(spark, tmp_path):
    states = ["placed", "placed", "shipped", "placed", "lost"]
    source_dir = write_sources(
        tmp_path,
        raw_orders=[
            (1, 1, JAN_1, state, at(JAN_1, hour + 1))
            for hour, state in enumerate(states)
        ]
        + [(2, 1, JAN_2, "placed", at(JAN_1, 2))],
        trigger_new_orders=[(order_id, at(JAN_1, 0)) for order_id in (1, 2, 3)],
    )
    gaps = feeds.order_notice_gaps(spark, source_dir).select(
        "order_id", "status", "lag_seconds"
    )
    assert to_multiset(gaps) == to_multiset(
        [(1, "loaded", 3600), (2, "other_date", 7200), (3, "missing", None)]
    )
    assert to_multiset(feeds.order_state_transitions(spark, source_dir)) == to_multiset(
        [
            ("placed", "shipped", 1, 7200.0, 7200, "forward"),
            ("shipped", "placed", 1, 3600.0, 3600, "backward"),
            ("placed", "lost", 1, 3600.0, 3600, "unlisted"),
        ]
    )


def test_detects_drift_in_daily_state_distribution(spark, tmp_path):
    # 60 of the 400 rows have state "lost", all on one day: 15% overall and 60% on that day.
    days = [DEC_30, DEC_31, JAN_1, JAN_2]
    orders = [
        (n, 1, None, "lost" if n < 60 else "placed", at(days[n // 100]))
        for n in range(400)
    ]
    result = feeds.source_drift(spark, write_sources(tmp_path, raw_orders=orders))
    normal_days = [(day, 100, 0.15, "placed", "normal") for day in days[1:]]
    expected = [(DEC_30, 100, 0.45, "lost", "drifted"), *normal_days]
    assert to_multiset(result.drop("source_name", "column_name")) == to_multiset(
        expected
    )
