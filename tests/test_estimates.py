"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallymart.analytics.estimates import (
    approx_active_customers,
    approx_payment_quantiles,
)
from tallymart.quality.profile import JOIN_KEYS, approx_heavy_keys
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["generated", "odd"])
def source_dir(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_dir}/sf0.1"


def test_distinct_customers(spark, source_dir):
    exact = run_sql(
        source_dir,
        """
        SELECT grain, CAST(date_trunc(grain, order_date) AS DATE), count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM raw_orders)
        WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
        """,
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(approx_active_customers(spark, source_dir))
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in collect_tuples(exact)}, rel=0.05, abs=2
    )


def test_payment_quantiles(spark, source_dir):
    exact = run_sql(
        source_dir,
        """
        SELECT CAST(date_trunc('month', created) AS DATE), payment_method, list_sort(list(amount))
        FROM raw_payment WHERE amount IS NOT NULL GROUP BY ALL
        """,
    )
    amounts_by_group = {
        (month, method): amounts for month, method, amounts in collect_tuples(exact)
    }
    for month, method, n, *quantiles in collect_tuples(
        approx_payment_quantiles(spark, source_dir)
    ):
        amounts, tolerance = amounts_by_group.pop((month, method)), 0.002 * n + 1
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for probability, cents in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, cents) + 1
            max_rank = bisect_right(amounts, cents)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_heavy_keys(spark, source_dir):
    heavy_keys = collect_tuples(approx_heavy_keys(spark, source_dir))
    assert heavy_keys
    for relation, column in JOIN_KEYS:
        values = run_sql(
            source_dir, f"SELECT {column} FROM {relation} WHERE {column} IS NOT NULL"
        )
        counts, n = Counter(values[column].to_pylist()), values.num_rows
        estimated = {
            row[2]: row[3] for row in heavy_keys if row[:2] == (relation, column)
        }
        assert {key for key, count in counts.items() if count > 0.01 * n} <= set(
            estimated
        )
        for key, estimate in estimated.items():
            assert counts[key] >= 0.005 * n and abs(estimate - counts[key]) <= 0.005 * n
