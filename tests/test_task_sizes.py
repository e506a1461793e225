"""Tests that high-cardinality aggregations distribute rows evenly across tasks."""

from datetime import date

import pytest

from tallymart.operators.sizes import TASK_ROWS_SETTING
from tallymart.plans.marts import aggregate_report
from tallymart.plans.staging import read_shop
from tallymart.session import settings
from tests.support import to_multiset, largest_partition_share, write_sources


@pytest.mark.parametrize("unnumbered", [0, 40])
def test_report_aggregation_scales_tasks_with_row_count(
    spark, tmp_path, as_if_large, unnumbered
):
    order_ids = [*range(400), *[None] * unnumbered]
    source_dir = write_sources(
        tmp_path,
        raw_orders=[(n, n, date(2023, 5, 1), "returned", None) for n in order_ids],
        raw_payment=[
            (n, min(n, 399), "coupon", "completed", 100, None, None) for n in range(600)
        ],
    )
    with settings(spark, {TASK_ROWS_SETTING: "50"}):
        totals_df = aggregate_report(
            read_shop(spark, source_dir), by=["payment_method"]
        )
    expected = [(1, 3)] * 399 + [(201, 603)] + [(1, None)] * unnumbered
    assert to_multiset(totals_df.select("report_rows", "charged")) == to_multiset(
        expected
    )
    assert largest_partition_share(totals_df) < 0.15
