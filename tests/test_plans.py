"""Test the physical plans generated for large inputs."""

import re

import pytest

from tallymart import defaults
from tallymart.analytics.charges import duplicate_charges, failed_payment_recovery
from tallymart.analytics.customers import customer_cohort_retention
from tallymart.analytics.daily import (
    active_customers_rolling,
    daily_orders,
    orders_by_state_daily,
)
from tallymart.analytics.ledger import revenue_reconciliation
from tallymart.analytics.monthly import order_metrics_cube, top_customers_monthly
from tallymart.claims.audits import claim_resubmissions
from tallymart.claims.network import provider_shared_patients
from tallymart.claims.statistics import claim_provider_stats
from tallymart.identity.addresses import (
    address_near_duplicates,
    address_steps,
    order_address_as_of,
)
from tallymart.incremental.facts import fct_orders_build_diff
from tallymart.incremental.history import build_scd2_versions
from tallymart.incremental.merge import Change
from tallymart.incremental.progress import IngestionTracker
from tallymart.operators.joins import lookup_join, skew_join
from tallymart.operators.sizes import input_bytes
from tallymart.plans.build import dim_customers, order_analytics
from tallymart.plans.marts import report_rows
from tallymart.plans.staging import current_payments, read_shop, stage_orders
from tallymart.session import settings
from tallymart.sources.catalog import read_source

# Jobs whose main computation is evaluated lazily in the returned DataFrame.
LAZY_JOBS = [
    active_customers_rolling,
    address_near_duplicates,
    address_steps,
    claim_provider_stats,
    claim_resubmissions,
    customer_cohort_retention,
    daily_orders,
    dim_customers,
    duplicate_charges,
    failed_payment_recovery,
    fct_orders_build_diff,
    order_address_as_of,
    order_analytics,
    order_metrics_cube,
    orders_by_state_daily,
    provider_shared_patients,
    revenue_reconciliation,
    top_customers_monthly,
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, odd_dir, as_if_large, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_staging_needs_no_shuffle(spark, sample_dir, plan_of):
    assert not any("Exchange" in plan_of(df) for df in read_shop(spark, sample_dir))


def test_aggregate_reports_prune_unused_columns(spark, sample_dir, plan_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(daily_orders(spark, sample_dir))
    )
    assert {re.sub(r"#\w+", "", columns) for columns in scans} == {
        "id",
        "order_id,amount",
        "id,user_id,order_date,state",
        "user_id,order_date",
    }


def test_incremental_batch_does_not_rescan_source(
    spark, sample_dir, as_if_large, warehouse
):
    orders = read_source(spark, sample_dir, "raw_orders")
    tracker = IngestionTracker(warehouse, "job", ["raw_orders"])
    list(tracker.batches(sample_dir, until=defaults.FIRST_BUILD_CUTOFF))
    [batch] = tracker.batches(sample_dir)
    assert set(batch.rows["raw_orders"].inputFiles()).isdisjoint(orders.inputFiles())


def test_merge_does_not_shuffle_unchanged_rows(spark, sample_dir, plan_of):
    target_df = read_source(spark, sample_dir, "raw_orders")
    plan = plan_of(Change(target_df.limit(1), target_df.limit(0)).kept(target_df))
    assert "Broadcast" in plan and not re.findall(r"\bExchange|Sort", plan)


def test_deduplication_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(current_payments(read_source(spark, sample_dir, "raw_payment")))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scd2_without_hot_keys_uses_one_shuffle(spark, sample_dir, plan_of):
    orders = stage_orders(read_source(spark, sample_dir, "raw_orders"), "valid_from")
    assert plan_of(build_scd2_versions(orders, "order_id")).count("Exchange") == 1


def test_customers_are_broadcast_only_within_session_threshold(
    spark, sample_dir, plan_of
):
    shop = read_shop(spark, sample_dir)
    assert "BroadcastHashJoin [customer_id" in plan_of(report_rows(shop))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan_of(report_rows(shop))


def test_projection_of_table_above_threshold_is_not_broadcast(
    spark, sample_dir, plan_of
):
    shop = read_shop(spark, sample_dir)
    paid_order_ids = shop.payments.select("order_id").distinct()
    threshold = input_bytes(shop.payments) // 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        assert "Broadcast" in plan_of(
            shop.orders.join(paid_order_ids, "order_id", "left_anti")
        )
        assert "Broadcast" not in plan_of(
            lookup_join(shop.orders, paid_order_ids, "order_id", "left_anti")
        )
        assert "Broadcast" in plan_of(paid_order_ids.join(shop.payments, "order_id"))
        assert "Broadcast" not in plan_of(
            skew_join(paid_order_ids, shop.payments, "order_id")
        )
