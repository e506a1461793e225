"""Tests that each job expressible in SQL matches its reference query's columns, types and rows."""

import pytest

from tallymart.analytics import charges, customers, daily, finance, ledger, monthly
from tallymart.analytics import sql as analytics_sql
from tallymart.claims import audits, network, report, statistics
from tallymart.claims import sql as claims_sql
from tallymart.identity import addresses, collisions
from tallymart.identity import sql as identity_sql
from tallymart.incremental import current, dimension, facts, history
from tallymart.incremental import sql as incremental_sql
from tallymart.plans import build, described, publish
from tallymart.plans import sql as plans_sql
from tallymart.quality import feeds, freshness, loads, profile, suite
from tallymart.quality import sql as quality_sql
from tallymart.session import settings
from tallymart.sources import bulk_load, landing
from tallymart.sources import sql as sources_sql
from tallymart.streaming import (
    monitors,
    order_counts,
    order_payments,
    payments,
    provider_totals,
)
from tallymart.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    build.build_all_models: plans_sql.BUILD_OUTCOMES_SQL,
    build.order_analytics: plans_sql.REPORT_ROWS_SQL,
    build.stg_customers: plans_sql.STAGED_CUSTOMERS_SQL,
    build.stg_orders: plans_sql.STAGED_ORDERS_SQL,
    build.stg_payments: plans_sql.STAGED_PAYMENTS_SQL,
    build.dim_customers: plans_sql.CUSTOMER_DIMENSION_SQL,
    build.fct_orders: plans_sql.ORDER_FACTS_SQL,
    build.downstream_orders: plans_sql.ORDER_NOTICES_COPY_SQL,
    build.revenue_passthrough: plans_sql.REVENUE_COPY_SQL,
    build.rebuild_fresher_sources: plans_sql.FRESHER_MODELS_SQL,
    described.warehouse_catalog: plans_sql.CATALOG_COLUMNS_SQL,
    publish.publish_order_analytics: plans_sql.PUBLISHED_REPORT_SQL,
    publish.audited_daily_publish: plans_sql.DAILY_AUDIT_SQL,
    publish.order_analytics_export: plans_sql.REPORT_ROWS_SQL,
    bulk_load.bulk_load_dry_run: sources_sql.PLANNED_LOADS_SQL,
    bulk_load.bulk_load: sources_sql.LOAD_OUTCOMES_SQL,
    landing.payment_landing_ingest: sources_sql.PARSED_LINES_SQL,
    suite.dq_suite: quality_sql.CHECK_RESULTS_SQL,
    suite.dq_store_failures: quality_sql.CHECK_RESULTS_SQL,
    suite.dq_unique: quality_sql.DUPLICATE_VALUES_SQL,
    suite.dq_not_null: quality_sql.PAYMENT_NULLS_SQL,
    suite.dq_accepted_values: quality_sql.UNLISTED_VALUES_SQL,
    suite.dq_negative_totals: quality_sql.NEGATIVE_TOTALS_SQL,
    suite.dq_relationships: quality_sql.ORPHAN_IDS_SQL,
    freshness.source_freshness: quality_sql.SOURCE_FRESHNESS_SQL,
    profile.source_profile: quality_sql.COLUMN_PROFILES_SQL,
    loads.load_volume_anomalies: quality_sql.LOAD_VOLUMES_SQL,
    loads.load_lag_report: quality_sql.LOAD_LAGS_SQL,
    feeds.source_drift: quality_sql.VALUE_DRIFT_SQL,
    feeds.order_notice_gaps: quality_sql.NOTICE_GAPS_SQL,
    feeds.order_state_transitions: quality_sql.STATE_TRANSITIONS_SQL,
    current.orders_upsert: incremental_sql.UPSERTED_ORDERS_SQL,
    current.revenue_sync_merge: incremental_sql.LIVE_LEDGER_SQL,
    facts.fct_orders_incremental: plans_sql.ORDER_FACTS_SQL,
    facts.fct_orders_backfill: incremental_sql.BACKFILLED_FACTS_SQL,
    facts.fct_orders_build_diff: incremental_sql.FACT_DIFFERENCES_SQL,
    dimension.dim_customers_incremental: plans_sql.CUSTOMER_DIMENSION_SQL,
    history.order_state_snapshot: incremental_sql.ORDER_HISTORY_SQL,
    daily.daily_orders: analytics_sql.DAILY_ORDERS_SQL,
    daily.cumulative_revenue: analytics_sql.CUMULATIVE_REVENUE_SQL,
    daily.active_customers_rolling: analytics_sql.ACTIVE_CUSTOMERS_SQL,
    daily.orders_by_state_daily: analytics_sql.STANDING_ORDERS_SQL,
    monthly.return_analysis: analytics_sql.RETURNS_SQL,
    monthly.order_metrics_cube: analytics_sql.METRICS_CUBE_SQL,
    monthly.new_vs_returning_monthly: analytics_sql.NEW_AND_RETURNING_SQL,
    monthly.top_customers_monthly: analytics_sql.TOP_CUSTOMERS_SQL,
    customers.customer_cohort_retention: analytics_sql.COHORT_RETENTION_SQL,
    customers.customer_value_scores: analytics_sql.VALUE_SCORES_SQL,
    finance.scaled_amount: analytics_sql.SCALED_AMOUNTS_SQL,
    finance.order_payment_pivot: analytics_sql.PAYMENT_PIVOT_SQL,
    finance.coupon_discount_cost: analytics_sql.DISCOUNT_COST_SQL,
    ledger.revenue_reconciliation: analytics_sql.RECONCILIATION_SQL,
    ledger.receivables_aging: analytics_sql.RECEIVABLES_SQL,
    ledger.revenue_restatements: analytics_sql.RESTATEMENTS_SQL,
    charges.refund_overruns: analytics_sql.REFUND_OVERRUNS_SQL,
    charges.duplicate_charges: analytics_sql.DUPLICATE_CHARGES_SQL,
    charges.failed_payment_recovery: analytics_sql.RECOVERIES_SQL,
    statistics.claim_provider_stats: claims_sql.CLAIMS_WITH_STATISTICS_SQL,
    statistics.claim_totals_narrowing: claims_sql.NARROWED_TOTALS_SQL,
    statistics.claim_specialty_rollup: claims_sql.SPECIALTY_ROLLUP_SQL,
    report.claim_report: claims_sql.REPORT_RECORDS_SQL,
    audits.claim_outliers: claims_sql.OUTLIERS_SQL,
    audits.claim_resubmissions: claims_sql.RESUBMISSIONS_SQL,
    network.provider_shared_patients: claims_sql.SHARED_PATIENTS_SQL,
    addresses.address_standardize: identity_sql.STANDARD_ADDRESSES_SQL,
    addresses.address_steps: identity_sql.ADDRESS_STAGES_SQL,
    addresses.order_address_as_of: identity_sql.ORDER_ADDRESSES_SQL,
    addresses.customer_address_history: identity_sql.ADDRESS_HISTORY_SQL,
    collisions.surrogate_key_collisions: identity_sql.KEY_COLLISIONS_SQL,
    payments.stream_stg_payments: plans_sql.STAGED_PAYMENTS_SQL,
    payments.stream_payment_dedup: streaming_sql.DISTINCT_PAYMENTS_SQL,
    payments.stream_payment_upsert: sources_sql.CURRENT_PAYMENTS_SQL,
    order_counts.stream_daily_orders: streaming_sql.DAILY_STATE_COUNTS_SQL,
    order_counts.stream_daily_close: streaming_sql.CLOSED_DAYS_SQL,
    order_payments.stream_fct_orders: plans_sql.ORDER_FACTS_SQL,
    order_payments.stream_unpaid_orders: streaming_sql.UNPAID_ORDERS_SQL,
    provider_totals.stream_claim_provider_totals: claims_sql.PROVIDER_TOTALS_SQL,
    monitors.stream_freshness_sessions: streaming_sql.LOAD_SESSIONS_SQL,
    monitors.stream_dq_monitor: streaming_sql.PAYMENT_CHECK_WINDOWS_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_generated_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, EXPECTED_SQL[job])


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_keys_in_non_utc_time_zone(
    spark, odd_dir, as_if_large, job
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(job(spark, odd_dir), odd_dir, EXPECTED_SQL[job])
