"""Test building, validating and publishing the order models on a small shop dataset."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymart.plans import build, publish
from tallymart.plans.described import publish_models
from tallymart.plans.marts import REPORT_CONTRACT, report_rows, report_table
from tallymart.plans.models import MODELS, Project, trigger_rows
from tallymart.plans.sql import REPORT_ROWS_SQL
from tallymart.plans.staging import read_shop
from tallymart.quality import suite
from tallymart.quality.audit import STORED_STATE_CHECK, audit_report
from tallymart.quality.contracts import NullViolation, SchemaMismatch
from tallymart.quality.declared import not_null, run_checks, unique
from tallymart.quality.freshness import freshness
from tallymart.session import settings, create_local_df
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import SOURCES, read_source
from tests.support import (
    Stopped,
    to_multiset,
    list_data_files,
    run_sql,
    stopping_at_commit,
    collect_tuples,
    write_file,
    write_sources,
)

LOADED_AT = datetime(2018, 4, 1)
JAN_1, JAN_15, FEB_3, MAR_1 = (
    date(2018, *day) for day in [(1, 1), (1, 15), (2, 3), (3, 1)]
)

# Synthetic data: duplicate names, an unpaid order, an unknown customer, a split payment
# and a large refund.
CUSTOMERS = [(1, "Ann", "B."), (2, "Cy", "D."), (3, "Ann", "B.")]
ORDERS = [
    (10, 1, JAN_1, "completed", LOADED_AT),
    (11, 1, FEB_3, "returned", LOADED_AT),
    (12, 2, JAN_15, "placed", LOADED_AT),
    (13, 99, MAR_1, "lost", LOADED_AT),
]
PAYMENTS = [
    (100, 10, "credit_card", "completed", 1999, JAN_1, LOADED_AT),
    (101, 10, "coupon", "completed", 1, JAN_1, LOADED_AT),
    (102, 11, "gift_card", "failed", 500, FEB_3, LOADED_AT),
    (103, 11, "credit_card", "completed", -700, FEB_3, LOADED_AT),
    (104, 13, "cash", "pending", 0, MAR_1, LOADED_AT),
]
NULL_CUSTOMER_ORDER = (14, None, MAR_1, "placed", LOADED_AT + timedelta(days=1))


def shop(source_dir, orders=ORDERS, payments=PAYMENTS):
    return write_sources(
        source_dir, raw_customers=CUSTOMERS, raw_orders=orders, raw_payment=payments
    )


@pytest.fixture
def shop_dir(spark, tmp_path):
    return shop(tmp_path / "shop")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "warehouse")


def test_report_has_one_row_per_payment_with_tripled_amount(spark, shop_dir):
    report = build.order_analytics(spark, shop_dir)
    actual_df = report.select(
        "order_id", "first_name", "amount", "most_recent_order_date"
    )
    assert report.dtypes == list(REPORT_CONTRACT.columns.items())
    assert to_multiset(actual_df) == to_multiset(
        [
            (10, "Ann", Decimal("59.97"), FEB_3),
            (10, "Ann", Decimal("0.03"), FEB_3),
            (11, "Ann", Decimal("15.00"), FEB_3),
            (11, "Ann", Decimal("-21.00"), FEB_3),
            (12, "Cy", None, JAN_15),
            (13, None, Decimal("0.00"), None),
        ]
    )


def test_built_models_can_be_queried_by_name(spark, shop_dir, output_dir):
    results = build.build_all_models(spark, shop_dir, output_dir)
    assert to_multiset(results.select("status")) == {("success",): 10}
    order_counts = spark.sql(
        "SELECT customer_id, first_order_date, number_of_orders FROM dim_customers"
    )
    assert to_multiset(order_counts) == to_multiset(
        [(1, JAN_1, 2), (2, JAN_15, 1), (3, None, 0)]
    )
    assert spark.table("order_analytics").count() == 6
    trigger_df = Project(spark, shop_dir, output_dir).read("trigger_new_orders")
    assert [order_id for order_id, _ in collect_tuples(trigger_df)] == [1, 2]


def test_failed_model_keeps_previous_table_while_others_are_rebuilt(
    spark, tmp_path, output_dir
):
    build.build_all_models(spark, shop(tmp_path / "sound"), output_dir)
    project = Project(
        spark, shop(tmp_path / "broken", [*ORDERS, NULL_CUSTOMER_ORDER]), output_dir
    )
    errors = {
        name: result.error for name, result in project.build().items() if result.error
    }
    assert list(errors) == ["order_analytics"] and "customer_id" in str(
        errors["order_analytics"]
    )
    assert (
        project.read("order_analytics").count(),
        project.read("fct_orders").count(),
    ) == (6, 7)


def test_models_downstream_of_missing_source_are_skipped(spark, shop_dir, tmp_path):
    with settings(
        spark, {"spark.tallymart.source.raw_payment.path": str(tmp_path / "nowhere")}
    ):
        results = Project(spark, shop_dir).build()
    unsuccessful = {
        name: result.status
        for name, result in results.items()
        if result.status != "success"
    }
    assert unsuccessful.pop("stg_payments") == "error"
    assert unsuccessful == {"fct_orders": "skipped", "order_analytics": "skipped"}


def test_source_can_be_read_from_catalog(spark, shop_dir):
    customers = read_source(spark, shop_dir, "raw_customers")
    customers.select(F.lit("west").alias("region"), "*").createOrReplaceTempView(
        "synced"
    )
    with settings(spark, {"spark.tallymart.source.raw_customers.table": "synced"}):
        assert to_multiset(
            read_source(spark, "elsewhere", "raw_customers")
        ) == to_multiset(CUSTOMERS)


def test_partition_directories_do_not_add_source_columns(spark, tmp_path):
    for day, rows in enumerate((ORDERS[:1], ORDERS[1:])):
        write_file(
            tmp_path / "raw_orders.parquet" / f"day={day}" / "0.parquet",
            "raw_orders",
            rows,
        )
    assert to_multiset(read_source(spark, str(tmp_path), "raw_orders")) == to_multiset(
        ORDERS
    )


def test_schema_evolution_passes_new_column_through(spark, tmp_path):
    source_dir = write_sources(tmp_path, trigger_new_orders=[(1, LOADED_AT)])
    evolved_schema = SOURCES["trigger_new_orders"].schema + ", region string"
    evolved_df = create_local_df(spark, [(2, LOADED_AT, "west")], evolved_schema)
    evolved_df.write.parquet(f"{source_dir}/trigger_new_orders.parquet", mode="append")
    actual_df = build.downstream_orders(spark, source_dir)
    assert to_multiset(actual_df) == to_multiset(
        [(1, LOADED_AT, None), (2, LOADED_AT, "west")]
    )


def test_only_models_with_fresher_sources_are_rebuilt(
    spark, tmp_path, shop_dir, output_dir
):
    def rebuild_models(source_dir):
        report = build.rebuild_fresher_sources(
            spark, source_dir, output_dir, previous_check=None
        )
        return {model for model, selected, *_ in collect_tuples(report) if selected}

    fact_table = Warehouse(spark, output_dir).table("fct_orders")
    assert "stg_orders" in rebuild_models(shop_dir)
    initial_files = list_data_files(fact_table)
    assert (
        rebuild_models(shop_dir) == set()
        and list_data_files(fact_table) == initial_files
    )

    late_payment = (
        105,
        10,
        "coupon",
        "completed",
        5,
        MAR_1,
        LOADED_AT + timedelta(microseconds=1),
    )
    fresher_dir = shop(tmp_path / "fresher", payments=[*PAYMENTS, late_payment])
    assert rebuild_models(fresher_dir) == {
        "stg_payments",
        "fct_orders",
        "order_analytics",
    }
    assert fact_table.read().count() == 7


def test_dq_suite_reports_expected_failures(spark, shop_dir):
    results = suite.dq_suite(spark, shop_dir)
    assert results.count() == 31
    assert to_multiset(results.filter("status <> 'pass'")) == to_multiset(
        [
            ("stg_customers", "unique", "surr_col", 1, "fail"),
            ("order_analytics", "accepted_values", "state", 1, "fail"),
            ("order_analytics", "accepted_values", "payment_method", 1, "fail"),
            ("order_analytics", "positive_amount", "amount", 1, "fail"),
        ]
    )


def test_stored_failures_are_replaced_on_each_run(
    spark, tmp_path, shop_dir, output_dir
):
    failures = suite.STATE_CHECK.failure_table(Warehouse(spark, output_dir))
    suite.dq_accepted_values(spark, shop_dir, output_dir)
    assert collect_tuples(failures.read()) == [("lost", 1)]
    suite.dq_accepted_values(spark, shop(tmp_path / "mended", ORDERS[:3]), output_dir)
    assert failures.read().isEmpty()


def test_check_error_does_not_abort_other_checks(spark, warehouse):
    checks = [
        *not_null("t", "id", "misspelt"),
        *unique("t", "id"),
        *unique("gone", "id"),
    ]
    results = run_checks({"t": spark.range(3)}, checks, warehouse)
    assert [status for *_, status in collect_tuples(results)] == [
        "pass",
        "error",
        "pass",
        "error",
    ]


@pytest.mark.parametrize(
    ("alter", "refusal", "named"),
    [
        (lambda df: df.drop("amount"), SchemaMismatch, "amount is missing"),
        (lambda df: df.withColumn("note", F.lit("")), SchemaMismatch, "note is not in"),
        (lambda df: df.withColumn("state", F.lit(1)), SchemaMismatch, "state is int"),
        (lambda df: df.select("*", "state"), SchemaMismatch, "state occurs more"),
        (
            lambda df: df.withColumn("order_id", F.col("payment_id")),
            NullViolation,
            "order_id",
        ),
    ],
)
def test_contract_violation_names_column_and_preserves_table(
    spark, shop_dir, warehouse, alter, refusal, named
):
    report = report_rows(read_shop(spark, shop_dir))
    table = warehouse.table("report")
    REPORT_CONTRACT.publish(report.select(report.columns[::-1]), table)
    with pytest.raises(refusal, match=named):
        REPORT_CONTRACT.publish(alter(table.read()), table)
    assert to_multiset(table.read()) == to_multiset(report)


def test_publish_attempts_report_status_and_target_totals(spark, shop_dir, warehouse):
    report = report_rows(read_shop(spark, shop_dir))
    null_key_df = report.withColumn("customer_id", F.col("payment_id"))
    builds = {"narrow": report.drop("amount"), "sound": report, "keyless": null_key_df}
    assert sorted(
        collect_tuples(publish.try_publish_builds(builds, warehouse.table("report")))
    ) == [
        (1, "narrow", "schema_refused", 0, None),
        (2, "sound", "published", 6, Decimal("54.00")),
        (3, "keyless", "null_refused", 6, Decimal("54.00")),
    ]


@pytest.mark.parametrize(
    ("job", "set_aside"),
    [
        (publish.publish_order_analytics, "order_analytics_quarantine"),
        (publish.audited_daily_publish, "order_analytics_held"),
    ],
)
def test_every_row_is_published_or_quarantined_exactly_once(
    spark, odd_dir, sample_dir, output_dir, job, set_aside
):
    warehouse = Warehouse(spark, output_dir)
    for source_dir in (odd_dir, sample_dir, sample_dir):
        job(spark, source_dir, output_dir)
        published, quarantined = (
            to_multiset(warehouse.table(name).read())
            for name in ("order_analytics", set_aside)
        )
        assert published + quarantined == to_multiset(
            run_sql(source_dir, REPORT_ROWS_SQL)
        )
    assert published and quarantined


def test_interrupted_publish_keeps_previous_table(
    spark, shop_dir, odd_dir, output_dir, monkeypatch
):
    original_rows = to_multiset(
        publish.publish_order_analytics(spark, shop_dir, output_dir)
    )
    with stopping_at_commit(monkeypatch, "order_analytics"), pytest.raises(Stopped):
        publish.publish_order_analytics(spark, odd_dir, output_dir)
    assert (
        to_multiset(Warehouse(spark, output_dir).table("order_analytics").read())
        == original_rows
    )
    assert (
        Warehouse(spark, output_dir)
        .table("order_analytics_quarantine")
        .read()
        .isEmpty()
    )


def test_published_models_are_queryable_from_other_sessions(
    spark, shop_dir, odd_dir, output_dir, monkeypatch
):
    project = Project(spark, odd_dir, output_dir, catalog_schema="named")
    publish_models(project)
    for name in MODELS:
        actual_df = spark.newSession().table(f"named.{name}")
        expected_df = project.read(name)
        assert (actual_df.dtypes, to_multiset(actual_df)) == (
            expected_df.dtypes,
            to_multiset(expected_df),
        )

    published = to_multiset(project.read("order_analytics"))
    with stopping_at_commit(monkeypatch, "order_analytics"), pytest.raises(Stopped):
        publish_models(Project(spark, shop_dir, output_dir, catalog_schema="named"))
    assert to_multiset(spark.newSession().table("named.order_analytics")) == published


def test_corrupted_published_table_fails_checks(spark, tmp_path, output_dir):
    def get_failure_counts(results):
        return dict(
            collect_tuples(
                results.filter("status = 'fail'").select("column_name", "failures")
            )
        )

    valid_dir = shop(tmp_path, ORDERS[:3], PAYMENTS[:3])
    warehouse = Warehouse(spark, output_dir)
    published_df = publish.publish_order_analytics(spark, valid_dir, output_dir)
    assert get_failure_counts(audit_report(published_df, warehouse)) == {}
    corrupted_df = published_df.withColumns(
        {"amount": -F.col("amount"), "state": F.upper("state")}
    )
    table = report_table(warehouse).replace(corrupted_df)

    expected = {"amount": 2, "state": 3}
    assert get_failure_counts(suite.dq_suite(spark, valid_dir, output_dir)) == {
        "surr_col": 1
    }
    assert (
        get_failure_counts(suite.dq_suite(spark, valid_dir, output_dir, stored=True))
        == {"surr_col": 1} | expected
    )
    assert get_failure_counts(audit_report(table.read(), warehouse)) == expected
    invalid_states = STORED_STATE_CHECK.failure_table(warehouse).read()
    assert to_multiset(invalid_states) == to_multiset(
        [("COMPLETED", 2), ("RETURNED", 1), ("PLACED", 1)]
    )


@pytest.mark.parametrize(
    ("loads", "age", "status"),
    [
        ([datetime(2024, 1, 31, 6), LOADED_AT], 21600, "pass"),
        ([datetime(2024, 1, 31, 5, 59, 59)], 21601, "warn"),
        ([datetime(2024, 1, 31, 12, 0, 1, 900_000)], -1, "pass"),
        ([None], None, "warn"),
        ([], None, "warn"),
    ],
)
def test_freshness_threshold_boundaries(spark, loads, age, status):
    df = create_local_df(
        spark, [(loaded_at,) for loaded_at in loads], "loaded timestamp_ntz"
    )
    result = freshness(df, "loaded", timedelta(hours=6), datetime(2024, 1, 31, 12))
    assert collect_tuples(result.select("age_seconds", "status")) == [(age, status)]


def test_freshness_defaults_to_current_time(spark):
    result = freshness(trigger_rows(spark), "order_date", timedelta(minutes=5)).first()
    assert result.status == "pass" and result.age_seconds >= 0
