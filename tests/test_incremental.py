"""Tests that incremental jobs match a full build regardless of batching, interruptions or reruns."""

import random
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallymart.incremental.current import (
    filter_active_entries,
    sync_ledger,
    upsert_orders,
)
from tallymart.incremental.dimension import CustomerDimension
from tallymart.incremental.facts import OrderFacts, backfill_facts, fct_orders_backfill
from tallymart.incremental.history import OrderHistory
from tallymart.incremental.progress import IngestionTracker
from tallymart.incremental.refresh import Marts
from tallymart.incremental.sql import (
    BACKFILLED_FACTS_SQL,
    ORDER_HISTORY_SQL,
    UPSERTED_ORDERS_SQL,
)
from tallymart.plans.build import build_all_models
from tallymart.plans.sql import (
    CUSTOMER_DIMENSION_SQL,
    ORDER_FACTS_SQL,
    PUBLISHED_REPORT_SQL,
    REPORT_ROWS_SQL,
)
from tallymart.session import settings, create_local_df
from tallymart.sinks.warehouse import RANGE_SETTING, Warehouse
from tallymart.sources.catalog import SOURCES, read_source
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    add_files,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    get_partition_dirs,
    run_sql,
    stopping_at_commit,
    collect_tuples,
    unreadable,
    write_sources,
)

CUTOFFS = [datetime(2020, 1, 1), datetime(2023, 12, 25), datetime(2024, 1, 1), None]
SHOP = ("raw_customers", "raw_orders", "raw_payment")
DAY = date(2024, 1, 5)
LOADED = datetime(2024, 1, 6)

EXPECTED_SQL = {
    OrderFacts: ORDER_FACTS_SQL,
    CustomerDimension: CUSTOMER_DIMENSION_SQL,
    OrderHistory: ORDER_HISTORY_SQL,
}
parametrize_jobs = pytest.mark.parametrize(
    "kind", EXPECTED_SQL, ids=lambda job_cls: job_cls.__name__
)


def write_incremental_batch(source_dir, batch_index):
    """Append a third of the edge-case rows. Each batch has newer, equal, older and null load times."""
    tables = generate_edge_case_tables()
    return add_files(
        source_dir,
        f"third-{batch_index}",
        **{s: tables[s][batch_index::3] for s in SHOP},
    )


@parametrize_jobs
def test_batching_by_load_time_matches_full_build(odd_dir, warehouse, kind):
    for cutoff in CUTOFFS:
        table = kind(warehouse).update(odd_dir, until=cutoff)
    assert table.location.endswith("version=1")
    assert_matches_sql(table.read(), odd_dir, EXPECTED_SQL[kind])


@parametrize_jobs
def test_rows_are_processed_exactly_once_across_interruptions(
    warehouse, tmp_path, monkeypatch, kind
):
    source_dir = write_incremental_batch(write_sources(tmp_path / "raw"), 0)
    rows_before = to_multiset(kind(warehouse).update(source_dir).read())
    write_incremental_batch(source_dir, 1)
    for table_index, table in enumerate(kind(warehouse).tables[:2]):
        with stopping_at_commit(monkeypatch, Path(table.path).name), pytest.raises(
            Stopped
        ):
            kind(warehouse).update(source_dir)
        assert table_index or to_multiset(table.read()) == rows_before

    job = kind(warehouse)
    assert job.update(write_incremental_batch(source_dir, 2)).location.endswith(
        "version=1"
    )
    assert_matches_sql(job.table.read(), source_dir, EXPECTED_SQL[kind])
    files_before = list_data_files(*job.tables)
    job.update(source_dir)
    assert list_data_files(*job.tables) == files_before


@parametrize_jobs
def test_single_key_update_touches_only_affected_partitions(
    spark, warehouse, tmp_path, kind
):
    source_dir = write_sources(
        tmp_path / "raw",
        raw_customers=[(n, "Ann", "B.") for n in range(40)],
        raw_orders=[
            (n, n, date(2023, 1 + n // 10, 1), "placed", LOADED) for n in range(40)
        ],
        raw_payment=[
            (n, n, "coupon", "completed", 5, DAY, LOADED) for n in range(0, 40, 2)
        ],
    )
    with settings(spark, {RANGE_SETTING: "10"}):
        job = kind(warehouse)
    job.update(source_dir)
    order = (25, 25, date(2023, 3, 1), "shipped", datetime(2024, 1, 7))
    add_files(
        source_dir, "one", raw_orders=[order], raw_payment=[(99, 25, *[None] * 5)]
    )
    affected_pattern = re.compile(r"_id=2/|2023-03-01/awaiting_payment=true")
    unaffected_files = {
        file
        for file in list_data_files(*job.tables)
        if not affected_pattern.search(file)
    }
    with unreadable(unaffected_files):
        job.update(source_dir)
    assert len(unaffected_files) >= 6 and unaffected_files < list_data_files(
        *job.tables
    )
    assert_matches_sql(job.table.read(), source_dir, EXPECTED_SQL[kind])


def test_ingested_files_are_not_reread(spark, warehouse, tmp_path):
    def ingest_new_ids():
        batches = IngestionTracker(warehouse, "job", ["raw_orders"]).batches(source_dir)
        return [
            collect_tuples(batch.rows["raw_orders"].select("id")) for batch in batches
        ]

    source_dir = write_sources(
        tmp_path / "raw files", raw_orders=[(1, 1, DAY, "placed", LOADED)]
    )
    assert ingest_new_ids() == [[(1,)]]
    with unreadable(read_source(spark, source_dir, "raw_orders").inputFiles()):
        add_files(source_dir, "tied", raw_orders=[(2, 1, DAY, "placed", LOADED)])
        assert (ingest_new_ids(), ingest_new_ids()) == ([[(2,)]], [])


def test_overwritten_sources_and_views_are_fully_reloaded(spark, warehouse, tmp_path):
    job = OrderFacts(warehouse)
    for ids in ([1, 9], [1, 2, 3, 4]):
        source_dir = write_sources(
            tmp_path, raw_orders=[(n, 1, DAY, "", None) for n in ids]
        )
        assert_matches_sql(job.update(source_dir).read(), source_dir, ORDER_FACTS_SQL)
    with settings(spark, {"spark.tallymart.source.raw_orders.table": "some_orders"}):
        for max_id in (2, 3):
            orders_df = spark.read.parquet(f"{source_dir}/raw_orders.parquet")
            orders_df.filter(f"id <= {max_id}").createOrReplaceTempView("some_orders")
            assert job.update(source_dir).read().count() == max_id


def test_catalog_table_is_ingested_incrementally_by_file(spark, warehouse, tmp_path):
    job = OrderHistory(warehouse)
    source_dir = str(tmp_path)
    with settings(
        spark, {"spark.tallymart.source.raw_orders.table": "default.synced_orders"}
    ):
        for order_id in (1, 2):
            order = (order_id, 1, DAY, "placed", LOADED)
            orders_df = create_local_df(
                spark.newSession(), [order], SOURCES["raw_orders"].schema
            )
            orders_df.write.saveAsTable("default.synced_orders", mode="append")
            assert job.update(source_dir).read().count() == order_id
    assert job.table.location.endswith("version=1")


def test_refresh_matches_full_build_after_interruptions(
    warehouse, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path / "raw")
    versions = set()
    failure_points = [
        ["order_analytics"],
        ["order_analytics", "fct_orders"],
        ["dim_customers_stored"],
    ]
    for batch_index, tables in enumerate(failure_points):
        write_incremental_batch(source_dir, batch_index)
        for table in tables:
            with stopping_at_commit(monkeypatch, table), pytest.raises(Stopped):
                Marts(warehouse).refresh(source_dir)
        marts = Marts(warehouse)
        assert_matches_sql(
            marts.refresh(source_dir).read(), source_dir, PUBLISHED_REPORT_SQL
        )
        assert_matches_sql(marts.facts.table.read(), source_dir, ORDER_FACTS_SQL)
        assert_matches_sql(
            marts.customers.table.read(), source_dir, CUSTOMER_DIMENSION_SQL
        )
        all_rows = to_multiset(marts.report.read()) + to_multiset(
            marts.quarantine.read()
        )
        assert all_rows == to_multiset(run_sql(source_dir, REPORT_ROWS_SQL))
        versions |= {table.location for table in marts.tables}

    files_before = list_data_files(*marts.tables)
    marts.refresh(source_dir)
    assert list_data_files(*marts.tables) == files_before
    assert len(versions) == len(marts.tables), "a table was rebuilt"


def test_backfill_between_updates_does_not_double_count(spark, odd_dir, warehouse):
    job = OrderFacts(warehouse)
    source_dfs = [read_source(spark, odd_dir, name) for name in job.sources]
    job.update(odd_dir, CUTOFFS[1])
    backfill_facts(job.table, *source_dfs, date(2023, 1, 1), date(2023, 12, 1))
    assert_matches_sql(job.update(odd_dir).read(), odd_dir, ORDER_FACTS_SQL)


def test_overlapping_backfills_are_idempotent(spark, odd_dir, tmp_path):
    fct_orders_backfill(spark, odd_dir, str(tmp_path), last=date(2023, 12, 8))
    backfilled_df = fct_orders_backfill(spark, odd_dir, str(tmp_path))
    assert_matches_sql(backfilled_df, odd_dir, BACKFILLED_FACTS_SQL)


def test_backfill_after_full_build_rewrites_only_affected_month(
    spark, odd_dir, tmp_path
):
    table = Warehouse(spark, str(tmp_path)).table("fct_orders")
    build_all_models(spark, odd_dir, str(tmp_path))
    files_before = list_data_files(table)
    assert_matches_sql(
        fct_orders_backfill(spark, odd_dir, str(tmp_path)), odd_dir, ORDER_FACTS_SQL
    )
    months = {
        partition.split("/")[0]
        for partition in get_partition_dirs(files_before ^ list_data_files(table))
    }
    assert months == {"month_of_order_date=2023-12-01"}


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    def upsert(*rows):
        with settings(spark, {RANGE_SETTING: "10"}):
            return upsert_orders(
                warehouse, create_local_df(spark, rows, SOURCES["raw_orders"].schema)
            )

    orders = [(n, 1, DAY, "placed", LOADED) for n in range(40)]
    files_before = list_data_files(upsert(*orders))
    assert list_data_files(upsert(*orders, (5, 1, DAY, "stale", None))) == files_before
    with unreadable(file for file in files_before if "_id=2/" not in file):
        table = upsert((25, 1, DAY, "shipped", datetime(2024, 1, 7)))
    assert get_partition_dirs(files_before ^ list_data_files(table)) == {
        "range_of_order_id=2"
    }
    assert to_multiset(spark.read.parquet(table.path).select("state")) == {
        ("placed",): 39,
        ("shipped",): 1,
    }


def test_upserts_are_idempotent_and_order_independent(spark, odd_dir, warehouse):
    rows = generate_edge_case_tables()["raw_orders"]
    random.Random(8).shuffle(rows)
    for batch in (rows[:50], rows[40:], rows[:50]):
        table = upsert_orders(
            warehouse, create_local_df(spark, batch, SOURCES["raw_orders"].schema)
        )
    assert_matches_sql(table.read(), odd_dir, UPSERTED_ORDERS_SQL)
    quarantined_df = warehouse.table("current_orders_quarantine").read()
    assert to_multiset(quarantined_df) == to_multiset(
        list({row for row in rows if row[0] is None})
    )


def test_only_a_newer_row_restores_a_deleted_entry(spark, warehouse):
    def sync(month, is_deleted):
        row = (1, 5, None, "web", Decimal(month), is_deleted, datetime(2023, month, 1))
        ledger = sync_ledger(
            warehouse, create_local_df(spark, [row], SOURCES["revenue"].schema)
        )
        return collect_tuples(filter_active_entries(ledger.read()).select("amount"))

    assert sync(1, False) == [(1,)]
    assert sync(3, True) == []
    assert sync(2, False) == []
    assert sync(4, None) == [(4,)]
