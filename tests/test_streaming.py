"""Streaming jobs produce the same tables regardless of arrival order or point of failure."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymart import defaults
from tallymart.claims.sql import PROVIDER_TOTALS_SQL
from tallymart.plans.sql import ORDER_FACTS_SQL, STAGED_PAYMENTS_SQL
from tallymart.session import settings, shuffle_partitions
from tallymart.sinks.warehouse import RANGE_SETTING, Warehouse
from tallymart.sources.catalog import BATCH_BYTES_SETTING, read_source
from tallymart.sources.sql import CURRENT_PAYMENTS_SQL
from tallymart.streaming import sql
from tallymart.streaming.monitors import LoadSessions, PaymentChecks
from tallymart.streaming.order_counts import DailyClose, DailyOrderCounts
from tallymart.streaming.order_payments import LiveOrderFacts, UnpaidOrders
from tallymart.streaming.payments import (
    CurrentPayments,
    DeduplicatedPayments,
    StagedPayments,
)
from tallymart.streaming.provider_totals import ProviderTotals
from tallymart.streaming.replay import replay
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    add_files,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    stopping_at_commit,
    collect_tuples,
    unreadable,
    write_file,
    write_sources,
)

# Maps each job to its expected-result SQL and the suffixes of the tables it writes per batch.
JOBS = {
    StagedPayments: (STAGED_PAYMENTS_SQL, [""]),
    DeduplicatedPayments: (sql.DISTINCT_PAYMENTS_SQL, [""]),
    CurrentPayments: (CURRENT_PAYMENTS_SQL, [""]),
    DailyOrderCounts: (sql.DAILY_STATE_COUNTS_SQL, ["", "_seen"]),
    LiveOrderFacts: (ORDER_FACTS_SQL, ["", "_payments"]),
    UnpaidOrders: (sql.UNPAID_ORDERS_SQL, ["", "_charge_days"]),
    ProviderTotals: (PROVIDER_TOTALS_SQL, [""]),
    PaymentChecks: (sql.PAYMENT_CHECK_WINDOWS_SQL, [""]),
    LoadSessions: (sql.LOAD_SESSIONS_SQL, [""]),
}


def write_input_batch(inbox, number, **rows_by_source):
    for source, rows in rows_by_source.items():
        write_file(inbox / source / f"{number}.parquet", source, rows)
    return str(inbox)


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.name)
def test_matches_sql_after_out_of_order_input_and_restarts(
    spark, odd_dir, warehouse, tmp_path, monkeypatch, kind
):
    def create_job():
        static_dfs = [read_source(spark, odd_dir, name) for name in kind.static_sources]
        options = {"today": defaults.TODAY} if kind is UnpaidOrders else {}
        return kind(warehouse, *static_dfs, **options)

    def write_incremental_batch(number):
        rows_by_source = {source: rows[number::3] for source, rows in tables.items()}
        return write_input_batch(tmp_path / "inbox", number, **rows_by_source)

    def store_then_fail(job, batch_df, batch_id, store=kind.store):
        store(job, batch_df, batch_id)
        raise Stopped()

    monkeypatch.setattr("tallymart.streaming.job.BATCHES_PER_COMPACTION", 1)
    expected_sql, table_suffixes = JOBS[kind]
    tables = {source: generate_edge_case_tables()[source] for source in kind.sources}
    for rows in tables.values():
        random.Random(9).shuffle(rows)

    create_job().catch_up(write_incremental_batch(0))
    inbox = write_incremental_batch(1)
    for suffix in table_suffixes:
        with stopping_at_commit(monkeypatch, kind.name + suffix):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                create_job().catch_up(inbox)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(kind, "store", store_then_fail)
        create_job().catch_up(inbox)
    create_job().catch_up(write_incremental_batch(2))
    assert_matches_sql(create_job().result(), odd_dir, expected_sql)


def test_null_id_payments_are_quarantined_without_deduplication(warehouse, tmp_path):
    null_id_payment = (None, 1, "coupon", "pending", 5, None, None)
    job = CurrentPayments(warehouse)
    job.catch_up(
        write_input_batch(tmp_path, 0, raw_payment=[null_id_payment, null_id_payment])
    )
    assert job.result().isEmpty() and to_multiset(job.quarantine.read()) == {
        null_id_payment: 2
    }


def test_replay_backfills_table_before_streaming_from_inbox(
    spark, odd_dir, warehouse, tmp_path
):
    backfilled_rows = to_multiset(replay(StagedPayments(warehouse), odd_dir))
    job = StagedPayments(warehouse)
    assert to_multiset(replay(job, odd_dir)) == backfilled_rows
    query = job.follow(
        write_input_batch(tmp_path, 0, raw_payment=[(-1, *[None] * 6)]),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert to_multiset(job.result()) == backfilled_rows + to_multiset(
        [(-1, *[None] * 5, 0)]
    )


def test_monitor_bounds_state_and_preserves_session_config(spark, warehouse, tmp_path):
    payments = [
        (n, 1, "coupon", "pending", 5, None, datetime(2024, 1, 1, n)) for n in range(24)
    ]
    query = PaymentChecks(warehouse).catch_up(
        write_input_batch(tmp_path, 0, raw_payment=payments)
    )
    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal,
        state.numShufflePartitions,
        shuffle_partitions(spark),
    ) == (4, 2, 8)


def test_backlog_is_processed_in_bounded_batches(spark, warehouse, tmp_path):
    for number in range(3):
        inbox = write_input_batch(
            tmp_path, number, raw_payment=[(number, 1, "", "", 5, None, None)]
        )
    job = StagedPayments(warehouse)
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        job.catch_up(inbox)
    assert (job.result().count(), job.table.progress["batch_id"]) == (3, 2)


def test_late_arriving_payment_made_by_due_date_retracts_alert(warehouse, tmp_path):
    def charge(order_id, day):
        return (order_id, order_id, "coupon", "completed", 5, date(2024, 1, day), None)

    job = UnpaidOrders(warehouse, today=date(2024, 1, 31))
    orders = [(order_id, 1, date(2024, 1, 1), "placed", None) for order_id in (1, 2)]
    job.catch_up(write_input_batch(tmp_path, 0, raw_orders=orders, raw_payment=[]))
    assert job.result().count() == 2
    job.catch_up(
        write_input_batch(tmp_path, 1, raw_payment=[charge(1, day=8), charge(2, day=9)])
    )
    assert collect_tuples(job.result()) == [(2, date(2024, 1, 1), date(2024, 1, 8))]


def test_closed_day_is_immutable_and_late_rows_are_retained(
    warehouse, tmp_path, monkeypatch
):
    def make_order(number, order_date, load_day):
        return (
            number,
            1,
            order_date,
            "placed",
            load_day and datetime(2024, 1, load_day),
        )

    jan_1 = date(2024, 1, 1)
    jan_10 = date(2024, 1, 10)
    mistyped_date = date(2099, 1, 1)
    job = DailyClose(warehouse, grace_days=7)
    job.catch_up(
        write_input_batch(
            tmp_path,
            0,
            raw_orders=[make_order(1, jan_1, 1), make_order(2, mistyped_date, 1)],
        )
    )
    assert job.table.read().isEmpty()

    inbox = write_input_batch(
        tmp_path, 1, raw_orders=[make_order(1, jan_1, None), make_order(3, jan_10, 10)]
    )
    with stopping_at_commit(monkeypatch, f"{job.name}_open_orders"):
        with pytest.raises(StreamingQueryException):
            job.catch_up(inbox)
    late_rows = [make_order(4, jan_1, 11), make_order(5, None, 11)]
    job.catch_up(write_input_batch(tmp_path, 2, raw_orders=late_rows))

    assert collect_tuples(job.table.read()) == [(jan_1, 1, 2)]
    assert to_multiset(job.late_rows.read()) == to_multiset(late_rows)
    assert to_multiset(job.result()) == to_multiset(
        [
            (jan_1, "closed", 1, 2, 1),
            (jan_10, "open", 1, 1, 0),
            (mistyped_date, "open", 1, 1, 0),
            (None, "undated", 0, 0, 1),
        ]
    )


@pytest.mark.parametrize("batch_bytes", ["1", str(2**40)])
def test_closed_days_and_late_rows_are_independent_of_batch_size(
    spark, tmp_path, batch_bytes
):
    jan_1 = date(2024, 1, 1)
    jan_10 = date(2024, 1, 10)
    # The third row is loaded after its day's grace period. The fourth is on time but out of order.
    loads = [(jan_1, 1), (jan_10, 10), (jan_1, 11), (jan_1, 2)]
    for number, (order_date, load_day) in enumerate(loads):
        order = (number, 1, order_date, "placed", datetime(2024, 1, load_day))
        inbox = write_input_batch(tmp_path / "inbox", number, raw_orders=[order])
    write_input_batch(
        tmp_path / "inbox", 4, raw_orders=[(4, 1, None, "placed", datetime(2024, 6, 1))]
    )
    job = DailyClose(Warehouse(spark, str(tmp_path)), present=datetime(2024, 1, 12))
    with settings(spark, {BATCH_BYTES_SETTING: batch_bytes}):
        job.catch_up(inbox)
    expected = [
        (jan_1, "closed", 2, 2, 1),
        (jan_10, "open", 1, 1, 0),
        (None, "undated", 0, 0, 1),
    ]
    assert to_multiset(job.result()) == to_multiset(expected)


def test_subsequent_replay_ingests_only_new_source_rows(warehouse, tmp_path):
    def replay_and_collect_ids():
        return sorted(
            n
            for n, *_ in collect_tuples(
                replay(StagedPayments(warehouse), str(tmp_path))
            )
        )

    payment_1, payment_2, payment_3 = ((n, *[None] * 6) for n in (1, 2, 3))
    write_sources(tmp_path, raw_payment=[payment_1])
    assert replay_and_collect_ids() == [1]
    add_files(tmp_path, "more", raw_payment=[payment_2, payment_1])
    assert replay_and_collect_ids() == [1, 1, 2]
    write_sources(tmp_path, raw_payment=[payment_3, payment_1])
    assert replay_and_collect_ids() == [1, 1, 2, 3]


@pytest.mark.parametrize(
    "kind",
    [
        DeduplicatedPayments,
        CurrentPayments,
        DailyOrderCounts,
        UnpaidOrders,
        ProviderTotals,
    ],
)
def test_single_key_batch_prunes_other_partitions(
    spark, odd_dir, warehouse, tmp_path, kind
):
    def make_source_rows(ids, loaded_at):
        day = date(2024, 1, 1)
        return {
            "raw_orders": [(n, 1, day, "placed", loaded_at) for n in ids],
            "raw_payment": [
                (n, n, "", "completed", n % 2, day, loaded_at) for n in ids
            ],
            "claims": [(n, 1, n, None, loaded_at) for n in ids],
        }

    with settings(spark, {RANGE_SETTING: "10"}):
        job = kind(
            warehouse,
            *[read_source(spark, odd_dir, name) for name in kind.static_sources],
        )
    job.catch_up(
        write_input_batch(
            tmp_path, 0, **make_source_rows(range(40), datetime(2024, 1, 1))
        )
    )
    # The daily counts table grows only with the number of days, so it is not partitioned.
    partitioned_tables = job.tables[1:] if kind is DailyOrderCounts else job.tables
    other_files = {
        file for file in list_data_files(*partitioned_tables) if "id=2/" not in file
    }
    with unreadable(other_files):
        job.catch_up(
            write_input_batch(
                tmp_path, 1, **make_source_rows([25], datetime(2024, 1, 2))
            )
        )
    assert other_files and other_files <= list_data_files(*partitioned_tables)


def test_compaction_bounds_file_count_and_removes_superseded_files(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallymart.streaming.job.BATCHES_PER_COMPACTION", 3)
    job = LiveOrderFacts(warehouse)
    day = date(2024, 1, 1)
    for n in range(4):
        order = (n, 1, day, "placed", None)
        payment = (n, n - 1, "coupon", "", 5, day, None)
        job.catch_up(
            write_input_batch(tmp_path, n, raw_orders=[order], raw_payment=[payment])
        )
    file_counts = [
        len(list(Path(table.path).rglob("*.parquet"))) for table in job.tables
    ]
    assert (job.result().count(), file_counts) == (4, [2, 1, 1])
