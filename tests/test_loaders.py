"""Test bulk loads driven by a control table and payment ingestion from the landing zone."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymart.session import SPARK_ERRORS, create_local_df
from tallymart.sources.bulk_load import (
    append_to_catalog,
    catalog_sources,
    run_loads,
    target_table,
    verify_targets,
)
from tallymart.sources.catalog import SOURCES
from tallymart.sources.landing import ingest_payment_lines, parse_lines
from tests.support import (
    Stopped,
    to_multiset,
    inject_failure,
    stopping_at_commit,
    collect_tuples,
)


def make_control_table(spark, *mappings):
    rows = [(source, "raw", target, "core") for source, target in mappings]
    return create_local_df(spark, rows, SOURCES["metadata_table"].schema)


@pytest.fixture
def tables(spark):
    return {
        "a": create_local_df(spark, [(1, 2), (1, 2)], "x int, y int"),
        "b": create_local_df(spark, [(3, 4)], "y int, x int"),
        "c": create_local_df(spark, [(5, 6)], "x int, y int"),
        "b_narrow": create_local_df(spark, [(7,)], "x int"),
    }


def load(warehouse, tables, *mappings, **options):
    control_df = make_control_table(warehouse.spark, *mappings)
    report = run_loads(
        control_df, lambda _, name: tables[name], warehouse, dry_run=False, **options
    )
    return [status for (status,) in collect_tuples(report.select("status"))]


def stored(warehouse, table_name="t"):
    return to_multiset(target_table(warehouse, "core", table_name).read())


def test_dry_run_is_default_and_only_logs(spark, warehouse, tables, caplog):
    with caplog.at_level(logging.INFO, "tallymart"):
        plan = run_loads(
            make_control_table(spark, ("A", "T")),
            lambda _, name: tables[name],
            warehouse,
        )
    assert collect_tuples(plan) == [(1, "raw.a", "core.t", False)]
    assert "1 rows" in caplog.text and "raw.a" in caplog.text
    assert not Path(warehouse.path("")).exists()


def test_loads_match_columns_by_position_and_append_on_each_run(warehouse, tables):
    for _ in range(2):
        assert load(warehouse, tables, ("b", "t"), ("a", "t")) == ["loaded", "loaded"]
    assert stored(warehouse) == {(1, 2): 4, (3, 4): 2}


@pytest.mark.parametrize("bad_source", ["b_narrow", "b_unknown", "b_failing"])
def test_failed_load_appends_nothing_and_aborts_run(warehouse, tables, bad_source):
    tables["b_failing"] = inject_failure(tables["a"])
    statuses = load(warehouse, tables, ("a", "t"), (bad_source, "t"), ("c", "t"))
    assert statuses == ["loaded", "failed", "not_run"]
    assert stored(warehouse) == {(1, 2): 2}


@pytest.mark.parametrize("stopped_target", ["s", "t", "u"])
def test_restart_skips_completed_loads(warehouse, tables, monkeypatch, stopped_target):
    mappings = [("c", "s"), ("a", "t"), ("a", "t"), ("b", "u")]
    with stopping_at_commit(monkeypatch, f"core.{stopped_target}"), pytest.raises(
        Stopped
    ):
        load(warehouse, tables, *mappings, run_id="night")
    assert not target_table(warehouse, "core", stopped_target).exists()
    assert load(warehouse, tables, *mappings, run_id="night") == ["loaded"] * 4
    assert load(warehouse, {}, *mappings, run_id="night") == ["loaded"] * 4
    targets = verify_targets(
        make_control_table(warehouse.spark, *mappings), warehouse, "night"
    )
    assert to_multiset(targets) == to_multiset(
        [("core.s", 1, 1, 1), ("core.t", 2, 4, 1), ("core.u", 1, 1, 1)]
    )


def test_table_names_are_safe_from_sql_injection_and_path_traversal(
    spark, warehouse, tables
):
    # Synthetic table names that attempt path traversal or SQL injection.
    unsafe_names = ["../../escaped", "t; drop table t", "*"]
    assert (
        load(warehouse, tables, *[("c", name) for name in unsafe_names])
        == ["loaded"] * 3
    )
    assert [stored(warehouse, name) for name in unsafe_names] == [{(5, 6): 1}] * 3
    assert len(list(Path(warehouse.path("loaded")).iterdir())) == 3
    with pytest.raises(SPARK_ERRORS, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog_sources(spark)("default", "t` union select `1")


def test_reads_sources_from_catalog(spark, tables):
    tables["c"].createOrReplaceGlobalTempView("c")
    assert collect_tuples(catalog_sources(spark)("global_temp", "c")) == [(5, 6)]


@pytest.mark.parametrize(
    "bad", [("b_narrow", "t"), ("b_failing", "t"), ("c", "t_missing")]
)
def test_catalog_append_preserves_existing_rows_and_column_names(
    spark, tables, tmp_path, bad
):
    spark.sql("CREATE SCHEMA IF NOT EXISTS core")
    for name in "tu":
        tables["c"].write.saveAsTable(
            f"core.{name}", mode="overwrite", path=str(tmp_path / name)
        )
    tables["b_failing"] = tables["a"].union(inject_failure(tables["a"]))
    control_df = make_control_table(spark, ("B", "T"), ("b", "t"), bad, ("a", "u"))
    assert append_to_catalog(control_df, lambda _, name: tables[name]).count() == 4
    report = append_to_catalog(control_df, lambda _, name: tables[name], dry_run=False)

    expected = [("loaded", 2), ("loaded", 3), ("failed", None), ("not_run", None)]
    assert collect_tuples(report.select("status", "target_rows")) == expected
    target_df = spark.newSession().table("core.t")
    assert (target_df.columns, to_multiset(target_df)) == (
        ["x", "y"],
        {(5, 6): 1, (3, 4): 2},
    )
    assert spark.table("core.u").count() == 1 and not spark.catalog.tableExists(
        "core.t_missing"
    )


# Synthetic malformed payment lines, mapped to their expected rejection reasons.
BAD_LINES = {
    None: "not a JSON object",
    "": "not a JSON object",
    "[1]": "not a JSON object",
    '{"id": 1': "not a JSON object",
    '{"id": 1} x': "not a JSON object",
    '{"id": 1}, {"id": 2}': "not a JSON object",
    "{'id': 1}": "not a JSON object",
    '{"ID": 1}': "id is missing",
    '{"id": null, "meta": {"id": 1}}': "id is missing",
    '{"id": "1"}': "id is not a bigint",
    '{"id": 1.0}': "id is not a bigint",
    '{"id": 1e3}': "id is not a bigint",
    '{"id": 9223372036854775808}': "id is not a bigint",
    '{"id": 1, "state": 5, "amount": true}': "state is not a string; amount is not a bigint",
    '{"id": 1, "created": "2023-02-29"}': "created is not a date",
    '{"id": 1, "created": "2024-1-5"}': "created is not a date",
    '{"id": 1, "created": "31/01/2024"}': "created is not a date",
    '{"id": 1, "_batched_at": "2024-01-31T24:00:00"}': "_batched_at is not a timestamp_ntz",
    '{"id": 1, "_batched_at": "2024-01-31 09:30:00"}': "_batched_at is not a timestamp_ntz",
}


def parse_payloads(spark, payloads):
    lines_df = create_local_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    return parse_lines(lines_df, SOURCES["raw_payment"].schema, required=["id"])


def test_malformed_lines_are_rejected_with_reason(spark):
    assert (
        dict(
            collect_tuples(parse_payloads(spark, BAD_LINES).select("payload", "reason"))
        )
        == BAD_LINES
    )


def test_parser_accepts_reordered_keys_escapes_and_whitespace(spark):
    line = (
        ' { "_batched_at": "2024-01-31T09:30:00", "created": "02/29/2024", "memo": [{}], '
        '"state": " ch\\u00e8que", "amount": -9223372036854775808, "order_id": null, "id": 7 } '
    )
    expected = (
        7,
        None,
        None,
        " chèque",
        -(2**63),
        date(2024, 2, 29),
        datetime(2024, 1, 31, 9, 30),
    )
    assert collect_tuples(parse_payloads(spark, [line])) == [(line, *expected, None)]


def test_duplicate_keys_in_extra_fields_are_ignored(spark, warehouse):
    payloads = ['{"id":1,"memo":"a","memo":"b"}', '{"id":2,"x":{"a":1,"a":2}}']
    rows = [(line_id, "mon", payload) for line_id, payload in enumerate(payloads)]
    payments = warehouse.table("payments")
    quarantine = warehouse.table("quarantine")
    lines_df = create_local_df(spark, rows, SOURCES["payment_landing"].schema)
    ingest_payment_lines(lines_df, payments, quarantine)
    assert (
        to_multiset(payments.read().select("id")) == to_multiset([(1,), (2,)])
        and quarantine.read().isEmpty()
    )


def test_files_are_ingested_exactly_once_after_interruption(
    spark, warehouse, monkeypatch
):
    rows = [
        (1, "mon", '{"id": 1}'),
        (2, "mon", "?"),
        (3, "tue", "?"),
        (4, "wed", '{"id": 1}'),
    ]
    lines_df = create_local_df(spark, rows, SOURCES["payment_landing"].schema)
    payments = warehouse.table("payments")
    quarantine = warehouse.table("quarantine")
    first_batch_df = lines_df.filter(F.col("file_name") != "wed")
    with stopping_at_commit(monkeypatch, "payments"), pytest.raises(Stopped):
        ingest_payment_lines(first_batch_df, payments, quarantine)
    for batch_df in (first_batch_df, lines_df, lines_df):
        ingest_payment_lines(batch_df, payments, quarantine)
    assert to_multiset(payments.read().select("line_id", "id")) == to_multiset(
        [(1, 1), (4, 1)]
    )
    assert to_multiset(quarantine.read()) == to_multiset(
        [(*row, "not a JSON object") for row in rows[1:3]]
    )
