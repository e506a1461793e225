"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from tallymart import defaults
from tallymart.cli import build_parser, jobs, main
from tallymart.plans.sql import STAGED_ORDERS_SQL
from tallymart.sinks.warehouse import Warehouse
from tallymart.streaming.payments import StagedPayments
from tests.support import assert_matches_sql, write_file


def test_every_job_is_a_documented_command():
    assert {"build_all_models", "dq_suite", "check_freshness", "bulk_load"} < set(
        jobs()
    )
    assert all(inspect.getdoc(job) for job in jobs().values())
    assert "read_shop" not in build_parser().format_help()


def test_options_match_job_parameters():
    dir_args = ["--source-dir", "raw", "--output-dir", "marts"]
    args = build_parser().parse_args(
        ["fct_orders_backfill", *dir_args, "--first", "2023-11-05"]
    )
    assert (args.first, args.last) == (date(2023, 11, 5), defaults.BACKFILL_LAST_DAY)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["fct_orders", "--source-dir", "raw"])


def test_save_option_writes_result_as_parquet(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "staged")
    assert main(["stg_orders", "--source-dir", odd_dir, "--save", output_path]) == 0
    assert_matches_sql(spark.read.parquet(output_path), odd_dir, STAGED_ORDERS_SQL)


def test_exit_code_is_nonzero_on_model_failure_but_not_on_warning(
    odd_dir, tmp_path, capsys
):
    build_args = [
        "build_all_models",
        "--source-dir",
        odd_dir,
        "--output-dir",
        str(tmp_path),
        "--models",
    ]
    assert main([*build_args, "stg_orders", "fct_orders"]) == 0
    assert main([*build_args, "order_analytics"]) == 1
    assert main(["check_freshness", "--source-dir", odd_dir]) == 0
    assert "warn" in capsys.readouterr().out


def test_exit_code_is_nonzero_on_rebuild_or_audit_failure(odd_dir, tmp_path):
    dir_args = ["--source-dir", odd_dir, "--output-dir", str(tmp_path)]
    assert main(["rebuild_fresher_sources", *dir_args]) == 1
    assert main(["rebuild_fresher_sources", *dir_args]) == 0
    assert main(["publish_order_analytics", *dir_args]) == 0
    assert main(["audit", *dir_args[2:]]) == 1
    assert build_parser().parse_args(["dq_suite", *dir_args, "--stored"]).stored is True


def test_follow_processes_pending_inbox_files(spark, tmp_path):
    write_file(
        tmp_path / "raw_payment" / "0.parquet", "raw_payment", [(1, *[None] * 6)]
    )
    dir_args = ["--inbox", str(tmp_path), "--output-dir", str(tmp_path / "marts")]
    assert main(["follow", "live_staged_payments", *dir_args]) == 0
    assert (
        StagedPayments(Warehouse(spark, str(tmp_path / "marts"))).result().count() == 1
    )
