"""Tests for table sinks, file exports and checkpoint storage."""

from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallymart.folders import Folder
from tallymart.operators.hot_keys import SLICE_ROWS_SETTING
from tallymart.scratch import checkpoint_dir, materialize, short_lived_results
from tallymart.session import (
    SPARK_ERRORS,
    build_session,
    run_in_parallel,
    settings,
    shuffle_partitions,
    clone_session,
    create_local_df,
)
from tallymart.sinks.exports import (
    latest_export_path,
    export_csv,
    export_text,
    read_csv,
)
from tallymart.sinks.tables import Table
from tallymart.sinks.warehouse import PERIOD_SETTING, Warehouse, compact, rewrite
from tests.support import (
    Stopped,
    to_multiset,
    inject_failure,
    list_data_files,
    get_partition_dirs,
    collect_tuples,
)

JANUARY = date(2024, 1, 9)
FEBRUARY = date(2024, 2, 9)


def make_dated_df(spark, *rows):
    return create_local_df(spark, rows, "id int, day date")


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("t").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_data_and_progress_persist_across_runs(spark, warehouse):
    table = warehouse.table("t").replace(
        make_dated_df(spark, (0, None)), superseded=True
    )
    table.replace(make_dated_df(spark, (1, JANUARY)), source="a")
    for step in range(2, 6):
        table.append(make_dated_df(spark, (step, None)), step=step)
    reopened = warehouse.table("t")
    assert sorted(n for n, _ in collect_tuples(reopened.read())) == [1, 2, 3, 4, 5]
    assert reopened.progress == {"source": "a", "step": 5}


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_rolls_back_without_orphan_files(spark, warehouse, write):
    table = warehouse.table("t").replace(make_dated_df(spark, (1, JANUARY)), step=1)
    with pytest.raises(SPARK_ERRORS):
        write(table, inject_failure(table.read()), step=2)
    assert (collect_tuples(table.read()), table.progress) == (
        [(1, JANUARY)],
        {"step": 1},
    )
    assert [entry.name for entry in Path(table.path).iterdir()] == ["version=1"]


def test_replace_does_not_affect_existing_reader(spark, warehouse):
    table = warehouse.table("t").replace(make_dated_df(spark, (1, JANUARY)))
    snapshot_df = table.read()
    table.replace(make_dated_df(spark))
    assert (snapshot_df.count(), table.read().count()) == (1, 0)


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("t").replace(make_dated_df(spark, (1, JANUARY)))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))


def test_update_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.dated_table("t", "day")
    table.replace(make_dated_df(spark, (1, JANUARY), (2, FEBRUARY), (3, None)))
    files_before = list_data_files(table)
    affected_partitions = table.partitions_of(
        make_dated_df(spark, (0, FEBRUARY), (0, None))
    )
    table.update(
        affected_partitions,
        lambda df: df.withColumn("id", -F.col("id")),
        make_dated_df(spark),
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, JANUARY), (-2, FEBRUARY), (-3, None)]
    )
    assert get_partition_dirs(files_before & list_data_files(table)) == {
        "month_of_day=2024-01-01"
    }


def test_update_handles_mixed_partition_schemes(spark, warehouse):
    df = make_dated_df(spark, (1, JANUARY), (2, FEBRUARY))
    warehouse.table("t").replace(df)
    warehouse.dated_table("t", "day").append(df)
    with settings(spark, {PERIOD_SETTING: "day"}):
        table = warehouse.dated_table("t", "day").append(df)
    affected_partitions = table.partitions_of(make_dated_df(spark, (0, FEBRUARY)))
    table.update(
        affected_partitions,
        lambda stored_df: stored_df.filter(F.col("day") != FEBRUARY),
        make_dated_df(spark),
    )
    assert to_multiset(table.read()) == {(1, JANUARY): 3}


def test_compaction_rewrites_only_partitions_with_many_files(spark, warehouse):
    table = warehouse.dated_table("t", "day").replace(
        make_dated_df(spark, (9, JANUARY))
    )
    january_files = list_data_files(table)
    for step in range(3):
        table.append(make_dated_df(spark, (step, None)), step=step)
    assert len(
        list_data_files(compact(table)) - january_files
    ) == 1 and january_files < list_data_files(table)
    assert to_multiset(table.read()) == to_multiset(
        [(9, JANUARY), (0, None), (1, None), (2, None)]
    )
    assert table.progress == {"step": 2}


def test_plain_spark_reads_current_rows_by_path_and_table_name(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's here"), "plain").dated_table(
        "t", "day"
    )
    table.replace(make_dated_df(spark, (0, None))).replace(
        make_dated_df(spark, (1, JANUARY), (2, FEBRUARY))
    )
    rewrite(
        table,
        make_dated_df(spark, (3, FEBRUARY)),
        table.partitions_of(make_dated_df(spark, (0, FEBRUARY))),
    )
    table.append(make_dated_df(spark, (4, None)))
    reader_session = spark.newSession()
    expected = to_multiset([(1, JANUARY), (3, FEBRUARY), (4, None)])
    assert to_multiset(reader_session.table("plain.t")) == expected
    assert (
        to_multiset(reader_session.read.parquet(table.location).drop("month_of_day"))
        == expected
    )

    table.replace(make_dated_df(spark, (5, None)).withColumn("more", F.lit(1)))
    assert collect_tuples(spark.newSession().table("plain.t")) == [(5, None, 1)]


def test_replace_does_not_overwrite_unowned_catalog_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.theirs", path=str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError, match="not published by"):
        Warehouse(spark, str(tmp_path / "ours"), "default").table("theirs").replace(
            spark.range(1)
        )
    assert spark.table("default.theirs").count() == 3


@pytest.mark.parametrize("moves", range(1, 5))
def test_update_interrupted_during_file_moves_rolls_forward(
    spark, warehouse, monkeypatch, moves
):
    def move_or_fail(folder, *names, completed_moves=[], original_move=Folder.move):
        if len(completed_moves) == moves:
            raise Stopped()
        completed_moves.append(original_move(folder, *names))

    warehouse.table("t").replace(make_dated_df(spark, (1, JANUARY)), step=1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "move", move_or_fail)
        rewrite(warehouse.table("t"), make_dated_df(spark, (2, None)), step=2)
    table = warehouse.table("t")
    assert (collect_tuples(table.read()), table.progress) == ([(2, None)], {"step": 2})


@pytest.mark.parametrize("moves", range(4))
def test_read_during_update_keeps_table_consistent(
    spark, warehouse, monkeypatch, moves
):
    def move_with_interleaved_read(
        folder, *names, original_move=Folder.move_unless_gone
    ):
        if next(move_counter) == moves:
            observed_rows.extend(collect_tuples(warehouse.table("t").read()))
        original_move(folder, *names)

    table = warehouse.table("t").replace(make_dated_df(spark, (1, JANUARY)))
    move_counter = count()
    observed_rows = []
    monkeypatch.setattr(Folder, "move_unless_gone", move_with_interleaved_read)
    rewrite(warehouse.table("t"), make_dated_df(spark, (2, None)))
    assert observed_rows == collect_tuples(table.read()) == [(2, None)]


def test_run_deletes_only_its_own_superseded_files(spark, warehouse):
    def list_parquet_filenames():
        return {file.name for file in Path(warehouse.path("t")).rglob("*.parquet")}

    warehouse.table("t").replace(make_dated_df(spark, (0, None)))
    previous_run_files = list_parquet_filenames()
    table = warehouse.table("t")
    for step in range(1, 4):
        rewrite(table, make_dated_df(spark, (step, None)))
    assert list_parquet_filenames() == previous_run_files | {
        Path(file).name for file in list_data_files(table)
    }


@pytest.mark.parametrize("flags", [[True, False, None], [True], [False], []])
def test_single_write_splits_valid_and_rejected_rows(spark, warehouse, flags):
    table = warehouse.table("t")
    rejects_table = warehouse.table("rejects")
    df = create_local_df(spark, list(enumerate(flags)), "id int, fit boolean")
    valid, rejected = table.write_apart(df, rejects_table)
    assert not table.exists() and not rejects_table.exists()
    assert to_multiset(table.replace(valid).read()) == to_multiset(
        [(n,) for n, f in enumerate(flags) if f]
    )
    assert to_multiset(rejects_table.replace(rejected).read()) == to_multiset(
        [(n,) for n, f in enumerate(flags) if not f]
    )


def test_csv_export_round_trips_strings_and_is_replaced_on_rerun(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '""', "a,b", "\\", '\\"', "#", "Zoé"]
    texts += ["a\nb", "a\r\nb", "\r"]
    df = create_local_df(
        spark, [(text, n) for n, text in enumerate(texts)], "text string, id int"
    )
    export_csv(df.withColumn("part", F.lit("old")), str(tmp_path), "part")
    export_dir = export_csv(
        df.withColumn("part", F.col("id") % 2), str(tmp_path), "part"
    )
    assert sorted(path.name for path in Path(export_dir).glob("part=*")) == [
        "part=0",
        "part=1",
    ]
    assert to_multiset(read_csv(spark, export_dir, df.schema)) == to_multiset(df)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    df = create_local_df(spark, [("first",)], "line string")
    export_dir = export_text(df, str(tmp_path))
    with pytest.raises(SPARK_ERRORS):
        export_text(inject_failure(df), str(tmp_path))
    assert latest_export_path(spark, str(tmp_path)) == export_dir
    assert collect_tuples(spark.read.text(export_dir)) == [("first",)]
    assert (
        export_text(df, str(tmp_path))
        == latest_export_path(spark, str(tmp_path))
        != export_dir
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_results_cleans_up_only_its_own_scope(spark):
    def input_files_exist(df):
        return all(Path(urlparse(path).path).exists() for path in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with short_lived_results(spark):
        [scoped_df] = run_in_parallel(spark, [lambda: materialize(outer_df)])
        assert input_files_exist(scoped_df)
    assert input_files_exist(outer_df) and not input_files_exist(scoped_df)


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(spark)


def test_cloned_session_inherits_config_and_isolates_overrides(spark, tmp_path):
    build_session(conf={"spark.checkpoint.dir": str(tmp_path)})
    with settings(spark, {SLICE_ROWS_SETTING: "5"}):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert (
        cloned_session.conf.get(SLICE_ROWS_SETTING),
        checkpoint_dir(cloned_session),
    ) == ("5", str(tmp_path))
    assert (shuffle_partitions(cloned_session), shuffle_partitions(spark)) == (3, 8)
