"""Test that refreshing large tables avoids unnecessary shuffles."""

import re
from datetime import date, datetime

from tallymart.incremental.facts import OrderFacts
from tallymart.incremental.progress import Batch
from tallymart.operators.id_sets import IdBitmap
from tallymart.operators.sizes import LARGE_INPUT_SETTING
from tallymart.session import settings, create_local_df
from tallymart.sources.catalog import read_source
from tests.support import to_multiset, list_data_files, write_sources

DAY = date(2023, 5, 1)
LOADED = datetime(2023, 5, 2)
ORDERS = [(n, n, DAY, "placed", LOADED) for n in range(6000)]


def test_id_bitmap_splits_rows_by_exact_membership(spark, at_either_size):
    member_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_member_ids = [None, -64, 1, 62, 65, 2**63 - 2]
    bitmap = IdBitmap(
        create_local_df(spark, [(n,) for n in [*member_ids, 0, None]], "id bigint"),
        "id",
    )
    df = create_local_df(
        spark, [(n,) for n in 2 * (member_ids + non_member_ids)], "id bigint"
    )
    assert to_multiset(bitmap.inside(df)) == {(n,): 2 for n in member_ids}
    assert to_multiset(bitmap.outside(df)) == {(n,): 2 for n in non_member_ids}


def test_large_payment_batch_does_not_shuffle_existing_facts(
    spark, warehouse, tmp_path, capsys
):
    job = OrderFacts(warehouse)
    job.update(write_sources(tmp_path / "first", raw_orders=ORDERS))
    payments = [(n, n, "coupon", "completed", 5, DAY, LOADED) for n in range(1, 6000)]
    incremental_dir = write_sources(tmp_path / "later", raw_payment=payments)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        batch = Batch(
            1, {name: read_source(spark, incremental_dir, name) for name in job.sources}
        )
        unchanged_df = job.changes(batch).kept(job.table.read())
        unchanged_df.explain()
    assert not re.findall(r"\bExchange|Sort", capsys.readouterr().out)
    assert to_multiset(unchanged_df.select("order_id")) == {(0,): 1}


def test_large_initial_load_preserves_input_partitioning(spark, warehouse, tmp_path):
    job = OrderFacts(warehouse)
    with settings(
        spark, {LARGE_INPUT_SETTING: "0", "spark.sql.files.minPartitionNum": "3"}
    ):
        job.update(write_sources(tmp_path, raw_orders=ORDERS))
    assert len(list_data_files(job.orders)) == 3 and job.orders.read().count() == len(
        ORDERS
    )
