"""Tests for orphan foreign key detection on tables treated as large."""

from tallymart.operators.sizes import TASK_ROWS_SETTING
from tallymart.quality.checks import find_orphan_keys
from tallymart.session import settings, create_local_df
from tests.support import to_multiset, largest_partition_share


def test_orphan_key_check_scales_partitions_with_row_count(spark, as_if_large):
    foreign_keys = [*range(500), *[1, 499, None] * 100]
    child_df = create_local_df(spark, [(n,) for n in foreign_keys], "parent_id int")
    parent_df = create_local_df(
        spark, [(n,) for n in [*range(100), *[2, None] * 100]], "id bigint"
    )
    with settings(spark, {TASK_ROWS_SETTING: "50"}):
        orphans_df = find_orphan_keys(child_df, "parent_id", parent_df, "id")
    assert orphans_df.dtypes == [("value", "int"), ("n_records", "bigint")]
    assert to_multiset(orphans_df) == to_multiset(
        [(n, 1) for n in range(100, 499)] + [(499, 101)]
    )
    assert largest_partition_share(orphans_df) < 0.1
