"""Tests for when a model's output is repartitioned before writing."""

from datetime import date

import pytest

from tallymart.operators.sizes import LARGE_INPUT_SETTING
from tallymart.plans.models import Project
from tallymart.plans.sql import ORDER_FACTS_SQL, PUBLISHED_REPORT_SQL
from tallymart.session import settings
from tests.support import (
    assert_matches_sql,
    list_data_files,
    get_partition_dirs,
    write_sources,
)


@pytest.mark.parametrize(("years", "files_each"), [(2, 3), (70, 1)])
def test_large_write_repartitions_only_with_many_date_partitions(
    spark, tmp_path, years, files_each
):
    orders = [
        (n, 1, date(1950 + n // 3, 1, 1), "placed", None) for n in range(3 * years)
    ]
    source_dir = write_sources(tmp_path / "raw", raw_orders=orders)
    project = Project(spark, source_dir, str(tmp_path / "marts"))
    expected_sql = {
        "fct_orders": ORDER_FACTS_SQL,
        "order_analytics": PUBLISHED_REPORT_SQL,
    }
    with settings(
        spark, {LARGE_INPUT_SETTING: "0", "spark.sql.files.minPartitionNum": "12"}
    ):
        for model_name, sql in expected_sql.items():
            assert_matches_sql(
                project.build_model(model_name, quarantine=True), source_dir, sql
            )
    files = list_data_files(project.table("fct_orders"))
    assert (len(get_partition_dirs(files)), len(files)) == (years, years * files_each)
