"""Tests for the claims report using small, hand-written tables."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallymart.claims.report import claim_report
from tallymart.claims.statistics import claim_provider_stats
from tallymart.sinks.exports import latest_export_path
from tests.support import to_multiset, collect_tuples, write_sources


@pytest.fixture
def claims_dir(spark, tmp_path):
    # Synthetic data: duplicate and null provider names, plus an unknown patient and provider.
    claims = [(1, 1, "100"), (2, 2, "50.01"), (1, 3, "-0.5"), (2, 4, None)]
    claims += [(9, 1, "25"), (1, 8, "5")]
    return write_sources(
        tmp_path / "claims",
        patients=[(1, "Pat"), (2, "Quinn")],
        providers=[
            (1, "Lee", "Heart"),
            (2, "Lee", "Lung"),
            (3, None, "Lab"),
            (4, "Kim", "Skin"),
        ],
        claims=[
            (n, *ids, amount and Decimal(amount), None)
            for n, (*ids, amount) in enumerate(claims)
        ],
    )


def test_statistics_group_by_provider_name_and_include_unknown_patients(
    spark, claims_dir
):
    lee_stats = (Decimal("175.01"), Decimal("58.34"), 3)
    assert to_multiset(claim_provider_stats(spark, claims_dir)) == to_multiset(
        [
            (1, "Pat", "Lee", "Heart", Decimal("100"), *lee_stats),
            (2, "Quinn", "Lee", "Lung", Decimal("50.01"), *lee_stats),
            (1, "Pat", None, "Lab", Decimal("-0.5"), None, None, 0),
            (2, "Quinn", "Kim", "Skin", None, None, None, 1),
        ]
    )


def test_report_files_contain_complete_records_from_latest_run(
    spark, odd_dir, claims_dir, tmp_path
):
    claim_report(spark, odd_dir, str(tmp_path))
    records = [
        record
        for (record,) in collect_tuples(claim_report(spark, claims_dir, str(tmp_path)))
    ]
    files = Path(latest_export_path(spark, f"{tmp_path}/claim_report")).glob("part-*")
    lines = [line for path in files for line in path.read_text("utf-8").splitlines()]
    assert sorted(
        "\n".join(lines[n : n + 9]) for n in range(0, len(lines), 9)
    ) == sorted(records)
    assert [
        "Patient ID: 1",
        "Patient Name: Pat",
        "Provider Name: ",
        "Specialty: Lab",
        "Claim Amount: -0.50",
        "Total Claim Amount for Provider: ",
        "Average Claim Amount for Provider: ",
        "Claim Count for Provider: 0",
        "-" * 29,
    ] in [record.split("\n") for record in records]
