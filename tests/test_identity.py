"""Tests for address clustering, near-duplicate detection and customer entity resolution."""

import random

import pytest

from tallymart.identity.addresses import (
    address_near_duplicates,
    customer_address_clusters,
)
from tallymart.identity.people import customer_entity_resolution
from tallymart.identity.sql import NEAR_DUPLICATES_SQL, STANDARD_ADDRESSES_SQL
from tallymart.plans.sql import STAGED_CUSTOMERS_SQL
from tests.brute_force import brute_force_components
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    collect_tuples,
    write_sources,
)

ENTRIES_SQL = f"""
SELECT id, customer_id, standardized_address_final AS text
FROM addresses JOIN ({STANDARD_ADDRESSES_SQL}) USING (id)
"""


@pytest.fixture(params=["generated", "odd"])
def source_dir(request, data_dir, odd_dir):
    if request.param == "generated":
        return f"{data_dir}/sf0.01"
    request.getfixturevalue("as_if_large")
    return odd_dir


def test_clusters_include_all_customers_connected_by_shared_addresses(
    spark, source_dir
):
    first_customer_by_address, edges = {}, []
    for _, customer_id, address in collect_tuples(run_sql(source_dir, ENTRIES_SQL)):
        if customer_id is not None:
            edges.append((customer_id, customer_id))
            if address and address.strip(" "):
                edges.append(
                    (
                        customer_id,
                        first_customer_by_address.setdefault(address, customer_id),
                    )
                )
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in brute_force_components(edges).items()
    ]
    assert to_multiset(customer_address_clusters(spark, source_dir)) == to_multiset(
        expected
    )


def test_finds_all_near_duplicate_addresses(spark, source_dir):
    assert_matches_sql(
        address_near_duplicates(spark, source_dir), source_dir, NEAR_DUPLICATES_SQL
    )


def test_entity_resolution_merges_only_high_confidence_matches(spark, tmp_path):
    # Synthetic data: 300 unrelated customers, a third named Ann B., plus hand-written cases.
    rng = random.Random(11)
    rare_names = {
        n: "".join(rng.choices("bcdfghjklm", k=8)) for n in range(100, 400) if n % 3
    }
    accounts = {
        n: (rare_names.get(n, "Ann"), "B.", f"{n} Far Rd") for n in range(100, 400)
    }
    accounts |= {n: (*accounts[n][:2], "1 Depot St") for n in range(100, 200)}
    accounts |= {
        1: ("Philippa", "Q.", "5 Linden Ave"),
        2: (" PHILIPPA", "Quill", "5 Lindne Avenue"),
        3: ("Bartholomew", "Q.", "5 Linden Ave."),
        4: ("Philippa", "Q.", "77 Other Ln"),
        5: ("Evangeline", "Z.", "8 Mill Dr"),
        6: ("Evangeline", "Z.", "8 MILL DRIVE"),
        7: (None, None, "8 Mill Dr"),
    }
    source_dir = write_sources(
        tmp_path,
        raw_customers=[(n, first, last) for n, (first, last, _) in accounts.items()]
        * 2,
        addresses=[(n, n, address, None) for n, (*_, address) in accounts.items()],
    )
    entities_df = customer_entity_resolution(spark, source_dir).select(
        "customer_id", "entity_id"
    )
    assert to_multiset(entities_df) == to_multiset(
        [(n, {2: 1, 6: 5}.get(n, n)) for n in accounts]
    )


def test_entity_keys_cover_all_records_and_are_consistent_per_account(
    spark, odd_dir, as_if_large
):
    resolved = collect_tuples(customer_entity_resolution(spark, odd_dir))
    records = run_sql(odd_dir, f"SELECT DISTINCT * FROM ({STAGED_CUSTOMERS_SQL})")
    assert to_multiset([row[:4] for row in resolved]) == to_multiset(records)
    customer_key_pairs = {(row[0], row[4]) for row in resolved if row[0] is not None}
    assert len(customer_key_pairs) == len(
        {customer_id for customer_id, _ in customer_key_pairs}
    )
    null_id_keys = [row[4] for row in resolved if row[0] is None]
    assert (
        len(set(null_id_keys) - {key for _, key in customer_key_pairs})
        == len(null_id_keys)
        > 0
    )
