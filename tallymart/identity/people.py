"""Customer entity resolution: identify the records that belong to the same person.

Records sharing a customer id form one account. Two accounts are a candidate pair if they share an
address, allowing for typos, and have compatible names. The match probability depends on the name's
frequency and the number of accounts at the address: two 'Ann B.' accounts in one flat are a match,
but two at a pickup depot are not. Name frequencies come from the data, and the duplicate account
rate is estimated without labels by expectation maximisation, following Fellegi and Sunter (1969).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.addresses import (
    address_match_key,
    standardize_address,
    strip_postcode,
)
from tallymart.functions.keys import surrogate_key
from tallymart.identity.addresses import (
    find_near_duplicate_addresses,
    link_by_value,
    distinct_customer_addresses,
)
from tallymart.operators.components import connected_components
from tallymart.operators.joins import lookup_join
from tallymart.operators.rows import filter_not_null
from tallymart.operators.sizes import with_accurate_size, spread
from tallymart.operators.typos import find_typo_pairs
from tallymart.plans.staging import stage_customers
from tallymart.scratch import materialize
from tallymart.session import run_in_parallel
from tallymart.sources.catalog import read_source

MIN_PROBABILITY = 0.9

# Approximate number of spellings at edit distance 0, 1 and 2 from a first name. The more variants
# there are, the less likely a typo is to produce any particular one.
_SPELLING_VARIANT_COUNTS = (1, 400, 80_000)

# Prior: one in ten pairs of accounts sharing an address is a match.
_PRIOR_MATCHES, _PRIOR_PAIRS = 1, 10
_EM_STEPS = 100


def score_account_pairs(raw_customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return candidate pairs (``customer_a``, ``customer_b``) with their match ``probability``."""
    tasks = [
        partial(_normalize_names, raw_customers),
        partial(_resolve_addresses, addresses),
    ]
    names, places = run_in_parallel(addresses.sparkSession, tasks)
    residents = materialize(lookup_join(places, names, "customer_id", "inner"))
    households = materialize(
        residents.groupBy("place").count().filter(F.col("count") > 1)
    )
    co_residents = lookup_join(residents, households, "place", "left_semi")
    candidates = materialize(
        _with_chance_match_rate(_candidate_pairs(co_residents), names, households)
    )
    co_resident_count = households.agg(F.sum(F.col("count") - 1)).first()[0] or 0
    probability = _fit_match_probability(candidates, co_resident_count)
    return candidates.select(
        "customer_a", "customer_b", probability.alias("probability")
    )


def resolve_customers(
    raw_customers: DataFrame,
    addresses: DataFrame,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return distinct staged customers with an ``entity_key`` to use instead of ``surr_col``.

    ``entity_id`` is the entity's smallest customer id and ``accounts`` is its number of ids.
    ``match_probability`` is the score of the account's best candidate, merged or not, or null if it
    has none. A record with a null id has no addresses to match on, so it remains a separate entity.
    """
    pairs = score_account_pairs(raw_customers, addresses)
    id_columns = ("customer_a", "customer_b")
    matches = pairs.filter(F.col("probability") >= min_probability).select(*id_columns)
    components = connected_components(matches).withColumnRenamed("node", "customer_id")
    scored_accounts = (
        pairs.select(
            F.explode(F.array(*id_columns)).alias("customer_id"), "probability"
        )
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
        .join(components, "customer_id", "left")
    )
    records = stage_customers(raw_customers)
    entity_id = F.coalesce("component", "customer_id")
    natural_key = F.coalesce(
        entity_id.cast("string"), F.to_json(F.array("first_name", "last_name"))
    )
    return lookup_join(
        records.distinct(),
        with_accurate_size(scored_accounts),
        "customer_id",
        probe=records,
    ).select(
        *records.columns,
        surrogate_key(natural_key).alias("entity_key"),
        entity_id.alias("entity_id"),
        F.coalesce("size", entity_id.isNotNull().cast("bigint")).alias("accounts"),
        "match_probability",
    )


def customer_entity_resolution(
    spark: SparkSession, source_dir: str, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Assign customer records one key per person, distinguishing people with the same name."""
    customers = read_source(spark, source_dir, "raw_customers")
    addresses = read_source(spark, source_dir, "addresses")
    return resolve_customers(customers, addresses, min_probability)


def match_app_accounts(
    app_accounts: DataFrame,
    raw_customers: DataFrame,
    addresses: DataFrame,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return one row per app account id, with the matching shop customer if there is one.

    ``entity_id`` is the person's smallest id in either system, so their app accounts share it.
    ``customer_id`` is their smallest shop id, or null for a new customer. Address matching ignores
    punctuation and postcodes, because users often re-enter addresses with these changed or omitted.
    """
    app_addresses = app_accounts.select(F.col("id").alias("customer_id"), "address")
    all_addresses = addresses.select(*app_addresses.columns).union(app_addresses)
    street = strip_postcode(standardize_address("address"))
    normalized_addresses = all_addresses.withColumn(
        "address", address_match_key(street)
    )
    resolved = resolve_customers(
        raw_customers.union(app_accounts.select(*raw_customers.columns)),
        normalized_addresses.withColumn("id", F.xxhash64("address")),
        min_probability,
    )
    accounts = resolved.select("customer_id", "entity_id", "match_probability")
    accounts = materialize(accounts.distinct())

    def filter_by_source(source: DataFrame) -> DataFrame:
        ids = source.select(F.col("id").alias("customer_id")).distinct()
        return accounts.join(ids, "customer_id", "left_semi")

    shop_ids = (
        filter_by_source(raw_customers).groupBy("entity_id").agg(F.min("customer_id"))
    )
    app_entities = filter_by_source(app_accounts).withColumnRenamed(
        "customer_id", "account_id"
    )
    matched = lookup_join(
        app_entities,
        shop_ids.toDF("entity_id", "customer_id"),
        "entity_id",
        probe=accounts,
    )
    return matched.select("account_id", "entity_id", "customer_id", "match_probability")


def app_account_matches(
    spark: SparkSession, source_dir: str, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Link app accounts to existing customers and to other app accounts of the same person."""
    sources = ("app_accounts", "raw_customers", "addresses")
    return match_app_accounts(
        *[read_source(spark, source_dir, n) for n in sources], min_probability
    )


def _normalize_names(raw_customers: DataFrame) -> DataFrame:
    """Return each account's most complete name, lowercased and with non-letters removed."""
    first, last = F.col("first"), F.col("last")
    normalized = filter_not_null(spread(raw_customers), *raw_customers.columns).select(
        F.col("id").alias("customer_id"),
        *[
            F.regexp_replace(F.lower(f"{n}_name"), r"\P{L}", "").alias(n)
            for n in ("first", "last")
        ],
    )
    most_complete = F.max(
        F.struct(F.length(first) * F.length(last), first, last)
    ).alias("name")
    names = normalized.groupBy("customer_id").agg(most_complete)
    materialized = materialize(names.select("customer_id", "name.first", "name.last"))
    return materialized.filter((first != "") & (last != ""))


def _resolve_addresses(addresses: DataFrame) -> DataFrame:
    """Return each account's ``place`` ids. Addresses that differ only by typos share an id."""
    customer_addresses = materialize(distinct_customer_addresses(addresses))
    nodes = customer_addresses.groupBy("address").agg(F.min("id").alias("node"))
    components = connected_components(
        find_near_duplicate_addresses(customer_addresses).drop("distance")
    )
    return materialize(
        lookup_join(
            customer_addresses, nodes.join(components, "node", "left"), "address"
        )
        .select("customer_id", F.coalesce("component", "node").alias("place"))
        .distinct()
    )


def _candidate_pairs(residents: DataFrame) -> DataFrame:
    """Return pairs (``a``, ``b``) at one place with compatible last names and similar first names.

    Accounts with identical names are paired only with the first account in their group, which
    represents the group in fuzzy matching.
    """
    residents = residents.withColumn(
        "id", F.struct("customer_id", "place", "first", "last")
    )
    exact_matches = link_by_value(residents, "id", "place", "first", "last")
    distinct_names = materialize(
        residents.groupBy("place", F.col("first").alias("text"), "last")
        .agg(F.min("id").alias("id"))
        .withColumn("block", F.concat_ws(" ", "place", F.substring("last", 1, 1)))
    )
    min_last_name_length = F.least(F.length("a.last"), F.length("b.last"))
    return materialize(
        exact_matches.withColumn("edits", F.lit(0))
        .union(find_typo_pairs(distinct_names))
        .toDF("a", "b", "edits")
        .filter(
            (min_last_name_length == 1) | (F.levenshtein("a.last", "b.last", 1) >= 0)
        )
    )


def _with_chance_match_rate(
    pairs: DataFrame, names: DataFrame, households: DataFrame
) -> DataFrame:
    """Add ``coincidence``, the expected rate of chance matches with other people at the address."""
    account_count = max(1, names.count())
    first_counts = names.groupBy("first").count()
    last_variants = F.array_distinct(F.array("last", F.substring("last", 1, 1)))
    last_counts = (
        names.select(F.explode(last_variants).alias("last")).groupBy("last").count()
    )
    pairs = pairs.select(
        F.col("a.customer_id").alias("customer_a"),
        F.col("b.customer_id").alias("customer_b"),
        F.col("a.first").alias("first_a"),
        F.col("b.first").alias("first_b"),
        F.least("a.last", "b.last").alias("last"),
        "a.place",
        "edits",
    )
    frequencies = {
        "first_a": first_counts,
        "first_b": first_counts,
        "last": last_counts,
        "place": households,
    }
    enriched = pairs
    for key, counts in frequencies.items():
        enriched = lookup_join(
            enriched, counts.toDF(key, f"with_{key}"), key, probe=pairs
        )

    edits = F.col("edits")
    same_name_count = F.least("with_first_a", "with_first_b") - F.when(
        edits == 0, 2
    ).otherwise(1)
    first_name_rate = (
        same_name_count * F.lit(list(_SPELLING_VARIANT_COUNTS))[edits] + 0.5
    ) / account_count
    chance_rate = (
        (F.col("with_place") - 1) * first_name_rate * F.col("with_last") / account_count
    )
    return enriched.select(
        "customer_a", "customer_b", edits, chance_rate.alias("coincidence")
    )


def _fit_match_probability(candidates: DataFrame, co_resident_count: int) -> Column:
    """Fit the co-resident match rate per edit distance and return the match probability column.

    Fitting needs only a histogram of the candidates, which has a few hundred bins.
    """
    binned = F.exp(F.round(F.log("coincidence"), 1))
    histogram = candidates.groupBy("edits", binned).count().collect()
    match_rates = [_PRIOR_MATCHES / _PRIOR_PAIRS] * len(_SPELLING_VARIANT_COUNTS)
    for _ in range(_EM_STEPS):
        matches = [_PRIOR_MATCHES] * len(_SPELLING_VARIANT_COUNTS)
        for edits, chance_rate, pair_count in histogram:
            matches[edits] += (
                pair_count * match_rates[edits] / (match_rates[edits] + chance_rate)
            )
        match_rates = [
            match_count / (_PRIOR_PAIRS + co_resident_count) for match_count in matches
        ]
    match_rate = F.lit(match_rates)[F.col("edits")]
    return match_rate / (match_rate + F.col("coincidence"))
