"""Address standardization, address history, customer clustering and near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.addresses import (
    address_stages,
    is_same_address,
    standardize_address,
)
from tallymart.functions.dates import day_of
from tallymart.incremental.history import build_validity_periods
from tallymart.operators.components import connected_components
from tallymart.operators.joins import filter_above_group_min
from tallymart.operators.ordered import OrderedGroups, as_of_join
from tallymart.operators.rows import get_latest_rows, select_not_null, filter_not_null
from tallymart.operators.sizes import spread
from tallymart.operators.typos import find_typo_pairs
from tallymart.plans.staging import read_orders
from tallymart.scratch import materialize
from tallymart.sources.catalog import read_source


def address_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowercase each address and expand its street type abbreviations."""
    standardized = standardize_address("address").alias("standardized_address_final")
    return read_source(spark, source_dir, "addresses").select("id", standardized)


def address_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all 13 standardization stages for each address, to trace which rule changed it."""
    addresses = read_source(spark, source_dir, "addresses").select("id", "address")
    return addresses.withColumns(address_stages("address")).drop("address")


def attach_addresses(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join each order row to its customer's latest address as of the end of the order date."""
    updates = filter_not_null(addresses, "address").select(
        "customer_id",
        day_of("updated_at").alias("order_date"),
        "updated_at",
        F.col("id").alias("address_id"),
        standardize_address("address").alias("standardized_address_final"),
    )
    order_keys = orders.select("order_id", "customer_id", "order_date")
    tiebreakers = ["updated_at", "address_id"]
    return as_of_join(
        order_keys, updates, "customer_id", "order_date", tiebreakers
    ).drop("updated_at")


def order_address_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each order with its customer's standardized address as of the order date."""
    addresses = read_source(spark, source_dir, "addresses")
    return attach_addresses(read_orders(spark, source_dir), addresses)


def build_address_history(addresses: DataFrame) -> DataFrame:
    """Build each customer's standardized address history with validity periods (SCD Type 2).

    An update that matches the previous address according to ``is_same_address`` does not start a
    new period, and addresses with no letters or digits are ignored. Timestamp ties are broken by
    the highest id. Each period keeps the spelling of its first record.
    """

    def is_unchanged(current: Column, previous: Column) -> Column:
        return is_same_address(current["address"], previous["address"])

    valid_addresses = spread(addresses).filter(F.col("address").rlike(r"[\p{L}\p{N}]"))
    updates = valid_addresses.select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        "id",
        standardize_address("address").alias("address"),
    )
    deduplicated = get_latest_rows(updates, ["customer_id", "valid_from"], "id").drop(
        "id"
    )
    groups = OrderedGroups(
        filter_not_null(addresses, "customer_id"), ["customer_id"], ["valid_from"]
    )
    return build_validity_periods(deduplicated, "customer_id", groups, is_unchanged)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build customer address history with validity periods for point-in-time joins."""
    return build_address_history(read_source(spark, source_dir, "addresses"))


def link_by_value(df: DataFrame, node_column: str, *value_columns: str) -> DataFrame:
    """Return edges linking each node to the smallest node with the same ``value_columns``."""
    return filter_above_group_min(df, value_columns, node_column, "hub").select(
        node_column, "hub"
    )


def distinct_customer_addresses(addresses: DataFrame) -> DataFrame:
    """Deduplicate on ``customer_id`` and standardized ``address``, excluding blank addresses."""
    return (
        filter_not_null(spread(addresses), "customer_id")
        .filter(F.trim("address") != "")
        .groupBy("customer_id", standardize_address("address").alias("address"))
        .agg(F.min("id").alias("id"))
    )


def cluster_customers(addresses: DataFrame) -> DataFrame:
    """Cluster customers by shared address, returning each customer's cluster id and size.

    Clusters are connected components, identified by their smallest customer id.
    """
    edges = link_by_value(
        materialize(distinct_customer_addresses(addresses)), "customer_id", "address"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    customers = select_not_null(addresses, "customer_id").distinct()
    return customers.join(clusters, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def customer_address_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared address."""
    return cluster_customers(read_source(spark, source_dir, "addresses"))


def find_near_duplicate_addresses(standardized: DataFrame) -> DataFrame:
    """Return address pairs with an edit distance of one or two, blocking on house number.

    Each distinct standardized ``address`` is represented by its smallest ``id``.
    """
    deduplicated = standardized.groupBy(F.col("address").alias("text")).agg(
        F.min("id").alias("id")
    )
    with_blocking_key = materialize(
        deduplicated.withColumn("block", F.regexp_extract("text", r"\A[0-9]+", 0))
    )
    return find_typo_pairs(with_blocking_key.filter(F.col("block") != ""))


def address_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of standardized addresses that differ by a typo, as candidates for merging."""
    addresses = spread(read_source(spark, source_dir, "addresses"))
    return find_near_duplicate_addresses(
        addresses.withColumn("address", standardize_address("address"))
    )
