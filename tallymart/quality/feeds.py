"""Feed-level quality checks: missing orders, invalid state transitions and distribution drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import day_of, seconds_between
from tallymart.functions.money import ratio
from tallymart.incremental.history import changes
from tallymart.operators.joins import distinct_keys, semi_join
from tallymart.operators.joins import lookup_join
from tallymart.operators.ordered import OrderedGroups
from tallymart.operators.rows import get_latest_rows, union_all, filter_not_null
from tallymart.scratch import materialize
from tallymart.sources.catalog import SOURCES, read_source

# Low-cardinality columns to monitor for drift, by source.
CATEGORICAL_COLUMNS = {
    "raw_orders": ("state",),
    "raw_payment": ("payment_method", "state"),
    "revenue": ("channel",),
}

# Order states, in their expected sequence.
ORDER_LIFECYCLE = ("placed", "shipped", "completed", "return_pending", "returned")

# A day is flagged if its total variation distance exceeds this plus a margin for sampling noise.
MAX_DRIFT = 0.1


def reconcile_notices(notices: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return the first notice time, first load time and lag in seconds for each notified order.

    ``status`` is 'missing' if the order was never loaded, 'other_date' if its notices and loaded
    rows both have order dates but none in common, and otherwise 'loaded'.
    """
    notices = filter_not_null(notices, "id")
    raw_orders = semi_join(raw_orders, distinct_keys(notices, "id"))
    events = union_all(
        [
            notices.select(
                "id",
                day_of("order_date").alias("day"),
                F.col("order_date").alias("noticed_at"),
                F.lit(True).alias("is_notice"),
            ),
            raw_orders.select(
                "id",
                F.col("order_date").alias("day"),
                F.col("_etl_loaded_at").alias("loaded_at"),
                F.lit(False).alias("is_notice"),
            ),
        ]
    )
    min_timestamps = [F.min(name).alias(name) for name in ("noticed_at", "loaded_at")]
    has_notice = F.col("noticed")
    has_load = F.col("loaded")
    has_date = F.col("day").isNotNull()
    both_have_dates = F.bool_or(has_notice & has_date) & F.bool_or(has_load & has_date)
    status = (
        F.when(~F.bool_or(has_notice), None)
        .when(~F.bool_or(has_load), "missing")
        .when(
            both_have_dates & ~F.bool_or(has_notice & has_load & has_date), "other_date"
        )
        .otherwise("loaded")
    )
    return (
        events.groupBy(F.col("id").alias("order_id"), "day")
        .agg(
            F.bool_or("is_notice").alias("noticed"),
            F.bool_or(~F.col("is_notice")).alias("loaded"),
            *min_timestamps,
        )
        .groupBy("order_id")
        .agg(status.alias("status"), *min_timestamps)
        .filter(F.col("status").isNotNull())
        .withColumn("lag_seconds", seconds_between("noticed_at", "loaded_at"))
    )


def order_notice_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile new-order notices against the order feed to find missing or delayed orders."""
    notices = read_source(spark, source_dir, "trigger_new_orders")
    return reconcile_notices(notices, read_source(spark, source_dir, "raw_orders"))


def count_transitions(raw_orders: DataFrame) -> DataFrame:
    """Count transitions between order states, with the mean and max seconds in the prior state.

    ``direction`` is 'forward' or 'backward' relative to ``ORDER_LIFECYCLE``, or 'unlisted' if
    either state is not part of it.
    """
    loads = filter_not_null(raw_orders, "id", "_etl_loaded_at").select(
        "id", F.col("_etl_loaded_at").alias("valid_from"), "state"
    )
    by_order = OrderedGroups(loads, ["id"], ["valid_from"])
    deduplicated = get_latest_rows(
        by_order.gather(loads), ["id", "valid_from"], "valid_from"
    )
    state_entry = F.struct("state", "valid_from")
    transitions = by_order.scan(
        changes(deduplicated, "id", by_order), before={"left": state_entry}
    )
    seconds_in_state = seconds_between("left.valid_from", "valid_from")
    start, end = (
        F.nullifzero(
            F.array_position(F.lit(list(ORDER_LIFECYCLE)), F.col(state_column))
        )
        for state_column in ("from_state", "to_state")
    )
    direction = (
        F.when(start < end, "forward")
        .when(start > end, "backward")
        .otherwise("unlisted")
    )
    return (
        filter_not_null(transitions, "left")
        .groupBy(
            F.col("left.state").alias("from_state"), F.col("state").alias("to_state")
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds_in_state).alias("mean_seconds"),
            F.max(seconds_in_state).alias("max_seconds"),
        )
        .withColumn("direction", direction)
    )


def order_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize order state transitions and flag those that violate the order lifecycle."""
    return count_transitions(read_source(spark, source_dir, "raw_orders"))


def measure_drift(values: DataFrame, max_drift: float = MAX_DRIFT) -> DataFrame:
    """Compare each ``load_date``'s value distribution with the overall one, per source and column.

    ``drift`` is the total variation distance: the fraction of the day's rows whose ``value`` would
    have to change to match the overall distribution. ``top_value`` is the most overrepresented
    value. Null is treated as its own category.
    """
    column_keys = ["source_name", "column_name"]
    day_keys = [*column_keys, "load_date"]
    count = F.col("count")
    # Wrap the value in a struct to make the join key null-safe.
    counts = materialize(
        values.groupBy(*day_keys, F.struct("value").alias("key")).count()
    )
    with_totals = counts
    for name, keys in {
        "of_day": day_keys,
        "of_value": [*column_keys, "key"],
        "of_all": column_keys,
    }.items():
        totals = counts.groupBy(*keys).agg(F.sum(count).alias(name))
        with_totals = lookup_join(with_totals, totals, keys, "inner", probe=counts)

    share_diff = ratio(count, "of_day") - ratio("of_value", "of_all")
    has_drifted = F.col("drift") > max_drift + 1 / F.sqrt("row_count")
    return (
        with_totals.groupBy(*day_keys)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.greatest(share_diff, F.lit(0.0))).alias("drift"),
            F.min_by("key", F.struct(-share_diff, "key"))["value"].alias("top_value"),
        )
        .withColumn("status", F.when(has_drifted, "drifted").otherwise("normal"))
    )


def source_drift(
    spark: SparkSession, source_dir: str, max_drift: float = MAX_DRIFT
) -> DataFrame:
    """Flag load dates with distribution drift in states, payment methods or channels."""
    values = union_all(
        filter_not_null(read_source(spark, source_dir, name), SOURCES[name].load_time)
        .select(day_of(SOURCES[name].load_time).alias("load_date"), *columns)
        .unpivot("load_date", None, "column_name", "value")
        .withColumn("source_name", F.lit(name))
        for name, columns in CATEGORICAL_COLUMNS.items()
    )
    return measure_drift(values, max_drift)
