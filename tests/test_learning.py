"""Test model accuracy on the holdout set and check for data leakage."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.defaults import FORECAST_START, HISTORY_START, HOLDOUT_START
from tallymart.functions.dates import day_of
from tallymart.learning.behaviour import (
    customer_segments,
    predict_repeats,
    repeat_purchase_model,
)
from tallymart.learning.billing_anomalies import claim_anomaly_scores
from tallymart.learning.claim_amounts import claim_amount_model, predict_claim_amounts
from tallymart.learning.forecast import daily_orders_forecast, forecast_orders
from tallymart.learning.risks import (
    payment_failure_model,
    return_risk_model,
    score_charges,
    score_orders,
)
from tallymart.plans.staging import (
    current_orders,
    current_payments,
    read_orders,
    read_payments,
)
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source
from tests.support import run_sql, collect_tuples, write_sources


def area_under_roc(labels, scores):
    num_positives, ranks = labels.sum(), scores.rank()
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def collect_sorted_scores(scored_df):
    return sorted(row[-1] for row in collect_tuples(scored_df))


@pytest.mark.parametrize(
    ("job", "table", "least_area", "greatest_bias"),
    [
        (payment_failure_model, "payment_failure_risks", 0.70, 0.03),
        (return_risk_model, "return_risks", 0.63, 0.04),
        (repeat_purchase_model, "repeat_purchase_chances", 0.85, 0.08),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifiers_meet_auc_and_bias_thresholds(
    spark, data_dir, tmp_path, scale, job, table, least_area, greatest_bias
):
    scored_pdf = job(spark, f"{data_dir}/{scale}", str(tmp_path)).toArrow().to_pandas()
    ids, labels, scores = (scored_pdf[name] for name in scored_pdf.columns)
    assert ids.is_unique and scores.between(0, 1).all()
    assert area_under_roc(labels, scores) >= least_area
    assert abs(scores.mean() - labels.mean()) <= greatest_bias
    reported_metrics = (
        Warehouse(spark, str(tmp_path)).table(table).progress["holdout_quality"]
    )
    assert reported_metrics["area_under_roc"] == pytest.approx(
        area_under_roc(labels, scores), abs=1e-3
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_claim_amount_model_beats_median_baseline(spark, data_dir, scale):
    source_dir = f"{data_dir}/{scale}"
    training_clause = (
        f"FROM claims WHERE claim_amount > 0 AND loaded_at < '{HOLDOUT_START}'"
    )
    [(median,)] = collect_tuples(
        run_sql(source_dir, f"SELECT median(claim_amount) {training_clause}")
    )
    amounts_df = claim_amount_model(spark, source_dir).select(
        "claim_amount", "expected_amount"
    )
    actual, predicted = np.log(np.array(collect_tuples(amounts_df), dtype=float)).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.7 * np.abs(np.log(float(median)) - actual).mean()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_recent_mean_baseline(spark, data_dir, scale):
    source_dir = f"{data_dir}/{scale}"
    recent_mean_sql = """
        SELECT count(DISTINCT (id, order_date)) / 28 FROM raw_orders
        WHERE id IS NOT NULL AND order_date BETWEEN '2023-12-04' AND '2023-12-31'
    """
    [(mean,)] = collect_tuples(run_sql(source_dir, recent_mean_sql))
    actual, forecast = np.array(
        collect_tuples(daily_orders_forecast(spark, source_dir).drop("date_day"))
    ).T
    assert len(actual) == 28
    assert np.abs(forecast - actual).mean() <= 0.8 * np.abs(mean - actual).mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, data_dir, scale):
    rows = np.array(collect_tuples(customer_segments(spark, f"{data_dir}/{scale}")))
    log_features = np.log1p(rows[:, 1:4])
    segments = rows[:, 4]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.36 * (points**2).sum()


def overwrite_from_day(df, start_date, date_col, target_col, value):
    return df.withColumn(
        target_col,
        F.when(day_of(date_col) >= start_date, value).otherwise(F.col(target_col)),
    )


def test_failure_risk_scores_ignore_holdout_labels(spark, sample_dir):
    payments = current_payments(read_source(spark, sample_dir, "raw_payment"))
    payments = payments.where(F.col("state").isin("completed", "failed"))
    relabelled_df = overwrite_from_day(
        payments, HOLDOUT_START, "created_at", "state", "failed"
    )
    baseline, actual = (
        collect_sorted_scores(score_charges(df, HOLDOUT_START))
        for df in (payments, relabelled_df)
    )
    assert actual == pytest.approx(baseline)


def test_return_risk_scores_ignore_holdout_labels_and_refunds(spark, sample_dir):
    orders = current_orders(read_source(spark, sample_dir, "raw_orders"))
    orders = orders.where(F.col("state").isin("completed", "returned"))
    payments = read_payments(spark, sample_dir)
    relabelled_df = overwrite_from_day(
        orders, HOLDOUT_START, "order_date", "state", "returned"
    )
    baseline_df = score_orders(orders, payments.where("amount > 0"), HOLDOUT_START)
    actual_df = score_orders(relabelled_df, payments, HOLDOUT_START)
    assert collect_sorted_scores(actual_df) == pytest.approx(
        collect_sorted_scores(baseline_df)
    )


def test_repeat_purchase_scores_ignore_future_orders(spark, sample_dir):
    orders = read_orders(spark, sample_dir)
    baseline_df = predict_repeats(
        orders.where(F.col("order_date") < HOLDOUT_START), HOLDOUT_START
    )
    assert collect_sorted_scores(
        predict_repeats(orders, HOLDOUT_START)
    ) == pytest.approx(collect_sorted_scores(baseline_df))


def test_forecast_ignores_future_orders(spark, sample_dir):
    orders = read_orders(spark, sample_dir)
    baseline, actual = (
        collect_sorted_scores(forecast_orders(df, HISTORY_START, FORECAST_START))
        for df in (orders.where(F.col("order_date") < FORECAST_START), orders)
    )
    assert actual == pytest.approx(baseline)


def test_claim_predictions_ignore_holdout_amounts(spark, odd_dir, as_if_large):
    claims = read_source(spark, odd_dir, "claims").where("claim_amount > 0")
    providers = read_source(spark, odd_dir, "providers")
    inflated_df = overwrite_from_day(
        claims, HOLDOUT_START, "loaded_at", "claim_amount", 5000
    )
    baseline, actual = (
        collect_sorted_scores(predict_claim_amounts(df, providers, HOLDOUT_START))
        for df in (claims, inflated_df)
    )
    assert len(baseline) == claims.where(day_of("loaded_at") >= HOLDOUT_START).count()
    assert actual == pytest.approx(baseline) and min(baseline) > 0


def test_injected_billing_anomalies_score_highest(spark, tmp_path):
    # Synthetic data: 60 providers, three of which have one injected anomaly each.
    rng, claims = random.Random(10), []
    for claim_id in range(2400):
        provider_id = claim_id % 60
        patient_id = rng.randrange(500)
        amount = rng.randint(80, 120) * (6 if provider_id == 1 else 1)
        loaded_at = datetime(2023, 1, 2, 3 if provider_id == 2 else 11) + timedelta(
            rng.randrange(300)
        )
        claims.append(
            (
                claim_id,
                7 if provider_id == 3 else patient_id,
                provider_id,
                Decimal(amount),
                loaded_at,
            )
        )
    source_dir = write_sources(
        tmp_path,
        claims=[*claims, (9999, None, 60, None, None)],
        providers=[(n, f"Practice {n}", "Lab") for n in range(60)],
        patients=[(n, f"Patient {n}") for n in range(500)],
    )
    scores = (
        claim_anomaly_scores(spark, source_dir)
        .toArrow()
        .to_pandas()
        .set_index("provider_id")
    )
    assert len(scores) == 61 and scores.notna().all(axis=None)
    assert set(scores["anomaly_score"].nlargest(3).index) == {1, 2, 3}
    assert list(
        scores[["amount_score", "timing_score", "patient_mix_score"]].idxmax()
    ) == [1, 2, 3]


def test_empty_training_set_yields_default_score(spark, odd_dir):
    payments = current_payments(read_source(spark, odd_dir, "raw_payment"))
    assert set(collect_sorted_scores(score_charges(payments, date(1900, 1, 1)))) == {
        0.5
    }
