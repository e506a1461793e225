"""Test precision and recall of the unsupervised jobs on synthetic people and claims."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallymart.identity.people import app_account_matches, customer_entity_resolution
from tallymart.learning.billing_anomalies import (
    claim_anomaly_scores,
    portal_claim_anomalies,
)
from tests.support import to_multiset, collect_tuples, write_sources

SYLLABLES = "bel cor dav fen gal hov jor kal lum mav nol pel quo ril sev tor vin wen yar".split()


def precision_and_recall(predicted, ground_truth):
    return len(predicted & ground_truth) / len(predicted), len(
        predicted & ground_truth
    ) / len(ground_truth)


def generate_population():
    """Generate existing customers and new accounts to match against them.

    Each new account is (id, first name, last name, address, matching customer id or None).
    It is a customer's duplicate account, a different person at the same address, or a
    different person with the same name at another address.
    """
    rng = random.Random(12)

    def generate_word(num_syllables):
        return "".join(rng.choices(SYLLABLES, k=num_syllables)).title()

    def generate_address():
        return f"{rng.randint(1, 999)} {generate_word(2)} Street, {generate_word(3)} 4{rng.randint(1000, 9999)}"

    def add_typo(text):
        index = rng.choice([i for i, c in enumerate(text) if c.islower()])
        return text[:index] + text[index] + text[index:]

    customers = [
        (n, generate_word(2), f"{generate_word(1)[0]}.", generate_address())
        for n in range(1500)
    ]
    new_accounts = []
    for n, first_name, last_name, address in customers[:600]:
        abbreviated_address = address.replace("Street", "St.")
        duplicates = [
            (first_name.upper(), last_name, add_typo(address)),
            (add_typo(first_name), last_name, abbreviated_address),
        ]
        non_matches = [
            (generate_word(3), last_name, address),
            (first_name, last_name, generate_address()),
        ]
        new_accounts.append(
            (5000 + n, *[*duplicates, *non_matches][n % 4], n if n % 4 < 2 else None)
        )
    return customers, new_accounts


def make_account_tables(people):
    return {
        "raw_customers": [person[:3] for person in people],
        "addresses": [(person[0], person[0], person[3], None) for person in people],
    }


def test_entity_resolution_distinguishes_duplicates_from_shared_address_or_name(
    spark, tmp_path
):
    customers, new_accounts = generate_population()
    source_dir = write_sources(
        tmp_path, **make_account_tables(customers + new_accounts)
    )
    merged_df = customer_entity_resolution(spark, source_dir).filter(
        "customer_id != entity_id"
    )
    predicted = set(collect_tuples(merged_df.select("customer_id", "entity_id")))
    ground_truth = {
        (account[0], account[4]) for account in new_accounts if account[4] is not None
    }
    precision, recall = precision_and_recall(predicted, ground_truth)
    assert len(ground_truth) == 300 and precision >= 0.99 and recall >= 0.95


def test_app_accounts_are_matched_without_commas_or_postcodes(spark, tmp_path):
    customers, new_accounts = generate_population()
    app_accounts = [
        (*account[:3], account[3][:-6].replace(",", ""), None)
        for account in new_accounts
    ]
    source_dir = write_sources(
        tmp_path, app_accounts=app_accounts * 2, **make_account_tables(customers)
    )
    matches = collect_tuples(
        app_account_matches(spark, source_dir).select("account_id", "customer_id")
    )
    predicted = {match for match in matches if match[1] is not None}
    ground_truth = {
        (account[0], account[4]) for account in new_accounts if account[4] is not None
    }
    precision, recall = precision_and_recall(predicted, ground_truth)
    assert len(matches) == 600 and precision >= 0.99 and recall >= 0.95


def test_billing_anomalies_rank_highest_across_specialties(spark, tmp_path):
    rng = random.Random(13)
    claims = []
    specialty_amounts = [40, 150, 600, 2500]
    anomaly_by_provider = dict(
        zip(range(0, 600, 25), ["overcharges", "bursts", "repeats"] * 8)
    )
    for provider_id in range(600):
        base_amount = specialty_amounts[provider_id % 4] * rng.lognormvariate(0, 0.1)
        anomaly = anomaly_by_provider.get(provider_id)
        for _ in range(rng.randint(30, 90)):
            should_inject = rng.random() < 0.4
            amount = (
                base_amount
                * rng.lognormvariate(0, 0.4)
                * (2 if anomaly == "overcharges" else 1)
            )
            day = 100 if should_inject and anomaly == "bursts" else rng.randrange(700)
            patient_id = (
                1 if should_inject and anomaly == "repeats" else rng.randrange(3000)
            )
            loaded_at = datetime(2022, 1, 1) + timedelta(
                days=day, hours=rng.randrange(4, 20)
            )
            claims.append(
                (
                    len(claims),
                    patient_id,
                    provider_id,
                    Decimal(f"{amount:.2f}"),
                    loaded_at,
                )
            )
    null_id_claims = [
        (None, patient_id, 600, Decimal(40), None) for patient_id in (1, 2, 2)
    ]
    source_dir = write_sources(
        tmp_path,
        claims=claims + null_id_claims,
        portal_claims=claims + null_id_claims,
        providers=[(n, f"Practice {n}", f"Field {n % 4}") for n in range(602)],
        patients=[(n, f"Patient {n}") for n in range(3000)],
    )
    scores = claim_anomaly_scores(spark, source_dir)
    ranked = collect_tuples(
        scores.orderBy(scores.anomaly_score.desc()).select("provider_id", "claims")
    )
    precision, recall = precision_and_recall(
        {n for n, _ in ranked[: len(anomaly_by_provider)]}, set(anomaly_by_provider)
    )
    assert precision >= 0.9 and recall >= 0.9
    assert len(ranked) == 602 and {(600, 2), (601, 0)} < set(ranked)
    assert to_multiset(portal_claim_anomalies(spark, source_dir)) == to_multiset(
        scores.filter("claims > 0")
    )
