"""Small source tables covering the edge cases that the sources allow.

All names, addresses, claims and malformed lines are synthetic. Values are sampled from short lists
to produce duplicate keys and timestamp ties. One hot key holds about a third of a table's rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "Zoé",
    "a-b",
    "a",
    "b-c",
    "c",
    "",
    "<null>",
    'O"Hara, J\\',
    "x\ny",
]
ORDER_STATUSES = [
    "placed",
    "shipped",
    "completed",
    "returned",
    "return_pending",
    "Lost",
    "",
]
PAYMENT_METHODS = [
    "credit_card",
    "coupon",
    "bank_transfer",
    "gift_card",
    "Coupon",
    "cash",
    "",
]
PAYMENT_STATUSES = [
    "completed",
    "completed",
    "completed",
    "failed",
    "pending",
    "Failed",
]
CENTS = [0, 1, -150, 1999, 1999, -2500, 55, 6_000_000_000]
DOLLARS = [
    Decimal(text)
    for text in ("0", "0.01", "-0.50", "19.99", "19.99", "20", "25", "900")
]

DATES = [
    date(1970, 1, 1),
    date(1999, 12, 30),
    date(2023, 3, 12),
    date(2023, 9, 30),
    date(2023, 11, 30),
    date(2023, 12, 1),
    date(2023, 12, 8),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 24),
    date(2024, 1, 31),
    date(2099, 12, 31),
]

# Includes a timestamp in a daylight saving gap, and timestamps at and near the jobs' time boundaries.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1),
    datetime(2023, 12, 2),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 6),
    datetime(2024, 1, 1, 12, 0, 0, 1),
    datetime(2024, 1, 31),
    datetime(2024, 1, 31, 5, 59, 59, 500000),
]

ADDRESSES = [
    "12 Main St",
    "12 MAIN ST.",
    "12 Mein Street",
    "12 Main Stret",
    "120 Main St",
    "9 Vela Dr., Apt 2",
    "9 Vela Drive, Apt 3",
    "7 East. Kiln.",
    "Stéphane Ave",
    "  ",
    "",
]

MALFORMED_LINES = [
    None,
    "",
    "[]",
    "timed out",
    '{"id": 7',
    '{"id": "7"}',
    '{"id": 1.5}',
    "{}",
]

CONTROL_ROWS = [
    ("claims", "legacy", "kept", "archive"),
    ("claims", "legacy", "kept", "archive"),
    ("RAW_CUSTOMERS", "SHOP", "Parties", "CORE"),
    ("providers", "legacy", "parties", "core"),
    ("patients", "west", "parties", "core"),
    ("raw_refunds", "billing", "refunds", "trial"),
    ("revenue", "ledger", None, "trial"),
]


def generate_edge_case_tables(seed=1):
    """Return generated rows for every source, keyed by source name."""
    rng = random.Random(seed)

    def pick(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def pick_skewed_key(count):
        return 1 if rng.random() < 1 / 3 else pick([*range(2, count), 2**40])

    def make_table(count, make_row, missing_id=None):
        rows = [make_row() for _ in range(count)]
        incomplete_rows = [
            (missing_id, *rows[0][1:]),
            (missing_id, *[None] * len(rows[0][1:])),
        ]
        return rows + rng.sample(rows, count // 8) + incomplete_rows * 2

    def make_payment():
        return (
            pick(range(220)),
            pick_skewed_key(70),
            pick(PAYMENT_METHODS),
            pick(PAYMENT_STATUSES),
            pick(CENTS),
            pick(DATES),
            pick(TIMESTAMPS),
        )

    def make_transaction():
        return (
            rng.randrange(60),
            pick_skewed_key(70),
            pick(DATES),
            pick(["web", "app"]),
            pick(DOLLARS),
            pick([False, False, True]),
            pick(TIMESTAMPS),
        )

    def make_json_line():
        fields = "id order_id payment_method state amount created _batched_at".split()
        values = (
            *make_payment()[:5],
            pick(["2024-01-31", "01/31/2024", "2024-02-30"]),
            None,
        )
        return rng.choice(
            [json.dumps(dict(zip(fields, values))), rng.choice(MALFORMED_LINES)]
        )

    order_times = TIMESTAMPS + [
        datetime(2023, 12, 20) + timedelta(hours=20 * n) for n in range(30)
    ]
    amounts = [*DOLLARS * 3, Decimal("99999999.99")]
    return {
        "raw_customers": make_table(
            40, lambda: (pick(range(1, 25)), pick(NAMES), pick(NAMES[4:8]))
        ),
        "raw_orders": make_table(
            110,
            lambda: (
                pick_skewed_key(60),
                pick_skewed_key(30),
                pick(DATES),
                pick(ORDER_STATUSES),
                pick(order_times),
            ),
        ),
        "raw_payment": make_table(260, make_payment),
        "revenue": make_table(120, make_transaction, missing_id=99),
        "trigger_new_orders": make_table(
            30, lambda: (pick_skewed_key(70), pick(TIMESTAMPS))
        ),
        "payment_landing": [
            (n, f"day-{n % 4}.jsonl", make_json_line()) for n in range(60)
        ],
        "addresses": [
            (n, pick_skewed_key(30), pick(ADDRESSES), pick(order_times))
            for n in range(90)
        ],
        "patients": make_table(20, lambda: (pick(range(1, 12)), pick(NAMES))),
        "providers": make_table(
            16, lambda: (pick(range(1, 10)), pick(NAMES), pick(["Lab", "lab"]))
        ),
        "claims": make_table(
            240,
            lambda: (
                pick(range(200)),
                pick_skewed_key(14),
                pick_skewed_key(12),
                pick(amounts),
                pick(TIMESTAMPS),
            ),
        ),
        "metadata_table": CONTROL_ROWS,
        "portal_claims": make_table(
            60,
            lambda: (
                pick(range(900, 950)),
                pick_skewed_key(14),
                pick_skewed_key(12),
                pick(amounts),
                pick(TIMESTAMPS),
            ),
        ),
        "app_accounts": make_table(
            30,
            lambda: (
                pick(range(500, 520)),
                pick(NAMES),
                pick(NAMES),
                pick(ADDRESSES),
                None,
            ),
        ),
    }
