"""Small test cases with hand-computed expected rows, covering both sides of each threshold and tie-breaking rule.

All test data, including the malformed JSON, is synthetic.
"""

import hashlib
import json
import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from txnrisk.catalog import discover_named_queries
from txnrisk.detection.definitions import AMOUNT_ANOMALY as AMOUNT
from txnrisk.detection.definitions import DORMANT_ACCOUNT_SPIKE as DORMANT
from txnrisk.detection.definitions import GEOGRAPHIC_IMPOSSIBILITY as TRAVEL
from txnrisk.detection.definitions import VELOCITY_ABUSE as VELOCITY

from .awkward_bank import TABLES
from .helpers import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    MICROSECOND,
    row_multiset,
    payment,
    write_parquet_file,
)

MERCHANTS = [
    {"merchant_id": 1, "category": "food", "is_flagged": False},
    {"merchant_id": 2, "category": "food", "is_flagged": True},
    {"merchant_id": 3, "category": "gambling", "is_flagged": None},
]
ACCOUNTS = [
    {
        "account_id": 1,
        "customer_id": "ann",
        "account_type": "savings",
        "balance": Decimal(5),
        "is_active": True,
    },
    {
        "account_id": 2,
        "customer_id": "ann",
        "account_type": "wallet",
        "balance": Decimal(6),
        "is_active": False,
    },
    {
        "account_id": 3,
        "customer_id": "bo",
        "account_type": "savings",
        "balance": Decimal(7),
        "is_active": None,
    },
]

# Twenty successful payments. Non-zero risk scores: b5 = 45, s1 = 40, t1 = 30, g2 = 30 and p5 = 75.
LEDGER = [
    *(payment(f"b{n}", n * MINUTE) for n in range(5)),
    payment("b5", 10 * MINUTE, 301),
    payment("failed", 9 * MINUTE, status="failed"),
    payment("s0", account=2),
    payment("s1", 61 * DAY, 10_001, account=2),
    payment("t0", account=3),
    payment("t1", 30 * MINUTE, account=3, location_city="Delhi"),
    payment("g0", account=4, merchant_id=2),
    payment("g1", HOUR, account=4, merchant_id=3),
    payment("g2", 90 * MINUTE, account=4, merchant_id=3, location_city="Delhi"),
    payment("g3", 5 * HOUR, account=4, merchant_id=2, location_city="Delhi"),
    *(payment(f"p{n}", n * MINUTE, account=5) for n in range(5)),
    payment("p5", 5 * MINUTE, 501, account=5, location_city="Delhi"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns the selected columns as a multiset.

    Merchants and accounts default to MERCHANTS and ACCOUNTS; all other tables default to empty.
    """

    def run_query(query_name, columns="", query_args=(), **tables):
        data_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        for table in TABLES:
            table_rows = ({"merchants": MERCHANTS, "accounts": ACCOUNTS} | tables).get(
                table.name, []
            )
            write_parquet_file(data_dir / f"{table.name}.parquet", table, table_rows)
        return row_multiset(
            discover_named_queries()[query_name](spark, str(data_dir), *query_args),
            *columns.split(),
        )

    return run_query


def rows(*expected):
    return Counter(row if isinstance(row, tuple) else (row,) for row in expected)


def round_floats(row_counts):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in row_counts.elements()
    )


def flag(flag_id, transaction, score=50, **overrides):
    return {
        "flag_id": flag_id,
        "transaction_id": transaction,
        "risk_score": score,
        "reviewed": False,
    } | overrides


def review(review_id, flag_id, **overrides):
    return {"review_id": review_id, "flag_id": flag_id, "reviewed_at": NOW} | overrides


def claim(transaction, after=DAY, reason="fraud"):
    return {
        "chargeback_id": 1,
        "transaction_id": transaction,
        "raised_at": NOW + after,
        "reason": reason,
    }


def make_audit_entry(log_id, old, new, after=0 * DAY, record="1", **overrides):
    row_images = {
        f"{side}_data": v if isinstance(v, str) else json.dumps(v)
        for side, v in (("old", old), ("new", new))
    }
    metadata = {
        "log_id": log_id,
        "table_name": "accounts",
        "operation": "UPDATE",
        "record_id": record,
    }
    return metadata | row_images | {"changed_at": NOW + after} | overrides


def test_duplicate_charges(run):
    txns = [
        payment("a"),
        payment("b"),
        payment("c", 10 * MINUTE),
        payment("late", 20 * MINUTE + MICROSECOND),
    ]
    txns += [
        payment("dearer", MICROSECOND, 101),
        payment("usd", MICROSECOND, currency="USD"),
        payment("in", MICROSECOND, txn_type="credit"),
    ]
    assert run("duplicate_charges", "transaction_id repeats_id", txns=txns) == rows(
        ("b", "a"), ("c", "b")
    )


def test_structured_payments(run):
    txns = [
        payment("a", 0 * DAY, 5000),
        payment("b", HOUR, 10_000),
        payment("c", DAY, 6000),
    ]
    txns += [
        payment("low", HOUR, "4999.99"),
        payment("high", HOUR, "10000.01"),
        payment("d", 25 * HOUR + MICROSECOND, 6000),
    ]
    assert run(
        "structured_payments", "transaction_id payments total_amount", txns=txns
    ) == rows(("c", 3, 21_000))


def test_pass_through_payments(run):
    txns = [
        payment("in", amount=10_000, txn_type="credit"),
        payment("short", HOUR, "7999.99"),
    ]
    txns += [
        payment("least", 2 * HOUR, "0.01"),
        payment("most", DAY, 4000),
        payment("expired", DAY + MICROSECOND, "0.01"),
    ]
    txns += [
        payment("small", amount="9999.99", account=2, txn_type="credit"),
        payment("out", HOUR, 9999, account=2),
    ]
    assert run("pass_through_payments", "transaction_id debited", txns=txns) == rows(
        ("least", 8000), ("most", 12_000)
    )


def test_new_device_payments(run):
    devices = [
        ("a", 0 * DAY),
        ("b", 30 * DAY),
        ("c", 30 * DAY + MICROSECOND),
        ("a", 40 * DAY),
        ("c", 41 * DAY),
        ("", 42 * DAY),
    ]
    txns = [
        payment(f"p{n}", offset, device_id=device)
        for n, (device, offset) in enumerate(devices)
    ]
    assert run("new_device_payments", "transaction_id device_no", txns=txns) == rows(
        ("p2", 3)
    )


def test_card_testing(run):
    def failed_attempt(txn_id, after, merchant=None):
        return payment(txn_id, after, status="failed", merchant_id=merchant)

    txns = [
        payment("hit", 10 * MINUTE),
        payment("twin", 10 * MINUTE),
        payment("next", 12 * MINUTE),
    ]
    attempts = [
        failed_attempt("old", -MICROSECOND, 9),
        failed_attempt("f1", 0 * DAY, 1),
        failed_attempt("f2", MINUTE, 1),
        failed_attempt("z", 10 * MINUTE),
    ]
    attempts += [
        payment("wait", 2 * MINUTE, status="pending"),
        failed_attempt("hit", 3 * MINUTE, 8),
    ]
    attempts += [failed_attempt("f4", 11 * MINUTE), failed_attempt("f5", 11 * MINUTE)]
    assert run("card_testing", txns=txns, card_attempts=attempts) == rows(
        ("hit", 1, 100, NOW + 10 * MINUTE, 3, NOW, 1)
    )


def test_city_conflicts(run):
    locations = [
        ("a", 0, "Pune"),
        ("b", 0, "pune"),
        ("c", 10, None),
        ("d", 30, "Pune"),
        ("e", 60, ""),
    ]
    txns = [
        payment(txn_id, minutes * MINUTE, location_city=city)
        for txn_id, minutes, city in locations
    ]
    txns += [payment("far", 90 * MINUTE + MICROSECOND), payment("other", account=2)]
    assert run("city_conflicts", "transaction_id conflicts", txns=txns) == rows(
        ("a", 1), ("b", 2), ("d", 2), ("e", 1)
    )


def test_customer_amount_anomaly(run):
    txns = [
        payment("old", -MICROSECOND, 900),
        payment("base", account=2),
        payment("stranger", DAY, 900, account=3),
    ]
    txns += [
        payment("on", 30 * DAY, 300),
        payment("over", 30 * DAY, "300.01"),
        payment("lost", DAY, 9000, account=9),
    ]
    assert run(
        "customer_amount_anomaly",
        "transaction_id customer_id avg_amount_30d",
        txns=txns,
    ) == rows(("over", "ann", 100))


def test_audit_field_changes(run):
    audit_log = [
        make_audit_entry(
            1,
            {"balance": 5, "currency": "INR", "is_active": True},
            {"currency": "inr", "balance": 5.0},
        ),
        make_audit_entry(2, {"balance": "5"}, {"balance": 7.5, "account_type": None}),
        make_audit_entry(3, {}, {"balance": 1}, operation="INSERT"),
        make_audit_entry(4, "{}", '{"currency":"USD"}] junk }'),
        make_audit_entry(5, '{"currency":"USD"}]}', '{"currency":"EUR"}] junk {}'),
    ]
    expected = rows(
        (1, "currency", "INR", "inr"),
        (1, "is_active", "true", None),
        (2, "balance", None, "7.50"),
    )
    assert (
        run(
            "audit_field_changes",
            "log_id field_name old_value new_value",
            audit_log=audit_log,
        )
        == expected
    )


def test_account_version_history(run):
    audit_log = [
        make_audit_entry(n, {"balance": n}, {"balance": 10 * n}, offset)
        for n, offset in ((1, DAY), (3, HOUR), (2, HOUR))
    ]
    audit_log.append(make_audit_entry(4, {}, {}, changed_at=None))
    assert run(
        "account_version_history",
        "version_no valid_from valid_to balance",
        audit_log=audit_log,
    ) == rows(
        (0, None, NOW + HOUR, 2),
        (1, NOW + HOUR, NOW + HOUR, 20),
        (2, NOW + HOUR, NOW + DAY, 30),
        (3, NOW + DAY, None, 10),
    )


def test_audit_chain_breaks(run):
    stored_row = {
        "customer_id": "ann",
        "account_type": "savings",
        "balance": 5,
        "is_active": True,
    }
    audit_log = [
        make_audit_entry(1, {}, stored_row, DAY),
        make_audit_entry(2, stored_row, stored_row),
        make_audit_entry(4, {}, {}, record="01"),
    ]
    audit_log.append(
        make_audit_entry(
            3,
            stored_row | {"is_active": None, "balance": 6},
            stored_row | {"currency": ""},
        )
    )
    expected = rows(
        (3, "gap", "1", "balance, is_active"), (3, "stale", "1", "currency")
    )
    assert run("audit_chain_breaks", audit_log=audit_log) == expected


def test_payments_on_inactive_accounts(run):
    inactive = {"is_active": False}
    active = {"is_active": True}
    audit_log = [
        make_audit_entry(1, inactive | {"balance": 1}, active),
        make_audit_entry(3, active, inactive | {"balance": 2}, DAY),
        make_audit_entry(2, active, active, DAY),
    ]
    txns = [
        payment("before", -MICROSECOND),
        payment("opened"),
        payment("last", DAY - MICROSECOND),
        payment("closed", DAY),
    ]
    txns += [
        payment("stored", account=2),
        payment("unknown", account=3),
        payment("no", DAY, status="failed"),
    ]
    actual = run(
        "payments_on_inactive_accounts",
        "transaction_id balance_then log_id",
        audit_log=audit_log,
        txns=txns,
    )
    assert actual == rows(("before", 1, 1), ("closed", 2, 3), ("stored", 6, None))


def test_alert_cases(run):
    txns = [
        payment("a"),
        payment("b", DAY, 20, account=2),
        payment("between", 36 * HOUR),
        payment("c", 2 * DAY + MICROSECOND),
    ]
    flags = [
        flag(1, "a", 40),
        flag(3, "a", 70),
        flag(2, "b", 70),
        flag(4, "between", reviewed=None),
        flag(5, "c"),
    ]
    second_case_time = NOW + 2 * DAY + MICROSECOND
    assert run("alert_cases", txns=txns, fraud_flags=flags) == rows(
        ("ann", NOW, NOW + DAY, 3, 2, 2, 120, 70, 2),
        ("ann", second_case_time, second_case_time, 1, 1, 1, 100, 50, 5),
    )


def test_flag_evidence(run):
    txns = [payment(txn_id, n * 90 * DAY) for n, txn_id in enumerate("abcde")]
    txns += [
        payment(txn_id, 900 * DAY, status=status)
        for txn_id, status in zip("fghi", ["success", "failed"] * 2, strict=True)
    ]
    flags = [flag(1, "g"), flag(2, "b"), flag(3, "a"), flag(4, "e", reviewed=True)]
    expected = rows(
        (1, 1, "f"), (1, 2, "e"), (1, 3, "d"), (1, 4, "c"), (1, 5, "b"), (2, 1, "a")
    )
    assert (
        run(
            "flag_evidence",
            "flag_id steps_back transaction_id",
            txns=txns,
            fraud_flags=flags,
        )
        == expected
    )


def test_review_backlog_by_day(run):
    flags = [
        flag(1, "a", flagged_at=NOW - MICROSECOND),
        flag(2, "a", flagged_at=NOW),
        flag(3, "a", flagged_at=NOW),
        flag(4, "a"),
    ]
    decisions = [(1, 2, True), (1, 5, True), (2, -9, True), (3, 1, False), (4, 7, True)]
    reviews = [
        review(n, flag_id, reviewed_at=NOW + days * DAY, reviewed=reviewed)
        for n, (flag_id, days, reviewed) in enumerate(decisions)
    ]
    assert run(
        "review_backlog_by_day", fraud_flags=flags, flag_reviews=reviews
    ) == rows(
        (date(2024, 5, 31), 1, 0, 1),
        (date(2024, 6, 1), 2, 1, 2),
        (date(2024, 6, 2), 0, 0, 2),
        (date(2024, 6, 3), 0, 1, 1),
    )


def test_dormant_accounts(run):
    txns = [
        payment("on", -60 * DAY),
        payment("over", -61 * DAY + MICROSECOND, account=2),
        payment("future", MICROSECOND, account=2),
    ]
    txns += [
        payment("no", account=2, status="failed"),
        payment("just", -60 * DAY - MICROSECOND, account=3),
    ]
    assert run("dormant_accounts", "account_id days_silent", [NOW], txns=txns) == rows(
        (2, 60), (3, 60)
    )


def test_merchant_risk_profile(run):
    merchants = [{"merchant_id": n, "category": "food"} for n in range(1, 6)]
    txns = [payment("a"), payment("b"), payment("c", amount=101, merchant_id=2)]
    txns += [
        payment("d", amount=1, merchant_id=5),
        payment("e", amount=1, merchant_id=5),
    ]
    flags = [flag(n, txn_id) for n, txn_id in enumerate("aacde")]
    columns = "merchant_id payments flagged_payments flagged_accounts flagged_amount flagged_share category_rank"
    assert run(
        "merchant_risk_profile",
        columns,
        txns=txns,
        fraud_flags=flags,
        merchants=merchants,
    ) == rows(
        (5, 2, 2, 1, 2, 1.0, 1),
        (2, 1, 1, 1, 101, 1.0, 2),
        (1, 2, 1, 1, 100, 0.5, 3),
        (3, 0, 0, 0, 0, None, 4),
        (4, 0, 0, 0, 0, None, 5),
    )


def test_fraud_exposure_totals(run):
    txns = [payment("a"), payment("b", amount=7, account=3, merchant_id=None)]
    flags = [
        flag(n, txn_id, score, flagged_at=NOW + DAY)
        for n, (txn_id, score) in enumerate([("a", 40), ("a", 41), ("b", 41)])
    ]
    by_category = [
        (0, "food", 2, 1, 200, Decimal("40.5")),
        (0, None, 1, 1, 7, 41),
        (2, None, 3, 2, 207, Decimal("40.67")),
    ]
    assert run("fraud_exposure_totals", txns=txns, fraud_flags=flags) == Counter(
        (category_bit + month_bit + type_bit, month, category, account_type, *measures)
        for category_bit, category, *measures in by_category
        for month_bit, month in ((0, NOW), (4, None))
        for type_bit, account_type in ((0, "savings"), (1, None))
    )


def test_watchlist_risk_propagation(run):
    txns = [
        payment("a", merchant_id=2),
        payment("b"),
        payment("c", account=2, merchant_id=3),
        payment("d", merchant_id=9),
    ]
    payer_risk = 0.5 * (1 - 0.425**10) / (1 - 0.425)
    expected = [
        ("account", 1, payer_risk),
        ("account", 2, 0.0),
        ("merchant", 1, 0.85 * payer_risk),
        ("merchant", 2, 1.0),
        ("merchant", 3, 0.0),
    ]
    assert round_floats(run("watchlist_risk_propagation", txns=txns)) == round_floats(
        rows(*expected)
    )


def test_rule_overlap(run):
    actual = run("rule_overlap", txns=LEDGER)
    assert len(actual) == 21
    assert {row for row in actual if any(row[2:])} == {
        (VELOCITY, VELOCITY, 2, 2, 2, 0),
        (VELOCITY, AMOUNT, 2, 2, 2, 1),
        (VELOCITY, TRAVEL, 1, 1, 1, 0),
        (AMOUNT, AMOUNT, 3, 3, 3, 0),
        (AMOUNT, TRAVEL, 1, 1, 1, 0),
        (AMOUNT, DORMANT, 1, 1, 1, 1),
        (TRAVEL, TRAVEL, 3, 3, 1, 2),
        (DORMANT, DORMANT, 1, 1, 1, 0),
    }


def test_threshold_sweep(run):
    flags = [flag(1, "b5"), flag(2, "b5"), flag(3, "s1"), flag(4, "t0"), flag(5, "p5")]
    verdicts = [(2, False), (1, True), (3, False), (4, True), (5, True), (5, None)]
    reviews = [
        review(n, flag_id, is_fraud=verdict)
        for n, (flag_id, verdict) in enumerate(verdicts)
    ]
    metrics_by_upper_bound = {
        30: (5, 5, 11_003, 1, 1, 0.5, 0.5),
        40: (3, 3, 10_803, 1, 1, 0.5, 0.5),
        45: (2, 2, 802, 1, 0, 1.0, 0.5),
        75: (1, 1, 501, 0, 0, None, 0.0),
        100: (0, 0, 0, 0, 0, None, 0.0),
    }
    expected = Counter(
        (
            threshold,
            *metrics_by_upper_bound[
                min(bound for bound in metrics_by_upper_bound if bound >= threshold)
            ],
        )
        for threshold in range(5, 101, 5)
    )
    assert (
        run("threshold_sweep", txns=LEDGER, fraud_flags=flags, flag_reviews=reviews)
        == expected
    )


def test_rule_parameter_sweep(run):
    early_outlier_txns = [
        payment(f"h{n}", n * DAY, amount, account=6)
        for n, amount in enumerate([11, *[1] * 10, 3])
    ]
    actual = {
        row[:3]: row[3:]
        for row in run("rule_parameter_sweep", txns=LEDGER + early_outlier_txns)
    }
    expected_hits = {
        (VELOCITY, 5): {3: (5, 2), 5: (1, 1), 8: (0, 0)},
        (VELOCITY, 10): {3: (6, 2), 5: (2, 2), 8: (0, 0)},
        (VELOCITY, 30): {3: (6, 2), 5: (2, 2), 8: (0, 0)},
        (AMOUNT, 10): {2: (4, 4), 3: (3, 3), 5: (2, 2)},
        (AMOUNT, 30): {2: (3, 3), 3: (3, 3), 5: (2, 2)},
        (AMOUNT, 100): {2: (3, 3), 3: (3, 3), 5: (2, 2)},
    }
    assert actual == {
        (*setting, cutoff): counts
        for setting, by_cutoff in expected_hits.items()
        for cutoff, counts in by_cutoff.items()
    }


def test_rule_precision(run):
    flags = [
        flag(n, "a", rule_triggered=labels)
        for n, labels in enumerate(["A, B, A", "A, , b", "A,B"])
    ]
    reviews = [
        review(1, 0, is_fraud=False),
        review(2, 0, is_fraud=True),
        review(3, 1, is_fraud=False),
    ]
    reviews += [review(4, 2, is_fraud=True), review(5, 2)]
    assert run("rule_precision", fraud_flags=flags, flag_reviews=reviews * 2) == rows(
        ("A", 2, 1, 1, 0.5),
        ("B", 1, 1, 0, 1.0),
        ("b", 1, 0, 1, 0.0),
        ("A,B", 1, 0, 0, None),
    )


def test_below_threshold_sample(run):
    zero_score_txns = [payment(f"q{n}", account=100 + n) for n in range(60)]
    excluded_ids = {"b5", "s1", "t1", "g2", "p5", "failed"}
    zero_score_ids = [
        row["transaction_id"]
        for row in LEDGER + zero_score_txns
        if row["transaction_id"] not in excluded_ids
    ]
    sampled_ids = sorted(
        zero_score_ids, key=lambda txn_id: hashlib.sha256(txn_id.encode()).hexdigest()
    )[:50]
    columns = "transaction_id total_risk_score stratum_size sample_weight"
    actual = run(
        "below_threshold_sample",
        columns,
        txns=LEDGER + zero_score_txns,
        fraud_flags=[flag(1, "g2")],
    )
    assert actual == rows(
        ("t1", 30, 1, 1.0), *((txn_id, 0, 75, 1.5) for txn_id in sampled_ids)
    )


def test_reconcile_stored_flags(run):
    flags = [
        flag(1, "b5", 45),
        flag(2, "b5", 40),
        flag(3, "p5", 74),
        flag(4, "t1", 30),
        flag(5, "failed", 70),
    ]
    assert run("reconcile_stored_flags", txns=LEDGER, fraud_flags=flags) == rows(
        ("b5", 2, 45, 45, "agrees"),
        ("p5", 1, 74, 75, "understated"),
        ("s1", 0, None, 40, "missing"),
        ("t1", 1, 30, 30, "unsupported"),
        ("failed", 1, 70, None, "unsupported"),
    )
    assert ("s1", 1, 41, 40, "overstated") in run(
        "reconcile_stored_flags", txns=LEDGER, fraud_flags=[flag(1, "s1", 41)]
    )


def test_insert_check_coverage(run):
    # The "old" payment is within the last 30 payments but outside the 30-day window.
    low_volume_txns = [
        payment("old", -30 * DAY, 9001, account=6),
        payment("l5", MICROSECOND, 301, account=6),
    ]
    low_volume_txns += [payment(f"l{n}", account=6) for n in range(5)]
    assert run("insert_check_coverage", txns=LEDGER + low_volume_txns) == rows(
        (date(2024, 5, 2), 1, 0, 0, 0, 0),
        (date(2024, 6, 1), 25, 2, 1, 0, 1),
        (date(2024, 8, 1), 1, 0, 0, 1, 0),
    )


def test_score_drift_by_month(run):
    shares = zip(
        [0.5 / 3, 0.5 / 3, 1.5 / 3, 0.5 / 3],
        [15.5 / 21, 2.5 / 21, 2.5 / 21, 0.5 / 21],
        strict=True,
    )
    psi = sum((p - q) * math.log(p / q) for p, q in shares)
    expected = rows(
        (date(2024, 6, 1), 15, 2, 2, 0, None), (date(2024, 8, 1), 0, 0, 1, 0, psi)
    )
    assert round_floats(run("score_drift_by_month", txns=LEDGER)) == round_floats(
        expected
    )


def test_review_effect_on_scores(run):
    txns = [*LEDGER, payment("between", DAY, account=2)]
    flags = [
        flag(1, "b0", reviewed=True),
        flag(2, "b0"),
        flag(3, "between", reviewed=True),
        flag(4, "t0", reviewed=None),
    ]
    assert run("review_effect_on_scores", txns=txns, fraud_flags=flags) == rows(
        ("b5", 1, 45, f"{VELOCITY}, {AMOUNT}", 20, AMOUNT),
        ("s1", 2, 20, AMOUNT, 40, f"{AMOUNT}, {DORMANT}"),
    )


def test_watchlist_what_if(run):
    assert run("watchlist_what_if", txns=LEDGER) == rows(
        ("g2", 4, 3, 30, 45, True), ("g3", 4, 2, 0, 15, False)
    )


def test_missed_fraud_losses(run):
    txns = [
        payment(txn_id, amount=10**n)
        for n, txn_id in enumerate(["caught", "tied", "undated", "missed", "honest"])
    ]
    txns += [
        payment("eve", -MICROSECOND, merchant_id=None),
        payment("no", status="failed"),
    ]
    chargebacks = [
        *map(claim, ["caught", "caught", "tied", "undated", "missed", "no", None]),
        claim("tied", 2 * DAY),
    ]
    chargebacks.append(claim("honest", reason="Fraud"))
    flags = [
        flag(1, "caught", flagged_at=NOW + DAY - MICROSECOND),
        flag(2, "caught"),
        flag(3, "tied", flagged_at=NOW + DAY),
    ]
    flags += [flag(4, "undated"), flag(5, "honest", flagged_at=NOW)]
    assert run(
        "missed_fraud_losses", txns=txns, chargebacks=chargebacks, fraud_flags=flags
    ) == rows(
        (date(2024, 6, 1), "food", 5, 11_111, 4, 1111, 1, 2, 1, 1000),
        (date(2024, 5, 1), None, 1, 100, 0, 0, 0, 0, 0, 0),
    )


def test_compromised_merchants(run):
    txns = [
        payment("in reach", -10 * DAY),
        payment("again", -DAY),
        payment("early", -10 * DAY - MICROSECOND, merchant_id=2),
    ]
    txns += [payment("fraud", 20 * DAY, merchant_id=3), payment("with it", 20 * DAY)]
    txns += [payment(f"safe{n}", -DAY, account=n, merchant_id=2) for n in (2, 3)]
    assert run(
        "compromised_merchants", txns=txns, chargebacks=[claim("fraud")] * 2
    ) == rows(
        (1, date(2024, 5, 1), 1, 1, 0.25, round(math.sqrt(3), 9)),
        (2, date(2024, 5, 1), 3, 0, 0.75, -1.0),
        (1, date(2024, 6, 1), 1, 0, 0.0, None),
    )


def test_mine_rule_candidates(run):
    fraud_txns = [
        payment(
            f"f{n}",
            6 * HOUR - MICROSECOND,
            account=10 + n,
            merchant_id=1 if n else None,
        )
        for n in range(5)
    ]
    legitimate_txns = [payment(f"h{n}", 6 * HOUR, account=20 + n) for n in range(5)]
    preceding_txns = [
        payment(f"l{n}", 350 * MINUTE - MICROSECOND, account=10 + n, txn_type="credit")
        for n in range(5)
    ]
    actual = run(
        "mine_rule_candidates",
        txns=fraud_txns + legitimate_txns + preceding_txns,
        chargebacks=[claim(f"f{n}") for n in range(5)],
    )
    fraud_only_patterns = [
        "rapid",
        "night & rapid",
        "night & txn_type=debit",
        "rapid & txn_type=debit",
        "night & rapid & txn_type=debit",
    ]
    assert round_floats(actual) == rows(
        ("night", 10, 5, 1.5),
        ("txn_type=debit", 10, 5, 1.5),
        *((pattern, 5, 5, 3.0) for pattern in fraud_only_patterns),
    )


def test_apply_account_changes(run):
    operations = [
        (1, "UPDATE", 8),
        (1, "UPDATE", -1),
        (1, "INSERT", 1),
        (1, "DELETE", 0),
        (1, "UPDATE", 9),
        (2, "DELETE", 0),
    ]
    operations += [
        (9, "UPDATE", 1),
        (9, "INSERT", 2),
        (9, "UPDATE", 3),
        (9, "DELETE", 0),
        (9, "UPDATE", 4),
        (3, "update", 1),
    ]
    changes = [
        {
            "change_id": n,
            "account_id": account_id,
            "op": op,
            "changed_at": NOW - n * DAY,
        }
        | {
            "old_row": {"balance": Decimal(99)},
            "new_row": ACCOUNTS[0] | {"balance": Decimal(balance)},
        }
        for n, (account_id, op, balance) in enumerate(operations)
    ]
    changes.append(changes[0] | {"change_id": 20, "new_row": ACCOUNTS[2]})
    tables = {
        "account_changes": changes[::-1] * 2,
        "customers": [{"customer_id": "ann"}],
        "txns": [payment("a")],
    }
    assert run(
        "apply_account_changes",
        "account_id change_id old_balance new_balance balance",
        **tables,
    ) == rows(
        (1, 0, 5, 8, 9), (1, 4, 8, 9, 9), (9, 8, 2, 3, None), (3, None, None, None, 7)
    )
