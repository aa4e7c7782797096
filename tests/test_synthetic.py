from collections import Counter
from dataclasses import astuple

import pytest

from txnrisk.detection.scoring import score_ledger
from txnrisk.plans import scan, setup
from txnrisk.plans.inserts import append_rows
from txnrisk.sources.schemas import ACCOUNTS, CUSTOMERS, MERCHANTS, TXNS
from txnrisk.sources.store import Store
from txnrisk.sources.synthetic import Sizes, generate_dimensions, generate_transactions

from .helpers import DAY, NOW, row_multiset, records


def test_synthetic_data_satisfies_all_constraints(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    sizes = Sizes()
    generated = [
        *generate_dimensions(spark, sizes, NOW),
        generate_transactions(spark, sizes, NOW),
    ]
    tables = zip((CUSTOMERS, ACCOUNTS, MERCHANTS, TXNS), generated, strict=True)
    assert tuple(
        append_rows(store, table, df).count() for table, df in tables
    ) == astuple(sizes)


def test_values_follow_expected_distributions(spark):
    sizes = Sizes().times(40)
    customers, accounts, merchants = map(
        records, generate_dimensions(spark, sizes, NOW)
    )
    txns = records(generate_transactions(spark, sizes, NOW))
    assert {NOW.year - row["date_of_birth"].year for row in customers} == set(
        range(18, 68)
    )
    shares = {
        account_type: count / len(accounts)
        for account_type, count in Counter(
            row["account_type"] for row in accounts
        ).items()
    }
    assert shares == pytest.approx(
        {"savings": 0.6, "current": 0.36, "wallet": 0.04}, abs=0.03
    )
    assert Counter(row["category"] for row in merchants if row["is_flagged"]) == {
        "gambling": 80
    }
    assert all(
        100 <= row["amount"] <= 5100 and NOW - 90 * DAY < row["txn_time"] <= NOW
        for row in txns
    )
    assert len({row["account_id"] for row in txns}) > 0.98 * sizes.accounts


def test_generation_is_deterministic_per_seed(spark):
    baseline_rows, same_seed_rows, other_seed_rows = (
        row_multiset(generate_transactions(spark, Sizes(), NOW, seed))
        for seed in (1, 1, 2)
    )
    assert baseline_rows == same_seed_rows
    assert not baseline_rows & other_seed_rows


def test_each_scenario_triggers_expected_rule(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    setup.seed_store(store, Sizes(txns=0), NOW)
    hits = score_ledger(store.read(TXNS), store.read(MERCHANTS)).filter(
        "total_risk_score > 0"
    )
    assert store.read(TXNS).count() == 25
    assert row_multiset(hits, "account_id", "rules_triggered") == {
        (1, "VELOCITY ABUSE"): 2,
        (2, "AMOUNT ANOMALY"): 1,
        (3, "GEOGRAPHIC IMPOSSIBILITY"): 1,
        (4, "FLAGGED MERCHANT REPEAT"): 2,
        (5, "AMOUNT ANOMALY, DORMANT ACCOUNT SPIKE"): 1,
        (6, "ROUND AMOUNT CLUSTERING"): 2,
    }
    assert row_multiset(scan.run_fraud_scan(store).flags, "risk_score") == {(40,): 1}


def test_dormancy_scenario_account_has_no_other_recent_transactions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    setup.seed_store(store, Sizes(accounts=6), NOW)
    txn_times = [
        row["txn_time"] for row in records(store.read(TXNS).filter("account_id = 5"))
    ]
    assert len(txn_times) > 2
    assert [txn_time for txn_time in txn_times if txn_time > NOW - 65 * DAY] == [
        NOW - DAY
    ]
