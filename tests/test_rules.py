"""Boundary tests for every rule threshold, using hand-written transaction timelines."""

from dataclasses import replace
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from txnrisk.config import DEFAULT_RISK_CONFIG
from txnrisk.detection import arrival, rules, scoring
from txnrisk.sources.schemas import FRAUD_FLAGS, MERCHANTS, TXN_FEED, TXNS
from txnrisk.sources.tables import read_tables

from .helpers import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    MICROSECOND,
    get_executed_plan,
    create_df,
    collect_by_key,
    payment,
)

ZERO = timedelta(0)


@pytest.fixture(scope="module")
def merchants(spark):
    return create_df(
        spark,
        MERCHANTS,
        [{"merchant_id": n, "is_flagged": n in (2, 4) or None} for n in range(1, 5)],
    )


def line(offsets, **columns):
    """Build payments p00, p01, ... for one account at the given time offsets; each keyword lists a column's values."""
    return [
        payment(
            f"p{n:02d}", offset, **{name: values[n] for name, values in columns.items()}
        )
        for n, offset in enumerate(offsets)
    ]


def evenly_spaced_offsets(step, count):
    return [n * step for n in range(count)]


def payments_with_amounts(*amounts, step=HOUR):
    return line(evenly_spaced_offsets(step, len(amounts)), amount=amounts)


def five_rule_timeline():
    rows = line(
        evenly_spaced_offsets(MINUTE, 6),
        amount=[1000] * 5 + [4000],
        location_city=["Mumbai"] * 5 + ["Delhi"],
    )
    return [row | {"merchant_id": 2} for row in rows]


NULL_BETWEEN_CITIES = line(
    evenly_spaced_offsets(5 * MINUTE, 3), location_city=["Mumbai", None, "Delhi"]
)

CASES = {
    "six in exactly ten minutes": (
        rules.velocity_abuse,
        line(evenly_spaced_offsets(2 * MINUTE, 6)),
        [5],
    ),
    "six in a tick more": (
        rules.velocity_abuse,
        line([*evenly_spaced_offsets(2 * MINUTE, 5), 10 * MINUTE + MICROSECOND]),
        [],
    ),
    "six at one instant": (rules.velocity_abuse, line([ZERO] * 6), range(6)),
    "one of six failed": (
        rules.velocity_abuse,
        line([ZERO] * 6, status=["failed"] + ["success"] * 5),
        [],
    ),
    "exactly triple": (rules.amount_anomaly, payments_with_amounts(100, 300), []),
    "a cent over triple": (
        rules.amount_anomaly,
        payments_with_amounts(100, 300.01),
        [1],
    ),
    "a mean rounded down": (
        rules.amount_anomaly,
        payments_with_amounts(1, 1, 2, 4),
        [3],
    ),
    "a mean rounded up": (rules.amount_anomaly, payments_with_amounts(1, 2, 2, 5), []),
    "the thirtieth row back counts": (
        rules.amount_anomaly,
        payments_with_amounts(10**6, *[100] * 29, 301),
        [],
    ),
    "the thirty-first does not": (
        rules.amount_anomaly,
        payments_with_amounts(10**6, *[100] * 30, 301),
        [31],
    ),
    "rows never age": (
        rules.amount_anomaly,
        payments_with_amounts(100, 400, step=900 * DAY),
        [1],
    ),
    "thirty days back counts": (
        rules.amount_anomaly_by_time,
        payments_with_amounts(100, 400, step=30 * DAY),
        [1],
    ),
    "a tick earlier does not": (
        rules.amount_anomaly_by_time,
        payments_with_amounts(100, 400, step=30 * DAY + MICROSECOND),
        [],
    ),
    "nor does the same instant": (
        rules.amount_anomaly_by_time,
        payments_with_amounts(100, 400, step=ZERO),
        [],
    ),
    "a move in half an hour": (
        rules.geographic_impossibility,
        line(evenly_spaced_offsets(30 * MINUTE, 2), location_city="aA"),
        [1],
    ),
    "a slower move": (
        rules.geographic_impossibility,
        line(evenly_spaced_offsets(30 * MINUTE + MICROSECOND, 2), location_city="aA"),
        [],
    ),
    "an unknown city is skipped": (
        rules.geographic_impossibility,
        NULL_BETWEEN_CITIES,
        [2],
    ),
    "but hides the move from the score": (
        rules.geographic_impossibility_adjacent,
        NULL_BETWEEN_CITIES,
        [],
    ),
    "a spike after sixty days": (
        rules.dormant_account_spike,
        payments_with_amounts(20_000, 20_000, step=60 * DAY),
        [],
    ),
    "a spike a tick later": (
        rules.dormant_account_spike,
        payments_with_amounts(5, 10_000, 10_000.01, step=60 * DAY + MICROSECOND),
        [2],
    ),
    "only round amounts are hits": (
        rules.round_amount_clustering,
        payments_with_amounts(1000, 2000, 3000, 1000.01),
        [2],
    ),
    "three round in a day": (
        rules.round_amount_clustering,
        payments_with_amounts(1000, 1000, 1000, step=12 * HOUR),
        [2],
    ),
    "three in over a day": (
        rules.round_amount_clustering,
        payments_with_amounts(1000, 1000, 1000, step=12 * HOUR + MICROSECOND),
        [],
    ),
}


@pytest.mark.parametrize(("rule", "rows", "hits"), CASES.values(), ids=CASES)
def test_rule_threshold_boundaries(spark, rule, rows, hits):
    assert sorted(
        collect_by_key(rule(create_df(spark, TXNS, rows)), "transaction_id", "amount")
    ) == [f"p{n:02d}" for n in hits]


def test_flagged_merchant_repeat_counts_across_merchants(spark, merchants):
    rows = line(evenly_spaced_offsets(DAY, 6), merchant_id=[2, 4, 2, 1, None, 99])
    hits = rules.flagged_merchant_repeat(create_df(spark, TXNS, rows), merchants)
    assert collect_by_key(hits, "transaction_id", "rule_triggered") == {
        "p02": "FLAGGED MERCHANT REPEAT"
    }


def test_five_rules_give_max_score_and_untruncated_label(spark, merchants):
    scored = scoring.score_ledger(
        create_df(spark, TXNS, five_rule_timeline()), merchants
    )
    flags = scoring.new_flags(scored, create_df(spark, FRAUD_FLAGS, []), NOW)
    label = "VELOCITY ABUSE, AMOUNT ANOMALY, GEOGRAPHIC IMPOSSIBILITY, FLAGGED MERCHANT REPEAT, ROUND AMOUNT CLUSTERING"
    assert collect_by_key(
        flags, "transaction_id", "rule_triggered", "risk_score", "flagged_at"
    ) == {"p05": (label, 100, NOW)}


def test_new_flags_skips_already_flagged_transactions(spark, merchants):
    scored = scoring.score_ledger(
        create_df(spark, TXNS, five_rule_timeline()), merchants
    )
    assert scoring.new_flags(
        scored,
        create_df(spark, FRAUD_FLAGS, [{"transaction_id": "p05", "risk_score": 45}]),
    ).isEmpty()


def test_custom_rule_points_are_applied_and_score_is_capped(spark, merchants):
    config = replace(DEFAULT_RISK_CONFIG, round_points=60, round_min_count=5)
    scored = scoring.score_ledger(
        create_df(spark, TXNS, five_rule_timeline()), merchants, config
    )
    flags = scoring.new_flags(scored, create_df(spark, FRAUD_FLAGS, []), NOW, config)
    assert collect_by_key(flags, "transaction_id", "risk_score") == {
        "p04": 75,
        "p05": 100,
    }


@pytest.mark.parametrize(("reviewed", "score"), [(True, 0), (False, 25), (None, 25)])
def test_reviewed_payment_is_excluded_from_scoring_history(
    spark, merchants, reviewed, score
):
    flags = create_df(
        spark, FRAUD_FLAGS, [{"transaction_id": "p00", "reviewed": reviewed}]
    )
    scored = scoring.score_unreviewed(
        create_df(spark, TXNS, line(evenly_spaced_offsets(MINUTE, 6))), merchants, flags
    )
    assert collect_by_key(scored, "transaction_id", "total_risk_score")["p05"] == score


@pytest.mark.parametrize(("late_statement", "flagged"), [(1, ["p05"]), (2, [])])
def test_late_payment_does_not_change_earlier_checks(spark, late_statement, flagged):
    rows = line(
        evenly_spaced_offsets(MINUTE, 6),
        amount=[100] * 5 + [1000],
        statement_id=[1, 1, 1, 1, late_statement, 1],
    )
    flags = arrival.check_statements(
        create_df(spark, TXN_FEED, rows), create_df(spark, TXNS, [])
    )
    assert list(collect_by_key(flags, "transaction_id", "risk_score")) == flagged


def test_averages_of_max_decimal_amounts_do_not_overflow(spark, merchants):
    max_amount = Decimal("9999999999999.99")
    history = create_df(
        spark, TXNS, payments_with_amounts(*[max_amount] * 10_000, step=MINUTE)
    )
    feed = create_df(spark, TXN_FEED, [payment("new", 10 * DAY, statement_id=1)])
    assert (
        arrival.compute_arrival_features(feed, history).first().avg_amount_30d
        == max_amount
    )
    means = (
        scoring.risk_features(history, merchants)
        .select("avg_amount_30_txns")
        .distinct()
    )
    assert {mean for (mean,) in means.collect()} == {None, max_amount}


def test_scoring_plan_has_one_shuffle_and_one_sort(spark, sample_bank):
    plan = get_executed_plan(
        scoring.score_ledger(*read_tables(spark, sample_bank, TXNS, MERCHANTS))
    )
    assert (plan.count("Exchange hashpartitioning"), plan.count(" Sort [")) == (1, 1)
    assert "EqualTo(status,success)" in plan
    assert "device_id" not in plan
    assert "Python" not in plan


def compute_expected_scores(rows):
    scores = {}
    successful = sorted(
        (r for r in rows if r["status"] == "success"),
        key=lambda r: (r["txn_time"], r["transaction_id"]),
    )
    for row in successful:
        account_txns = [
            other for other in successful if other["account_id"] == row["account_id"]
        ]
        prior_txns = account_txns[: account_txns.index(row)]

        def get_txns_in_window(lookback, row=row, account_txns=account_txns):
            return [
                other
                for other in account_txns
                if row["txn_time"] - lookback <= other["txn_time"] <= row["txn_time"]
            ]

        flagged_merchant_txns = [
            other
            for other in get_txns_in_window(7 * DAY)
            if other["merchant_id"] in (2, 4)
        ]
        round_amount_txns = [
            other for other in get_txns_in_window(DAY) if other["amount"] % 1000 == 0
        ]
        score = 25 * (len(get_txns_in_window(10 * MINUTE)) > 5) + 15 * (
            row in flagged_merchant_txns and len(flagged_merchant_txns) > 2
        )
        score += 10 * (row in round_amount_txns and len(round_amount_txns) > 2)
        if prior_txns:
            recent_amounts = [other["amount"] for other in prior_txns[-30:]]
            mean = (sum(recent_amounts) / len(recent_amounts)).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
            gap = row["txn_time"] - prior_txns[-1]["txn_time"]
            cities = {row["location_city"], prior_txns[-1]["location_city"]}
            score += 20 * (row["amount"] > 3 * mean) + 30 * (
                gap <= 30 * MINUTE and len(cities - {None}) == 2
            )
            score += 20 * (gap > 60 * DAY and row["amount"] > 10_000)
        scores[row["transaction_id"]] = score
    return scores


random_payments = st.lists(
    st.fixed_dictionaries(
        {
            "account": st.sampled_from([1, 1, 1, 2]),
            "after": st.builds(
                timedelta,
                days=st.sampled_from([0, 1, 7, 67]),
                minutes=st.sampled_from([0, 1, 10, 30]),
                microseconds=st.sampled_from([0, 1]),
            ),
            "amount": st.sampled_from([1, 2, 4, 1000, 3000, 10_000, 10_000.01]),
            "merchant_id": st.sampled_from([None, 1, 2, 4]),
            "location_city": st.sampled_from([None, "", "Pune"]),
            "status": st.sampled_from(["success", "success", "success", "failed"]),
        }
    ),
    min_size=10,
    max_size=80,
)


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(drawn=random_payments, partitions=st.integers(1, 5))
def test_scores_match_reference_implementation_in_any_row_order(
    spark, merchants, drawn, partitions
):
    rows = [payment(f"p{n}", **values) for n, values in enumerate(drawn)]
    scored = scoring.score_ledger(
        create_df(spark, TXNS, rows).repartition(partitions), merchants
    )
    assert collect_by_key(
        scored, "transaction_id", "total_risk_score"
    ) == compute_expected_scores(rows)
