"""Test that sketches stay within their error bounds and models meet their quality thresholds."""

import bisect
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from txnrisk.catalog import discover_named_queries
from txnrisk.detection.definitions import LABELS
from txnrisk.detection.scoring import score_ledger
from txnrisk.models import anomalies, peer_groups, rule_weights, triage
from txnrisk.period import TRAINING_END
from txnrisk.reports.casework import payment_verdicts
from txnrisk.reports.merchants import merchant_distinct_payers
from txnrisk.sources.schemas import ACCOUNTS, FLAG_REVIEWS, FRAUD_FLAGS, MERCHANTS, TXNS
from txnrisk.sources.tables import read_tables

from .helpers import DAY, HOUR, create_df, collect_by_key, payment, records
from .plain_results import run_reference_query


@pytest.fixture(params=["sample_bank", "awkward_bank", "empty_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def run(name, spark, data_dir):
    return records(discover_named_queries()[name](spark, data_dir))


def compute_auc(positives, negatives):
    margins = np.subtract.outer(positives, negatives)
    return (np.sign(margins).mean() + 1) / 2


def test_quantiles_are_observed_values_within_rank_tolerance(spark, bank):
    _, reference_rows = run_reference_query(bank, "tuning/rule_input_values")
    values_by_group = {
        (row["account_type"], row["measure_name"]): row["sorted_values"]
        for row in reference_rows
    }
    rows = run("rule_input_quantiles", spark, bank)
    assert len(rows) == 4 * len(values_by_group)
    for row in rows:
        values = values_by_group[row["account_type"], row["measure_name"]]
        min_rank = bisect.bisect_left(values, row["quantile_value"]) + 1
        max_rank = bisect.bisect_right(values, row["quantile_value"])
        tolerance = 0.001 * len(values) + 1
        assert row["value_count"] == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["percentile_no"] / 100
            <= max_rank + tolerance
        )


def test_weekly_distinct_payers_within_tolerance(spark, bank):
    expected = {
        (r["merchant_id"], r["txn_day"]): r
        for r in run_reference_query(bank, "reports/exact_weekly_payers")[1]
    }
    rows = run("merchant_distinct_payers_7d", spark, bank)
    assert len(rows) == len(expected)
    for row in rows:
        exact = expected[row["merchant_id"], row["txn_day"]]
        assert row["payments_7d"] == exact["payments_7d"]
        assert 1 <= row["accounts_7d"] <= row["payments_7d"]
        assert row["accounts_7d"] == pytest.approx(
            exact["accounts_7d"], rel=0.05, abs=1
        )


def test_weekly_distinct_payers_at_high_cardinality(spark):
    txns = spark.range(300_000).select(
        lit(1).alias("merchant_id"),
        (col("id") % 100_000).alias("account_id"),
        timestamp_seconds("id").alias("txn_time"),
        lit("success").alias("status"),
    )
    estimates = collect_by_key(
        merchant_distinct_payers(txns), "payments_7d", "accounts_7d"
    )
    assert estimates == pytest.approx(
        {n: min(n, 100_000) for n in (86_400, 172_800, 259_200, 300_000)}, rel=0.05
    )


def test_busiest_entities_includes_all_heavy_hitters(spark, bank):
    expected = {
        (r["entity_type"], r["entity_key"]): r
        for r in run_reference_query(bank, "reports/exact_entity_shares")[1]
    }
    actual = {
        (r["entity_type"], r["entity_key"]): r["payments"]
        for r in run("busiest_entities", spark, bank)
    }
    assert {key for key, exact in expected.items() if exact["share"] > 0.002} <= set(
        actual
    )
    for key, payment_count in actual.items():
        exact = expected[key]
        assert exact["share"] >= 0.001
        assert payment_count == pytest.approx(
            exact["payments"], abs=0.0005 * exact["payments"] / exact["share"]
        )


def test_rule_weights_minimise_loss(spark, bank):
    examples = run_reference_query(bank, "models/judged_rule_hits")[1]
    features = np.array([[*row["hits"], 1] for row in examples], dtype=float).reshape(
        -1, 7
    )
    verdicts = np.array([row["verdict"] for row in examples], dtype=float)
    rows_by_term = {row["term"]: row for row in run("learn_rule_weights", spark, bank)}
    fitted_terms = [rows_by_term[term] for term in (*LABELS, "INTERCEPT")]
    assert [row["payments"] for row in fitted_terms] == features.sum(axis=0).tolist()
    assert [row["confirmed"] for row in fitted_terms] == (verdicts @ features).tolist()
    if not examples:
        assert {row["weight"] for row in fitted_terms} == {None}
        return
    weights = np.array([row["weight"] for row in fitted_terms])
    gradient = (1 / (1 + np.exp(-features @ weights)) - verdicts) @ features / len(
        examples
    ) + 0.01 * weights * ([1] * 6 + [0])
    assert np.abs(gradient).max() < 1e-8


def test_single_class_labels_yield_null_weights_and_neutral_probability(
    spark, awkward_bank
):
    txns, accounts, merchants = read_tables(
        spark, awkward_bank, TXNS, ACCOUNTS, MERCHANTS
    )
    verdicts = txns.select("transaction_id", lit(True).alias("verdict"))
    weights = rule_weights.learn_rule_weights(score_ledger(txns, merchants), verdicts)
    assert {row["weight"] for row in records(weights)} == {None}
    predictions = triage.alert_triage(txns, accounts, merchants, verdicts, TRAINING_END)
    assert {row["fraud_probability"] for row in records(predictions)} == {0.5}


def test_triage_meets_holdout_auc_without_label_leakage(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    *tables, flags, reviews = read_tables(
        spark, data_dir, TXNS, ACCOUNTS, MERCHANTS, FRAUD_FLAGS, FLAG_REVIEWS
    )
    predictions = triage.alert_triage(
        *tables, payment_verdicts(flags, reviews), TRAINING_END
    )
    holdout_scores = defaultdict(list)
    for row in records(predictions.where("split_name = 'test'")):
        holdout_scores[row["verdict"]].append(row["fraud_probability"])
    assert compute_auc(holdout_scores[True], holdout_scores[False]) >= 0.8

    flipped_verdicts = predictions.select(
        "transaction_id",
        (col("verdict") != (col("split_name") == "test")).alias("verdict"),
    )
    retrained_predictions = triage.alert_triage(*tables, flipped_verdicts, TRAINING_END)
    assert collect_by_key(
        retrained_predictions, "transaction_id", "fraud_probability"
    ) == collect_by_key(predictions, "transaction_id", "fraud_probability")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_peer_groups_have_low_within_cluster_variance(spark, data_root, scale):
    accounts = (
        discover_named_queries()["account_peer_groups"](spark, f"{data_root}/{scale}")
        .toArrow()
        .to_pandas()
    )
    features = accounts.drop(columns=["account_id", "peer_group", "peer_distance"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(accounts.peer_group).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert accounts.peer_distance.to_numpy() == pytest.approx(
        distances[accounts.index, accounts.peer_group]
    )
    assert (distances.argmin(axis=1) == accounts.peer_group).mean() >= 0.97
    assert (accounts.peer_distance**2).sum() <= 0.5 * (
        scaled_features.to_numpy() ** 2
    ).sum()


@pytest.mark.parametrize(
    ("values", "groups"),
    [([1.0], {0}), ([0.1] * 5, {0}), ([1.0, 1.0, 5.0] * 4, {0, 1})],
)
def test_peer_groups_with_fewer_distinct_points_than_clusters(spark, values, groups):
    features = spark.createDataFrame(
        enumerate(values), "account_id bigint, habit double"
    )
    rows = records(peer_groups.assign_peer_groups(features))
    assert {row["peer_group"] for row in rows} == groups
    assert [row["peer_distance"] for row in rows] == pytest.approx([0] * len(values))


def test_ranks_all_payments_without_rule_hits(spark, bank):
    rows = sorted(
        run("unusual_payment_scores", spark, bank), key=lambda row: row["anomaly_rank"]
    )
    zero_score_ids = [
        r["transaction_id"]
        for r in run_reference_query(bank, "detection/risk_scores")[1]
        if not r["total_risk_score"]
    ]
    scores = [row["anomaly_score"] for row in rows]
    assert sorted(row["transaction_id"] for row in rows) == sorted(zero_score_ids)
    assert [row["anomaly_rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert scores == sorted(scores, reverse=True)


def test_anomalies_without_rule_hits_rank_first_with_expected_reason(spark):
    baseline_txns = [
        payment(f"{a}.{day}", day * DAY + 12 * HOUR, account=a)
        for a in range(10)
        for day in range(40)
    ]
    injected_anomalies = {
        "0.20": ({"txn_time": baseline_txns[20]["txn_time"] + HOUR}, "hour"),
        "1.20": ({"txn_type": "reversal"}, "payment_type"),
        "2.20": ({"merchant_id": 2}, "merchant"),
    }
    txns = [
        row | injected_anomalies.get(row["transaction_id"], [{}])[0]
        for row in baseline_txns
    ]
    ranked = anomalies.detect_anomalous_payments(
        create_df(spark, TXNS, txns),
        create_df(
            spark,
            ACCOUNTS,
            [{"account_id": a, "account_type": "savings"} for a in range(10)],
        ),
        create_df(
            spark,
            MERCHANTS,
            [
                {"merchant_id": 1, "category": "food"},
                {"merchant_id": 2, "category": "gambling"},
            ],
        ),
    )
    top_reasons = collect_by_key(
        ranked.where("anomaly_rank <= 3"), "transaction_id", "main_reason"
    )
    assert top_reasons == {
        txn_id: reason for txn_id, (_, reason) in injected_anomalies.items()
    }
