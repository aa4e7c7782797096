"""Entry points that train and apply the models on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.detection.scoring import score_ledger
from txnrisk.models import anomalies, peer_groups, rule_weights, triage
from txnrisk.period import TRAINING_END
from txnrisk.reports.casework import payment_verdicts
from txnrisk.sources.schemas import ACCOUNTS, FLAG_REVIEWS, FRAUD_FLAGS, MERCHANTS, TXNS
from txnrisk.sources.tables import read_tables


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each rule predicts fraud, using analyst verdicts as labels."""
    scored = score_ledger(*read_tables(spark, data_dir, TXNS, MERCHANTS))
    return rule_weights.learn_rule_weights(scored, _read_verdicts(spark, data_dir))


def alert_triage_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the fraud probability of each flagged payment with a model trained on earlier verdicts."""
    tables = read_tables(spark, data_dir, TXNS, ACCOUNTS, MERCHANTS)
    return triage.alert_triage(*tables, _read_verdicts(spark, data_dir), training_end)


def account_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into up to eight peer groups by behaviour, with each account's distance from its centroid."""
    return peer_groups.assign_peer_groups(
        peer_groups.build_account_features(
            *read_tables(spark, data_dir, TXNS, MERCHANTS)
        )
    )


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payments that trigger none of the six rules by anomaly score."""
    return anomalies.detect_anomalous_payments(
        *read_tables(spark, data_dir, TXNS, ACCOUNTS, MERCHANTS)
    )


def _read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_verdicts(*read_tables(spark, data_dir, FRAUD_FLAGS, FLAG_REVIEWS))
