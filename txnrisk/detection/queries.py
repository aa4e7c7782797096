"""Detection rule and risk score queries over a directory of input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from txnrisk.detection import arrival, blind_spots, rules, scoring
from txnrisk.detection.payments import new_payments
from txnrisk.functions.clock import MINUTE
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.period import RUN_TIME
from txnrisk.sources.schemas import ACCOUNTS, CARD_ATTEMPTS, MERCHANTS, TXN_FEED, TXNS
from txnrisk.sources.tables import read_table, read_tables


def rule_velocity_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose account has more than five payments in the trailing ten minutes."""
    return rules.velocity_abuse(read_table(spark, data_dir, TXNS))


def rule_amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments above three times the mean of the account's previous thirty payments."""
    return rules.amount_anomaly(read_table(spark, data_dir, TXNS))


def rule_amount_anomaly_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments above three times the account's mean over the previous thirty days."""
    return rules.amount_anomaly_by_time(read_table(spark, data_dir, TXNS))


def rule_geographic_impossibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments outside the account's last known city within thirty minutes of its last payment there."""
    return rules.geographic_impossibility(read_table(spark, data_dir, TXNS))


def rule_geographic_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel between consecutive payments, the variant used in the risk score."""
    return rules.geographic_impossibility_adjacent(read_table(spark, data_dir, TXNS))


def rule_flagged_merchant_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an account's third and later payments to watchlisted merchants within a week."""
    return rules.flagged_merchant_repeat(*read_tables(spark, data_dir, TXNS, MERCHANTS))


def rule_dormant_account_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments made after more than sixty days of account inactivity."""
    return rules.dormant_account_spike(read_table(spark, data_dir, TXNS))


def rule_round_amount_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an account's third and later payments in multiples of 1,000 within a day."""
    return rules.round_amount_clustering(read_table(spark, data_dir, TXNS))


def customer_amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the customer's typical amount across all their accounts."""
    return rules.customer_amount_anomaly(*read_tables(spark, data_dir, TXNS, ACCOUNTS))


def city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with a conflicting payment in a different city up to thirty minutes before or after."""
    return rules.city_conflicts(read_table(spark, data_dir, TXNS))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate debits from the same merchant within ten minutes."""
    return blind_spots.duplicate_charges(read_table(spark, data_dir, TXNS))


def structured_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: three or more payments of 5,000 to 10,000 within a day that each stay within the limit."""
    return blind_spots.structured_payments(read_table(spark, data_dir, TXNS))


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that bring an account's trailing one-day outflow close to a large inflow over the same window."""
    return blind_spots.pass_through_payments(read_table(spark, data_dir, TXNS))


def new_device_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first payments from a new device on accounts with an established history on other devices."""
    return blind_spots.new_device_payments(read_table(spark, data_dir, TXNS))


def card_testing(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = 10 * MINUTE,
    min_failures: int = 3,
) -> DataFrame:
    """Find successful payments right after consecutive failed attempts, a sign of stolen card details being tested."""
    return blind_spots.card_testing(
        *read_tables(spark, data_dir, TXNS, CARD_ATTEMPTS), within, min_failures
    )


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical features used to score each successful payment."""
    features = scoring.risk_features(*read_tables(spark, data_dir, TXNS, MERCHANTS))
    return features.select("transaction_id", "account_id", *scoring.FEATURE_COLUMNS)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-rule scores, total risk score and triggered rules for each successful payment."""
    scored = scoring.score_ledger(*read_tables(spark, data_dir, TXNS, MERCHANTS))
    return scored.select(
        "transaction_id",
        "account_id",
        *scoring.SCORE_COLUMNS,
        "total_risk_score",
        "rules_triggered"
    )


def bulk_insert_check(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the flags the arrival check would raise if the whole payment feed were inserted as one statement."""
    feed, txns = read_tables(spark, data_dir, TXN_FEED, TXNS)
    new_txns = new_payments(feed, txns).select(
        "transaction_id", "status", *arrival.HISTORY_COLUMNS
    )
    return arrival.check_new_transactions(
        materialize_if_large(new_txns, "backlog"), txns, run_time
    )
