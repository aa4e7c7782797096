"""Entry points that run the backtests and monitors on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.detection.scoring import score_ledger
from txnrisk.period import PERIOD_END
from txnrisk.reports.casework import payment_verdicts
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CHARGEBACKS,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    MERCHANTS,
    TXNS,
)
from txnrisk.sources.tables import read_table, read_tables
from txnrisk.tuning import backtests, candidates, monitors, scenarios, what_if


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often rules trigger alone and in pairs, to identify redundant rules."""
    return backtests.rule_overlap(_load_scored_ledger(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall for flag thresholds from 5 to 100."""
    verdicts = payment_verdicts(
        *read_tables(spark, data_dir, FRAUD_FLAGS, FLAG_REVIEWS)
    )
    return backtests.threshold_sweep(_load_scored_ledger(spark, data_dir), verdicts)


def rule_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for the velocity and amount rules at nine parameter settings each."""
    return backtests.rule_parameter_sweep(read_table(spark, data_dir, TXNS))


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of each rule label on stored flags."""
    return backtests.rule_precision(
        *read_tables(spark, data_dir, FRAUD_FLAGS, FLAG_REVIEWS)
    )


def rule_input_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rule inputs per account type, as a baseline for setting rule thresholds."""
    return backtests.rule_input_quantiles(*read_tables(spark, data_dir, TXNS, ACCOUNTS))


def below_threshold_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 unflagged payments at each score below the flag threshold, for manual review."""
    return backtests.below_threshold_sample(
        _load_scored_ledger(spark, data_dir), read_table(spark, data_dir, FRAUD_FLAGS)
    )


def reconcile_stored_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored flags against current scores."""
    return monitors.reconcile_stored_flags(
        _load_scored_ledger(spark, data_dir), read_table(spark, data_dir, FRAUD_FLAGS)
    )


def insert_check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily coverage of the arrival check relative to full scoring."""
    return monitors.insert_check_coverage(
        *read_tables(spark, data_dir, TXNS, MERCHANTS)
    )


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the score distribution."""
    return monitors.score_drift_by_month(_load_scored_ledger(spark, data_dir))


def review_effect_on_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose rule labels change when reviewed payments are excluded from the account history."""
    return what_if.review_effect_on_scores(
        *read_tables(spark, data_dir, TXNS, MERCHANTS, FRAUD_FLAGS)
    )


def watchlist_what_if(
    spark: SparkSession, data_dir: str, category: str = "gambling"
) -> DataFrame:
    """Return payments whose scores would increase if an entire merchant category were watchlisted."""
    return what_if.watchlist_what_if(
        *read_tables(spark, data_dir, TXNS, MERCHANTS), category
    )


def planted_scenario_backtest(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Inject one known fraud scenario into each account's real history and score the synthetic payments."""
    txns, merchants, accounts = read_tables(spark, data_dir, TXNS, MERCHANTS, ACCOUNTS)
    return scenarios.backtest_scenarios(
        txns, merchants, scenarios.assign_scenarios(accounts), now
    )


def mine_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent feature itemsets among frauds below the flag threshold, with their lift."""
    return candidates.mine_rule_candidates(
        *read_tables(spark, data_dir, TXNS, ACCOUNTS, MERCHANTS, CHARGEBACKS)
    )


def _load_scored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ledger(*read_tables(spark, data_dir, TXNS, MERCHANTS))
