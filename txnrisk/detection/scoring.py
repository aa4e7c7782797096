"""Weighted risk scoring and fraud flag generation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, least, lit, struct

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection import definitions
from txnrisk.detection.definitions import (
    Rule,
    format_triggered_rules,
    add_rule_features,
)
from txnrisk.detection.payments import (
    busy_accounts,
    select_successful_payments,
    add_watchlist_flag,
)
from txnrisk.functions.clock import timestamp_literal
from txnrisk.functions.columns import optimizer_barrier, sum_of
from txnrisk.operators.joins import (
    is_broadcastable,
    broadcast_if_small,
    colocated_join,
    skew_join,
    bloom_filter_join,
    union_all,
)
from txnrisk.operators.slicing import HotKeys
from txnrisk.sources.scratch import materialize

FEATURE_COLUMNS = (
    "txn_count_10m",
    "avg_amount_30_txns",
    "prev_city",
    "prev_txn_time",
    "flagged_txn_count_7d",
    "round_txn_count_24h",
)

_RULE_BY_SCORE_COLUMN = {
    "score_velocity": definitions.velocity,
    "score_amount": definitions.amount_over_recent_payments,
    "score_geo": definitions.travel_from_previous_payment,
    "score_merchant": definitions.watchlist_repeat,
    "score_dormancy": definitions.dormancy,
    "score_round": definitions.round_amounts,
}
SCORE_COLUMNS = tuple(_RULE_BY_SCORE_COLUMN)


def build_scoring_rules(config: RiskConfig = DEFAULT_RISK_CONFIG) -> list[Rule]:
    """Build the six scoring rules, in the order of `SCORE_COLUMNS`."""
    return [build_rule(config) for build_rule in _RULE_BY_SCORE_COLUMN.values()]


def risk_features(
    txns: DataFrame,
    merchants: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    extra_rules: Sequence[Rule] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return successful payments with `FEATURE_COLUMNS` and the features of `extra_rules`, computed in one pass."""
    rules = [*build_scoring_rules(config), *extra_rules]
    payments = add_watchlist_flag(select_successful_payments(txns), merchants)
    return add_rule_features(
        payments, rules, busy_accounts(txns) if hot is None else hot
    )


def score_transactions(
    features: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Add `SCORE_COLUMNS`, their sum as `total_risk_score`, and the triggered rules' labels as `rules_triggered`."""
    rules_by_column = dict(zip(SCORE_COLUMNS, build_scoring_rules(config), strict=True))
    score_struct = optimizer_barrier(
        struct(*(rule.score.alias(name) for name, rule in rules_by_column.items()))
    )
    scores_by_label = {
        rule.label: col("_points")[name] for name, rule in rules_by_column.items()
    }
    return features.withColumn("_points", score_struct).select(
        *features.columns,
        "_points.*",
        sum_of(scores_by_label.values()).alias("total_risk_score"),
        format_triggered_rules(scores_by_label).alias("rules_triggered"),
    )


def score_ledger(
    txns: DataFrame,
    merchants: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return every successful payment with its features and scores."""
    return score_transactions(risk_features(txns, merchants, config, hot=hot), config)


def exclude_flagged(txns: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the transactions that have no matching row in `flags`."""
    return skew_join(
        txns,
        broadcast_if_small(flags.select("transaction_id").distinct()),
        "transaction_id",
        "left_anti",
    )


def split_with_review_status(
    txns: DataFrame, flags: DataFrame, txns_by_id: DataFrame | None = None
) -> list[tuple[DataFrame, HotKeys]]:
    """Split successful payments by account into (payments, hot keys) pairs and add the `reviewed` column.

    A small set of reviews is broadcast. A large one gets its account IDs from `txns_by_id` (default: `txns`) and is
    co-located with the payments' existing partitioning, or the one scoring needs anyway, to avoid an extra shuffle
    of the payments.
    """
    reviews = flags.filter("reviewed").select("transaction_id", "reviewed").distinct()
    splits = busy_accounts(txns).parts(select_successful_payments(txns))
    if is_broadcastable(reviews):
        return [
            (payments.join(broadcast(reviews), "transaction_id", "left"), hot)
            for payments, hot in splits
        ]
    account_lookup = (txns if txns_by_id is None else txns_by_id).select(
        "transaction_id", "account_id"
    )
    account_reviews = materialize(
        bloom_filter_join(reviews, account_lookup, "transaction_id"), "placed-reviews"
    )

    def add_review_status(payments: DataFrame, hot: HotKeys) -> DataFrame:
        if hot:
            return payments.join(
                hot.split(account_reviews)[1].drop("account_id"),
                "transaction_id",
                "left",
            )
        return colocated_join(payments, account_reviews, "account_id", "transaction_id")

    return [(add_review_status(payments, hot), hot) for payments, hot in splits]


def score_unreviewed(
    txns: DataFrame,
    merchants: DataFrame,
    flags: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    txns_by_id: DataFrame | None = None,
) -> DataFrame:
    """Score unreviewed payments for the batch scan. Reviewed payments are also excluded from the account history."""
    feature_dfs = [
        add_rule_features(
            add_watchlist_flag(payments.filter("reviewed IS NULL"), merchants),
            build_scoring_rules(config),
            hot,
        )
        for payments, hot in split_with_review_status(txns, flags, txns_by_id)
    ]
    return score_transactions(union_all(feature_dfs).drop("reviewed"), config)


def is_high_risk(
    config: RiskConfig = DEFAULT_RISK_CONFIG, score_col: str = "total_risk_score"
) -> Column:
    return col(score_col) >= config.flag_threshold


def new_flags(
    scored: DataFrame,
    flags: DataFrame,
    now: datetime | None = None,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Create a flag for each unflagged high-risk payment. Existing flags are not updated if the score changes."""
    return to_fraud_flags(
        exclude_flagged(scored.filter(is_high_risk(config)), flags),
        timestamp_literal(now),
        config,
    )


def to_fraud_flags(
    scored: DataFrame, flagged_at: Column, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    return scored.select(
        "transaction_id",
        col("rules_triggered").alias("rule_triggered"),
        least("total_risk_score", lit(config.score_cap)).alias("risk_score"),
        flagged_at.alias("flagged_at"),
    )
