"""Detection rules as standalone queries over the ledger.

Only successful payments are considered. A hit is the payment that triggers a rule, not the earlier ones in its window.
Time windows are inclusive at both ends and include all payments with the same timestamp.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection import definitions
from txnrisk.detection.definitions import Rule, add_rule_features
from txnrisk.detection.payments import (
    TIME_ORDER,
    busy_accounts,
    select_successful_payments,
    successful,
    add_watchlist_flag,
)
from txnrisk.functions.columns import any_of
from txnrisk.operators.joins import union_all
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.slicing import HotKeys, find_hot_keys
from txnrisk.operators.timeline import TimeRangeSum, with_window_features
from txnrisk.sources.scratch import materialize

HIT_COLUMNS = ("transaction_id", "account_id", "amount", "txn_time")


def velocity_abuse(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments whose account has more than five payments in the trailing ten minutes."""
    return rule_hits(select_successful_payments(txns), [definitions.velocity(config)])


def amount_anomaly(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments above three times the mean of the account's previous 30 payments, regardless of their age."""
    return rule_hits(
        select_successful_payments(txns),
        [definitions.amount_over_recent_payments(config)],
    )


def amount_anomaly_by_time(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments above three times the account's trailing 30-day mean, excluding the current timestamp."""
    return rule_hits(
        select_successful_payments(txns), [definitions.amount_over_recent_days(config)]
    )


def geographic_impossibility(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments made in a different city within 30 minutes of the account's last known location."""
    return rule_hits(
        select_successful_payments(txns),
        [definitions.travel_from_last_known_city(config)],
    )


def geographic_impossibility_adjacent(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Apply the travel rule used in scoring: it checks only the previous payment, so a null city masks a change."""
    return rule_hits(
        select_successful_payments(txns),
        [definitions.travel_from_previous_payment(config)],
    )


def flagged_merchant_repeat(
    txns: DataFrame, merchants: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments to watchlisted merchants when the account has more than two, to any of them, in seven days."""
    return rule_hits(
        add_watchlist_flag(select_successful_payments(txns), merchants),
        [definitions.watchlist_repeat(config)],
    )


def dormant_account_spike(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments above 10,000 that follow more than 60 days of inactivity."""
    return rule_hits(select_successful_payments(txns), [definitions.dormancy(config)])


def round_amount_clustering(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments in multiples of 1,000 when the account has three or more of them in 24 hours."""
    return rule_hits(
        select_successful_payments(txns), [definitions.round_amounts(config)]
    )


def find_all_rule_hits(
    txns: DataFrame, merchants: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return the hits of all six standalone rules, computed in a single pass over the ledger."""
    rules = [
        definitions.velocity(config),
        definitions.amount_over_recent_payments(config),
        definitions.travel_from_last_known_city(config),
        definitions.watchlist_repeat(config),
        definitions.dormancy(config),
        definitions.round_amounts(config),
    ]
    return rule_hits(
        add_watchlist_flag(select_successful_payments(txns), merchants),
        rules,
        busy_accounts(txns),
    )


def rule_hits(
    payments: DataFrame, rules: Sequence[Rule], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per payment and triggered rule, with `HIT_COLUMNS` and the rule's label as `rule_triggered`."""
    features = add_rule_features(
        payments.filter(any_of(rule.scope for rule in rules)), rules, hot_keys
    )
    labels = explode(array(*(when(rule.fires, rule.label) for rule in rules)))
    return features.select(*HIT_COLUMNS, labels.alias("rule_triggered")).filter(
        "rule_triggered IS NOT NULL"
    )


def customer_amount_anomaly(
    txns: DataFrame, accounts: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments above three times the customer's 30-day mean, catching activity spread across accounts."""
    rule = definitions.amount_over_recent_days(config)
    payments = successful(txns).select(*HIT_COLUMNS)
    customer_payments = payments.join(
        accounts.select("account_id", "customer_id"), "account_id"
    )
    # Hot customer keys can only be detected after the join, so materialize it to avoid computing it twice.
    features = add_rule_features(
        materialize_if_large(customer_payments, "owned-payments"),
        [rule],
        owner="customer_id",
    )
    return features.filter(rule.fires).select(
        "transaction_id",
        "customer_id",
        "account_id",
        "amount",
        "txn_time",
        "avg_amount_30d",
    )


def city_conflicts(
    txns: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return payments whose account paid in other cities within 30 minutes before or after, with the conflict count.

    The count is all payments in the window minus those in the same city, which avoids a self-join.
    """
    payments_with_city = (
        successful(txns)
        .select("transaction_id", "account_id", "txn_time", "location_city")
        .dropna()
    )
    window_count = TimeRangeSum(lit(1), config.travel_span, ahead=config.travel_span)

    def add_window_counts(payments: DataFrame, hot_keys: HotKeys) -> DataFrame:
        with_account_counts = with_window_features(
            payments, ["account_id"], TIME_ORDER, {"anywhere": window_count}, hot_keys
        )
        if hot_keys:
            with_account_counts = materialize(with_account_counts, "nearby-payments")
        city_keys = ["account_id", "location_city"]
        return with_window_features(
            with_account_counts,
            city_keys,
            TIME_ORDER,
            {"same_city": window_count},
            None if hot_keys else hot_keys,
        )

    with_counts = union_all(
        starmap(
            add_window_counts,
            find_hot_keys(payments_with_city, ["account_id"]).parts(payments_with_city),
        )
    )
    conflict_count = col("anywhere") - col("same_city")
    return with_counts.filter(conflict_count > 0).select(
        *payments_with_city.columns, conflict_count.alias("conflicts")
    )
