"""Lightweight insert-time fraud check: velocity over ten minutes and amount against the thirty-day average.

Each payment is evaluated once, as of its event time, using the data available at the end of its insert statement.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection import definitions
from txnrisk.detection.definitions import (
    Rule,
    format_triggered_rules,
    add_rule_features,
)
from txnrisk.detection.payments import successful
from txnrisk.detection.scoring import to_fraud_flags
from txnrisk.functions.clock import timestamp_literal, to_micros
from txnrisk.functions.columns import sum_of
from txnrisk.functions.numbers import combine_money, money_mean, split_money
from txnrisk.operators.dominance import MIN_LONG, dominance_sums
from txnrisk.operators.joins import prefilter_history
from txnrisk.operators.sizing import is_small

HISTORY_COLUMNS = ("account_id", "txn_time", "amount")


def build_arrival_rules(config: RiskConfig = DEFAULT_RISK_CONFIG) -> list[Rule]:
    return [definitions.velocity(config), definitions.amount_over_recent_days(config)]


def arrival_score(config: RiskConfig = DEFAULT_RISK_CONFIG) -> Column:
    return sum_of(rule.score for rule in build_arrival_rules(config))


def fails_arrival_check(config: RiskConfig = DEFAULT_RISK_CONFIG) -> Column:
    """Return whether the arrival score exceeds the limit. With the default config, both rules must trigger."""
    return arrival_score(config) > config.arrival_limit


def check_new_transactions(
    new_txns: DataFrame,
    ledger: DataFrame,
    now: datetime | None = None,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Return fraud flags for `new_txns`, treated as one insert into `ledger` so the rows are visible to each other."""
    columns = ["transaction_id", *HISTORY_COLUMNS]
    incoming = successful(new_txns).select(*columns)
    history = _prune_history(successful(ledger).select(*columns), incoming, config)
    combined = history.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    return _flags(
        add_rule_features(combined, build_arrival_rules(config)).filter("is_new"),
        timestamp_literal(now),
        config,
    )


def check_statements(
    new_txns: DataFrame, ledger: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return fraud flags for a multi-statement feed, as if the statements were inserted into `ledger` sequentially."""
    return _flags(
        compute_arrival_features(successful(new_txns), successful(ledger), config),
        col("received_at"),
        config,
    )


def compute_arrival_features(
    new_txns: DataFrame, history: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute each new payment's `txn_count_10m` and `avg_amount_30d` over `history` and statements up to its own.

    Each window aggregate is the difference of two prefix sums, bounded by both statement ID and event time.
    """
    txn_micros = unix_micros("txn_time")
    high, low = split_money("amount")
    weights = {"payments": lit(1).cast("long"), "high": high, "low": low}
    existing = _prune_history(
        history.select(*HISTORY_COLUMNS), new_txns, config
    ).withColumn("statement_id", lit(MIN_LONG))
    points = existing.withColumns({"until": txn_micros, **weights})

    # Each probe is (time bound, sign in the count, sign in the mean). The first entry has no signs:
    # it adds the new payment itself as a data point for the probes to aggregate.
    probe_specs = [
        (txn_micros, None, None),
        (txn_micros, 1, 0),
        (txn_micros - to_micros(config.velocity_span) - 1, -1, 0),
        (txn_micros - 1, 0, 1),
        (txn_micros - to_micros(config.amount_span) - 1, 0, -1),
    ]
    probe_structs = [
        struct(t.alias("until"), lit(a).alias("in_count"), lit(b).alias("in_mean"))
        for t, a, b in probe_specs
    ]
    payment_cols = ["transaction_id", "amount", "received_at"]
    probes = new_txns.select(
        "account_id", "statement_id", *payment_cols, inline(array(*probe_structs))
    )
    probes = probes.withColumns(
        {name: when(isnull("in_count"), weight) for name, weight in weights.items()}
    )

    prefix_sums = dominance_sums(
        points, probes, "account_id", "until", "statement_id", list(weights)
    )
    mean_terms = {name: F.sum(col(name) * col("in_mean")) for name in weights}
    return prefix_sums.groupBy(*payment_cols).agg(
        F.sum(col("payments") * col("in_count")).alias("txn_count_10m"),
        money_mean(
            combine_money(mean_terms["high"], mean_terms["low"]), mean_terms["payments"]
        ).alias("avg_amount_30d"),
    )


def max_lookback_micros(config: RiskConfig = DEFAULT_RISK_CONFIG) -> int:
    """Return the arrival check's longest lookback window, in microseconds."""
    return to_micros(max(config.velocity_span, config.amount_span))


def _prune_history(
    history: DataFrame, new_txns: DataFrame, config: RiskConfig
) -> DataFrame:
    """Prune `history` to the accounts and time range `new_txns` needs. The time filter is pushed down to skip files."""
    if is_small(history):
        return history
    min_micros, max_micros = new_txns.agg(
        F.min(unix_micros("txn_time")), F.max(unix_micros("txn_time"))
    ).first()
    if min_micros is None:
        return history.limit(0)
    start, end = (
        timestamp_micros(lit(micros))
        for micros in (min_micros - max_lookback_micros(config), max_micros)
    )
    return prefilter_history(
        history.filter(col("txn_time").between(start, end)), new_txns, "account_id"
    )


def _flags(features: DataFrame, flagged_at: Column, config: RiskConfig) -> DataFrame:
    labels = format_triggered_rules(
        {rule.label: rule.score for rule in build_arrival_rules(config)}
    )
    scored = features.withColumns(
        {"total_risk_score": arrival_score(config), "rules_triggered": labels}
    )
    return to_fraud_flags(
        scored.filter(fails_arrival_check(config)), flagged_at, config
    )
