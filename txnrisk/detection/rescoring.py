"""Incremental rescoring of the payments affected by newly arrived ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.definitions import add_rule_features
from txnrisk.detection.payments import add_watchlist_flag
from txnrisk.detection.scoring import score_transactions, build_scoring_rules
from txnrisk.functions.clock import DAY, period_start, add_interval
from txnrisk.operators.joins import broadcast_if_small
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.sources.scratch import materialize


def get_rescore_start_times(new_payments: DataFrame) -> DataFrame:
    """Return each account's earliest new payment time as `since`. Its scores are stale from that time onwards."""
    return materialize(
        new_payments.groupBy("account_id").agg(F.min("txn_time").alias("since")),
        "touched-accounts",
    )


def rescore(
    payments: DataFrame,
    start_times: DataFrame,
    merchants: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Score existing and new `payments` at or after the start times from `get_rescore_start_times`.

    No rule looks ahead in time, so earlier payments and other accounts keep their scores. Older history is shuffled
    only for the weeks within the rules' lookback. Extra columns of `payments` are preserved.
    """
    lookback_starts = materialize(
        _add_lookback_start(payments, start_times, config), "reach"
    )
    lookback_payments = (
        payments.join(broadcast_if_small(lookback_starts), "account_id")
        .filter("txn_time >= reach")
        .drop("reach")
    )
    features = add_rule_features(
        add_watchlist_flag(
            materialize_if_large(lookback_payments, "within-reach"), merchants
        ),
        build_scoring_rules(config),
    )
    return score_transactions(
        features.filter("txn_time >= since").drop("since"), config
    )


def _add_lookback_start(
    payments: DataFrame, start_times: DataFrame, config: RiskConfig
) -> DataFrame:
    """Add the start of each account's lookback as `reach`, derived from weekly counts of its earlier payments."""
    window_start = add_interval(
        "since", -max(config.velocity_span, config.watchlist_span, config.round_span)
    )
    older_payments = payments.join(
        broadcast_if_small(start_times), "account_id"
    ).filter(col("txn_time") < window_start)
    weekly_counts = older_payments.groupBy(
        "account_id", period_start("txn_time", 7 * DAY).alias("week")
    ).count()
    later_txn_count = F.sum("count").over(
        Window.partitionBy("account_id").orderBy(desc("week"))
    ) - col("count")
    required_weeks = weekly_counts.withColumn("later", later_txn_count).filter(
        col("later") < config.amount_lookback
    )
    first_weeks = required_weeks.groupBy("account_id").agg(F.min("week").alias("reach"))
    return start_times.join(first_weeks, "account_id", "left").withColumn(
        "reach", coalesce("reach", window_start)
    )
