"""What-if analyses of how scores change with a different payment history or watchlist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection import definitions, scoring
from txnrisk.detection.definitions import add_rule_features
from txnrisk.detection.payments import (
    busy_accounts,
    select_successful_payments,
    add_watchlist_flag,
)
from txnrisk.operators.joins import broadcast_if_small, union_all
from txnrisk.operators.slicing import HotKeys


def review_effect_on_scores(
    txns: DataFrame,
    merchants: DataFrame,
    flags: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Return unreviewed payments that the batch scan labels differently because it excludes reviewed ones from history.

    The second scoring pass runs on the output of the first, which is already partitioned by account.
    """

    def add_score_columns(
        payments: DataFrame, hot_keys: HotKeys, prefix: str
    ) -> DataFrame:
        scored = scoring.score_transactions(
            add_rule_features(payments, scoring.build_scoring_rules(config), hot_keys),
            config,
        )
        total_score = col("total_risk_score")
        labels = col("rules_triggered")
        return scored.select(
            *payments.columns,
            total_score.alias(f"{prefix}_score"),
            labels.alias(f"{prefix}_rules"),
        )

    comparison = union_all(
        add_score_columns(
            add_score_columns(
                add_watchlist_flag(payments, merchants), hot_keys, "full"
            ).filter("reviewed IS NULL"),
            hot_keys,
            "scan",
        )
        for payments, hot_keys in scoring.split_with_review_status(txns, flags)
    )
    return comparison.filter("full_rules != scan_rules").select(
        "transaction_id",
        "account_id",
        "full_score",
        "full_rules",
        "scan_score",
        "scan_rules",
    )


def watchlist_what_if(
    txns: DataFrame,
    merchants: DataFrame,
    category: str,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Find, in a single pass, the payments that would score higher if every merchant in `category` were watchlisted."""
    expanded_watchlist = merchants.filter(
        col("is_flagged") | (col("category") == category)
    ).select(
        "merchant_id",
        col("is_flagged").alias("on_watchlist"),
        lit(True).alias("on_wider_list"),
    )
    expanded_rule = definitions.watchlist_repeat(
        config, listed="on_wider_list", count="wider_count"
    )
    payments = select_successful_payments(txns).join(
        broadcast_if_small(expanded_watchlist), "merchant_id", "left"
    )
    features = add_rule_features(
        payments,
        [*scoring.build_scoring_rules(config), expanded_rule],
        busy_accounts(txns),
    )
    comparison = scoring.score_transactions(features, config).select(
        "transaction_id",
        "account_id",
        "merchant_id",
        col("total_risk_score").alias("old_score"),
        (col("total_risk_score") - col("score_merchant") + expanded_rule.score).alias(
            "new_score"
        ),
    )
    is_newly_high_risk = scoring.is_high_risk(
        config, "new_score"
    ) & ~scoring.is_high_risk(config, "old_score")
    return comparison.filter("new_score != old_score").withColumn(
        "newly_high_risk", is_newly_high_risk
    )
