"""Point-in-time payment features, using only the payment's own columns and its account's history up to that time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log, log1p

from txnrisk.config import RiskConfig
from txnrisk.detection.definitions import add_rule_features
from txnrisk.detection.payments import PAYMENT_COLUMNS
from txnrisk.detection.scoring import score_transactions, build_scoring_rules
from txnrisk.functions.clock import micros_between, utc_hour
from txnrisk.operators.slicing import find_hot_keys

# Night lasts from midnight until this hour, UTC.
NIGHT_END_HOUR = 6


def is_night() -> Column:
    return utc_hour("txn_time") < NIGHT_END_HOUR


def log_amount() -> Column:
    return log(col("amount").cast("double"))


def log_amount_ratio() -> Column:
    """Return the log ratio of the amount to the account's recent mean, or null for its first payment."""
    return log_amount() - log(col("avg_amount_30_txns").cast("double"))


def log_seconds_since_previous() -> Column:
    """Return log1p of the seconds since the account's previous payment, or null for its first payment."""
    return log1p(micros_between("prev_txn_time", "txn_time") / 1e6)


def build_payment_features(
    txns: DataFrame, merchants: DataFrame, config: RiskConfig
) -> DataFrame:
    """Enrich each row of `txns` with its merchant category, and with rule features and scores over all input rows."""
    extra_cols = [
        "status",
        "txn_type",
        (coalesce("device_id", lit("")) != "").alias("has_device"),
    ]
    merchant_lookup = merchants.select(
        "merchant_id", "category", col("is_flagged").alias("on_watchlist")
    )
    enriched = txns.select(*PAYMENT_COLUMNS, *extra_cols).join(
        merchant_lookup, "merchant_id", "left"
    )
    return score_transactions(
        add_rule_features(
            enriched, build_scoring_rules(config), find_hot_keys(txns, ["account_id"])
        ),
        config,
    )
