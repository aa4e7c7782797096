"""Filter, deduplicate and enrich the payments that the rules evaluate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from txnrisk.functions.columns import all_of
from txnrisk.operators.joins import broadcast_if_small, prefilter_history
from txnrisk.operators.ranking import top_n_per_key
from txnrisk.operators.slicing import HotKeys, find_hot_keys

PAYMENT_COLUMNS = (
    "transaction_id",
    "account_id",
    "merchant_id",
    "amount",
    "txn_time",
    "location_city",
)

# Break timestamp ties by transaction ID so that results are deterministic.
TIME_ORDER = ("txn_time", "transaction_id")


def successful(txns: DataFrame) -> DataFrame:
    return txns.filter(col("status") == "success")


def select_successful_payments(txns: DataFrame) -> DataFrame:
    """Return successful transactions of any type and currency, projected to the columns the rules need."""
    return successful(txns).select(*PAYMENT_COLUMNS)


def busy_accounts(txns: DataFrame) -> HotKeys:
    """Find hot account keys whose partitions must be split. Using the raw ledger avoids recomputing later joins."""
    return find_hot_keys(successful(txns), ["account_id"])


def add_watchlist_flag(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add `on_watchlist`: true for payments to a flagged merchant, otherwise null."""
    watchlist = broadcast_if_small(merchants.filter("is_flagged").select("merchant_id"))
    return payments.join(
        watchlist.withColumn("on_watchlist", lit(True)), "merchant_id", "left"
    )


def is_valid_payment() -> Column:
    """Return whether a raw feed row is a successful payment with a positive amount and all required fields."""
    has_required_fields = all_of(
        map(isnotnull, ["transaction_id", "account_id", "txn_time"])
    )
    return (col("status") == "success") & (col("amount") > 0) & has_required_fields


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    return top_n_per_key(feed, "transaction_id", ["statement_id", "row_no"])


def new_payments(feed: DataFrame, existing_txns: DataFrame) -> DataFrame:
    """Return valid rows of a raw feed that are not in `existing_txns`, keeping the first row per transaction ID."""
    valid_payments = feed.filter(is_valid_payment())
    existing_ids = prefilter_history(
        existing_txns.select("transaction_id"), valid_payments, "transaction_id"
    )
    # Deduplicate before the join so that a heavily duplicated ID does not skew the shuffle.
    return deduplicate_feed(valid_payments).join(
        existing_ids, "transaction_id", "left_anti"
    )
