"""Fraud patterns the six rules miss, as they ignore direction, devices and failures and assess amounts individually.

These queries are exploratory: they create no flags and add no points, but show what an additional rule would detect.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    unix_micros,
    when,
)

from txnrisk.detection.payments import TIME_ORDER, successful
from txnrisk.detection.rules import HIT_COLUMNS
from txnrisk.functions.clock import DAY, MINUTE, to_micros, micros_between
from txnrisk.functions.numbers import MONEY_TOTAL_TYPE
from txnrisk.operators.joins import anti_join_history
from txnrisk.operators.ranking import top_n_per_key
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.slicing import find_hot_keys
from txnrisk.operators.timeline import (
    RunningAggregate,
    Shifted,
    TimeRangeSum,
    with_window_features,
)


def duplicate_charges(txns: DataFrame, within: timedelta = 10 * MINUTE) -> DataFrame:
    """Find successful debits at most `within` after another with the same account, merchant, amount and currency."""
    charge_keys = ["account_id", "merchant_id", "amount", "currency"]
    debits = (
        successful(txns)
        .filter("txn_type = 'debit' AND merchant_id IS NOT NULL")
        .select(*TIME_ORDER, *charge_keys)
    )
    lag_features = {
        "repeats_id": Shifted(col("transaction_id"), -1),
        "repeats_time": Shifted(col("txn_time"), -1),
    }
    with_previous = with_window_features(debits, charge_keys, TIME_ORDER, lag_features)
    duplicates = with_previous.filter(
        micros_between("repeats_time", "txn_time") <= to_micros(within)
    )
    return duplicates.select("transaction_id", *charge_keys, "txn_time", *lag_features)


def structured_payments(
    txns: DataFrame, limit: int = 10_000, min_count: int = 3, span: timedelta = DAY
) -> DataFrame:
    """Detect structuring: at least `min_count` payments between `limit` / 2 and `limit` on an account within `span`."""
    near_limit = (
        successful(txns)
        .filter(col("amount").between(Decimal(limit) / 2, limit))
        .select(*HIT_COLUMNS)
    )
    features = {
        "payments": TimeRangeSum(lit(1), span),
        "total_amount": TimeRangeSum(col("amount"), span),
    }
    hits = with_window_features(
        near_limit, ["account_id"], TIME_ORDER, features
    ).filter(col("payments") >= min_count)
    return hits.withColumn("total_amount", col("total_amount").cast(MONEY_TOTAL_TYPE))


def pass_through_payments(
    txns: DataFrame,
    min_credited: int = 10_000,
    tolerance: Decimal = Decimal("0.2"),
    span: timedelta = DAY,
) -> DataFrame:
    """Find debits that bring an account's outflow over `span` within `tolerance` of its inflow, a money mule signal."""
    flow_types = {"credited": "credit", "debited": "debit"}
    payments = (
        successful(txns)
        .filter(col("txn_type").isin(*flow_types.values()))
        .select(*HIT_COLUMNS, "txn_type")
    )
    features = {
        name: TimeRangeSum(when(col("txn_type") == txn_type, col("amount")), span)
        for name, txn_type in flow_types.items()
    }
    debits = with_window_features(
        payments, ["account_id"], TIME_ORDER, features
    ).filter("txn_type = 'debit'")
    totals = debits.select(
        *HIT_COLUMNS, *(col(name).cast(MONEY_TOTAL_TYPE) for name in flow_types)
    )
    credited, debited = map(col, flow_types)
    return totals.filter(
        (credited >= min_credited) & (F.abs(debited - credited) <= credited * tolerance)
    )


def new_device_payments(
    txns: DataFrame, min_history: timedelta = 30 * DAY
) -> DataFrame:
    """Find the first successful payment per account and device, if over `min_history` after its first on any device."""
    device_payments = (
        successful(txns).filter("device_id != ''").select(*HIT_COLUMNS, "device_id")
    )
    first_seen = materialize_if_large(
        top_n_per_key(device_payments, ["account_id", "device_id"], TIME_ORDER),
        "device-debuts",
    )
    features = {
        "device_no": RunningAggregate(F.sum, lit(1)),
        "first_device_time": RunningAggregate(F.min, col("txn_time")),
    }
    numbered = with_window_features(first_seen, ["account_id"], TIME_ORDER, features)
    return numbered.filter(
        micros_between("first_device_time", "txn_time") > to_micros(min_history)
    )


def card_testing(
    txns: DataFrame,
    attempts: DataFrame,
    within: timedelta = 10 * MINUTE,
    min_failures: int = 3,
) -> DataFrame:
    """Find successful payments preceded by at least `min_failures` failed attempts, each at most `within` earlier.

    `attempts` is a gateway log; the ledger takes precedence for duplicate transaction IDs. Each failure is attributed
    only to the account's next success, which may have the same timestamp. Other statuses are ignored.
    """
    columns = [
        "transaction_id",
        "account_id",
        "merchant_id",
        "amount",
        "txn_time",
        "status",
    ]
    ledger = txns.select(*columns)
    gateway_log = attempts.select(*columns)
    events = ledger.unionByName(
        anti_join_history(ledger, gateway_log, "transaction_id")
    ).filter("status IN ('success', 'failed')")
    events = events.withColumns(
        {"age": -unix_micros("txn_time"), "failed": col("status") == "failed"}
    )

    # In descending time order, the running minimum over successes is the next successful payment.
    success = when(~col("failed"), struct(*TIME_ORDER, "amount"))
    reverse_order = ["age", "failed", "transaction_id"]
    hot_keys = find_hot_keys(ledger.union(gateway_log), ["account_id"])
    failures = with_window_features(
        events,
        ["account_id"],
        reverse_order,
        {"next": RunningAggregate(F.min, success)},
        hot_keys,
    ).filter("failed")
    recent_failures = failures.filter(
        micros_between("txn_time", "next.txn_time") <= to_micros(within)
    )
    aggregations = {
        "failed_attempts": count("*"),
        "first_failed_at": F.min("txn_time"),
        "merchants_tried": count_distinct("merchant_id"),
    }
    failure_stats = recent_failures.groupBy("account_id", "next").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        failure_stats.filter(col("failed_attempts") >= min_failures)
        .select("*", "next.*")
        .select(*HIT_COLUMNS, *aggregations)
    )
