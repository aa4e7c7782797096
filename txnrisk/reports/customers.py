"""Reports on customers and their accounts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, struct, when

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.payments import TIME_ORDER, successful
from txnrisk.functions.clock import (
    DAY,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
)
from txnrisk.functions.numbers import money_total
from txnrisk.operators.joins import union_all
from txnrisk.operators.timeline import Shifted, with_window_features
from txnrisk.reports.flags import flagged_payments

# (level, share, score): the first level with flagged share > share or top score >= score applies; otherwise LOW.
RISK_LEVELS = (
    ("HIGH", Decimal("0.1"), 80),
    ("MEDIUM", Decimal("0.05"), 40),
)


def customer_risk_profile(
    customers: DataFrame, accounts: DataFrame, txns: DataFrame, flags: DataFrame
) -> DataFrame:
    """Return each account holder's payment count (any status), flag count, top score, most common rule and risk level.

    A payment with several flags counts once per flag, and ties between rules go to the label that sorts first.
    Payments are pre-aggregated per account, so only flagged payments are joined at row level.
    """
    # The final join implies this filter. Making it explicit lets other reports in the same plan reuse the accounts scan.
    owners = accounts.select("account_id", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    account_counts = txns.groupBy("account_id").count()
    by_customer = owners.join(account_counts, "account_id", "left").groupBy(
        "customer_id"
    )
    payment_counts = by_customer.agg(F.sum("count").alias("payments"))

    flagged = flagged_payments(flags, txns).join(owners, "account_id")
    rule = col("rule_triggered")
    group_size = col("size")
    by_rule_or_payment = flagged.groupingSets(
        [["customer_id", "rule_triggered"], ["customer_id", "transaction_id"]],
        "customer_id",
        "rule_triggered",
        "transaction_id",
    ).agg(count("*").alias("size"), F.max("risk_score").alias("risk_score"))
    flag_stats = by_rule_or_payment.groupBy("customer_id").agg(
        count("transaction_id").alias("flagged_payments"),
        F.sum(when(rule.isNotNull(), group_size)).alias("flags"),
        F.max("risk_score").alias("highest_risk_score"),
        F.min(when(rule.isNotNull(), struct(-group_size, rule)))[
            "rule_triggered"
        ].alias("most_common_rule"),
    )

    profile = payment_counts.join(flag_stats, "customer_id", "left").fillna(
        0, ["payments", "flagged_payments", "flags"]
    )
    total_txns = col("payments") - col("flagged_payments") + col("flags")
    return profile.join(customers, "customer_id").select(
        "customer_id",
        "full_name",
        total_txns.alias("total_transactions"),
        col("flags").alias("total_flagged_transactions"),
        "highest_risk_score",
        "most_common_rule",
        _risk_level(total_txns, col("flags"), col("highest_risk_score")).alias(
            "risk_level"
        ),
    )


def dormant_accounts(
    accounts: DataFrame,
    txns: DataFrame,
    as_of: datetime | None = None,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Return accounts where a large payment at `as_of` would trigger the dormancy rule.

    Accounts with no prior successful payment cannot trigger it and are excluded.
    """
    as_of_time = timestamp_literal(as_of)
    history = successful(txns).filter(col("txn_time") <= as_of_time)
    latest = history.groupBy("account_id").agg(F.max("txn_time").alias("last_txn_time"))
    inactive_micros = micros_between("last_txn_time", as_of_time)
    return accounts.join(
        latest.filter(inactive_micros > to_micros(config.dormancy_gap)), "account_id"
    ).select(
        "account_id",
        "customer_id",
        "balance",
        "is_active",
        "last_txn_time",
        call_function("div", inactive_micros, lit(to_micros(DAY)))
        .cast("int")
        .alias("days_silent"),
    )


def account_activity(payments: DataFrame) -> DataFrame:
    """Return each account's payment count, first and last payment time, total amount and longest gap between payments."""
    projected = payments.select("account_id", "amount", *TIME_ORDER)
    lagged = with_window_features(
        projected,
        ["account_id"],
        TIME_ORDER,
        {"previous": Shifted(col("txn_time"), -1)},
    )
    return lagged.groupBy("account_id").agg(
        count("*").alias("txn_count"),
        F.min("txn_time").alias("first_txn_time"),
        F.max("txn_time").alias("last_txn_time"),
        money_total("amount").alias("total_amount"),
        F.max(micros_between("previous", "txn_time")).alias("longest_gap_micros"),
    )


def daily_account_totals(
    txns: DataFrame, successful_txns: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Aggregate the count and amount of `txns` and `successful_txns`, plus flags and scores, per account and UTC day."""
    inputs = [
        txns.select("account_id", "txn_time", "amount"),
        successful_txns.select(
            "account_id", "txn_time", col("amount").alias("successful")
        ),
        flagged.select("account_id", "txn_time", "risk_score"),
    ]
    return (
        union_all(inputs)
        .groupBy("account_id", utc_day("txn_time").alias("txn_day"))
        .agg(
            count("amount").alias("payments"),
            money_total("amount").alias("total_amount"),
            count("successful").alias("successful_payments"),
            money_total("successful").alias("successful_amount"),
            count("risk_score").alias("new_flags"),
            coalesce(F.sum("risk_score"), lit(0)).alias("new_flag_points"),
        )
    )


def _risk_level(payments: Column, flags: Column, top_score: Column) -> Column:
    matches = [
        when((flags > payments * share) | (top_score >= score), level)
        for level, share, score in RISK_LEVELS
    ]
    return coalesce(*matches, lit("LOW"))
