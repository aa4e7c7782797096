"""Reports on detection coverage and compromised merchants, based on fraud chargebacks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from txnrisk.detection.payments import successful
from txnrisk.functions.clock import DAY, to_micros, micros_between, utc_day
from txnrisk.functions.numbers import money_total
from txnrisk.operators.joins import broadcast_if_small, skew_join
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.slicing import find_hot_keys
from txnrisk.operators.timeline import LastNonNull, with_window_features


def fraud_claims(chargebacks: DataFrame) -> DataFrame:
    """Return each payment with a fraud chargeback and the time of its first claim as `claimed_at`."""
    claims = chargebacks.filter("reason = 'fraud' AND transaction_id IS NOT NULL")
    return claims.groupBy("transaction_id").agg(F.min("raised_at").alias("claimed_at"))


def with_fraud_label(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add `is_fraud`, which is true if the payment has a fraud chargeback."""
    labels = broadcast_if_small(
        fraud_claims(chargebacks).select("transaction_id", lit(True).alias("is_fraud"))
    )
    return skew_join(payments, labels, "transaction_id", "left").fillna(
        {"is_fraud": False}
    )


def missed_fraud_losses(
    txns: DataFrame, chargebacks: DataFrame, flags: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Summarize successful payments, frauds and detection outcomes per month and merchant category.

    A fraud is `caught` if flagged before its first claim, `caught_late` if it has any other flag, else `missed`.
    """
    flagged = flags.groupBy("transaction_id").agg(
        F.min("flagged_at").alias("flagged_at"), count("*").alias("flags")
    )
    outcome = when(col("flagged_at") < col("claimed_at"), "caught").when(
        col("flags") > 0, "caught_late"
    )
    frauds = fraud_claims(chargebacks).join(flagged, "transaction_id", "left")
    outcomes = materialize_if_large(
        frauds.select("transaction_id", outcome.otherwise("missed").alias("fate")),
        "fraud-fates",
    )

    # Pre-aggregate by merchant so the category join avoids the full transaction volume and hot merchant keys.
    payments = skew_join(
        successful(txns), broadcast_if_small(outcomes), "transaction_id", "left"
    )
    by_merchant = payments.groupBy(_month(), "merchant_id", "fate")
    merchant_totals = by_merchant.agg(
        count("*").alias("n"), F.sum("amount").alias("amount")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def sum_amount_where(condition: Column) -> Column:
        return money_total(when(condition, col("amount")))

    outcome = col("fate")
    return (
        merchant_totals.join(
            merchants.select("merchant_id", "category"), "merchant_id", "left"
        )
        .groupBy("txn_month", "category")
        .agg(
            F.sum("n").alias("payments"),
            money_total("amount").alias("total_amount"),
            count_where(outcome.isNotNull()).alias("frauds"),
            sum_amount_where(outcome.isNotNull()).alias("fraud_amount"),
            *(
                count_where(outcome == name).alias(name)
                for name in ("caught", "caught_late", "missed")
            ),
            sum_amount_where(outcome == "missed").alias("missed_amount"),
        )
    )


def compromised_merchants(
    txns: DataFrame, chargebacks: DataFrame, lookahead: timedelta = 30 * DAY
) -> DataFrame:
    """Count `payers` per merchant and month, and the `victims` among them defrauded within `lookahead` of paying.

    `expected_victims` applies that month's victim rate across all merchants, and `excess_score` is the z-score of the
    observed count. Fraudulent payments do not count towards a merchant's payers.
    """
    payments = successful(txns).select(
        "transaction_id", "account_id", "merchant_id", "txn_time"
    )
    labeled = with_fraud_label(payments, chargebacks).withColumn(
        "age", -unix_micros("txn_time")
    )
    # In descending time order, with frauds last on ties, the last fraud seen is the next strictly later one.
    next_fraud = {"next_fraud": LastNonNull(when(col("is_fraud"), col("txn_time")))}
    order_by = ["age", "is_fraud", "transaction_id"]
    hot_keys = find_hot_keys(payments, ["account_id"])
    with_next_fraud = with_window_features(
        labeled, ["account_id"], order_by, next_fraud, hot_keys
    )
    purchases = with_next_fraud.filter("NOT is_fraud AND merchant_id IS NOT NULL")

    precedes_fraud = micros_between("txn_time", "next_fraud") <= to_micros(lookahead)
    payers = purchases.groupBy("merchant_id", _month(), "account_id").agg(
        bool_or(precedes_fraud).alias("victim")
    )
    measures = [count("*").alias("payers"), count_if("victim").alias("victims")]
    counts = materialize_if_large(
        payers.groupBy("merchant_id", "txn_month").agg(*measures), "merchant-victims"
    )
    baseline_rates = counts.groupBy("txn_month").agg(
        (F.sum("victims") / F.sum("payers")).alias("share")
    )

    expected = col("payers") * col("share")
    z_score = try_divide(col("victims") - expected, sqrt(expected * (1 - col("share"))))
    return counts.join(broadcast(baseline_rates), "txn_month").select(
        *counts.columns,
        expected.alias("expected_victims"),
        F.round(z_score, 9).alias("excess_score"),
    )


def _month() -> Column:
    return trunc(utc_day("txn_time"), "month").alias("txn_month")
