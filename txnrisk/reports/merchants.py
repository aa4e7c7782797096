"""Reports used to maintain the merchant watchlist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    try_divide,
    unix_date,
)

from txnrisk.detection.payments import successful
from txnrisk.functions.clock import utc_day
from txnrisk.functions.numbers import money_total
from txnrisk.operators.joins import bloom_filter_join
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.timeline import RunningAggregate, with_window_features

PAYER_WINDOW_DAYS = 7

# 2^14 registers give a standard error of about 0.8%. Low-cardinality sketches stay small and nearly exact.
_HLL_LG_CONFIG_K = 14


def merchant_risk_profile(
    merchants: DataFrame, txns: DataFrame, flags: DataFrame
) -> DataFrame:
    """Return each merchant's payment count (any status), flagged payment metrics and rank within its category."""
    sales = txns.filter("merchant_id IS NOT NULL")
    payment_counts = sales.groupBy("merchant_id").agg(count("*").alias("payments"))
    flagged_sales = bloom_filter_join(
        flags.select("transaction_id").distinct(), sales, "transaction_id"
    )
    flag_stats = flagged_sales.groupBy("merchant_id").agg(
        count("*").alias("flagged_payments"),
        count_distinct("account_id").alias("flagged_accounts"),
        money_total("amount").alias("flagged_amount"),
    )
    merchant_dim = merchants.select("merchant_id", "category", "is_flagged")
    profile = (
        merchant_dim.join(payment_counts, "merchant_id", "left")
        .join(flag_stats, "merchant_id", "left")
        .fillna(0)
    )

    sort_keys = {
        "_by_payments": -col("flagged_payments"),
        "_by_amount": -col("flagged_amount"),
    }
    share = try_divide("flagged_payments", "payments")
    rows = materialize_if_large(profile, "merchant-profiles").withColumns(
        {"flagged_share": share, **sort_keys}
    )
    rank = {"category_rank": RunningAggregate(F.sum, lit(1))}
    return with_window_features(
        rows, ["category"], [*sort_keys, "merchant_id"], rank
    ).drop(*sort_keys)


def merchant_distinct_payers(txns: DataFrame) -> DataFrame:
    """Return rolling 7-day successful payment counts and approximate distinct accounts per merchant and day with sales.

    Each day is reduced to one HyperLogLog sketch before the shuffle, and the daily sketches are merged over the window.
    """
    sales = successful(txns).filter("merchant_id IS NOT NULL")
    daily = sales.groupBy("merchant_id", utc_day("txn_time").alias("txn_day")).agg(
        count("*").alias("payments"),
        hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("payers"),
    )
    window = (
        Window.partitionBy("merchant_id")
        .orderBy("_day")
        .rangeBetween(1 - PAYER_WINDOW_DAYS, 0)
    )
    rolling = daily.withColumn("_day", unix_date("txn_day")).withColumns(
        {
            "payments_7d": F.sum("payments").over(window),
            "payers": hll_union_agg("payers").over(window),
        }
    )
    approx_accounts = least(hll_sketch_estimate("payers"), "payments_7d")
    return rolling.select(
        "merchant_id", "txn_day", "payments_7d", approx_accounts.alias("accounts_7d")
    )
