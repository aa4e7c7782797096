"""Reports over stored flags. Reviewed flags are included, and a payment's amount is counted once per flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    grouping_id,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.scoring import is_high_risk
from txnrisk.functions.clock import utc_day, utc_month_start
from txnrisk.functions.numbers import money_total, integer_mean
from txnrisk.operators.joins import bloom_filter_join

TREND_DAYS = 7


def flagged_payments(flags: DataFrame, txns: DataFrame) -> DataFrame:
    """Join each flag to its payment. Reports share this plan, so caching it once benefits all of them."""
    return bloom_filter_join(
        flags.drop("flag_id", "reviewed", "reviewer_notes"), txns, "transaction_id"
    )


def high_risk_transactions(
    flags: DataFrame,
    txns: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    flagged: DataFrame | None = None,
) -> DataFrame:
    """Return high-risk flags with their payment, customer, account and merchant (if any), highest score first.

    Only the payments of high-risk flags are looked up, unless a precomputed `flagged` DataFrame is provided.
    """
    is_high = is_high_risk(config, "risk_score")
    high_risk = (
        flagged_payments(flags.filter(is_high), txns)
        if flagged is None
        else flagged.filter(is_high)
    )
    return (
        high_risk.join(accounts, "account_id")
        .join(customers, "customer_id")
        .join(merchants, "merchant_id", "left")
        .select(
            "transaction_id",
            col("full_name").alias("customer_name"),
            "account_type",
            "merchant_name",
            "amount",
            "txn_time",
            col("rule_triggered").alias("rules_triggered"),
            "risk_score",
        )
        # Scores have low cardinality; adding the id to the sort key avoids skewed range partitions.
        .orderBy(desc("risk_score"), "transaction_id")
    )


def fraud_by_merchant_category(
    flags: DataFrame, txns: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the flag count, average score and flagged amount per merchant category, most flagged first."""
    totals = with_average_score(flag_totals(flags, txns, merchants, ["category"]))
    report = totals.select(
        "category", "total_flags", "average_risk_score", "total_flagged_amount"
    )
    return report.orderBy(desc("total_flags"))


def monthly_fraud_summary(
    flags: DataFrame, txns: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the flag count, average score and flagged amount per flag month and merchant category."""
    return with_average_score(
        flag_totals(flags, txns, merchants, by_month_and_category())
    )


def by_month_and_category() -> list[Column]:
    return [
        utc_month_start("flagged_at").alias("month"),
        col("category").alias("merchant_category"),
    ]


def flag_totals(
    flags: DataFrame,
    txns: DataFrame,
    merchants: DataFrame,
    group_by: Sequence[Column | str],
) -> DataFrame:
    """Aggregate flags whose payment has a merchant. Unlike averages, these sums can be merged incrementally."""
    enriched = flagged_payments(flags, txns).join(merchants, "merchant_id")
    return enriched.groupBy(*group_by).agg(*_additive_measures())


def with_average_score(totals: DataFrame) -> DataFrame:
    """Replace `score_total` with `average_risk_score`."""
    average = integer_mean(col("score_total"), col("total_flags"))
    return totals.withColumn("score_total", average).withColumnRenamed(
        "score_total", "average_risk_score"
    )


def daily_fraud_trend(flags: DataFrame) -> DataFrame:
    """Return the daily flag count and average score, newest first, with a seven-row moving average of the count.

    Days without flags have no row, and flags with a null timestamp form one row that sorts as the newest. The
    unpartitioned window only holds one row per calendar day.
    """
    daily_stats = flags.groupBy(utc_day("flagged_at").alias("flag_day")).agg(
        count("*").alias("daily_flag_count"),
        integer_mean(F.sum("risk_score"), count("*")).alias("daily_avg_risk_score"),
    )
    window = Window.orderBy(asc_nulls_last("flag_day")).rowsBetween(1 - TREND_DAYS, 0)
    moving_avg = integer_mean(
        F.sum("daily_flag_count").over(window), count("*").over(window), "decimal(20,2)"
    )
    return daily_stats.withColumn("rolling_7d_avg_flags", moving_avg).orderBy(
        desc_nulls_first("flag_day")
    )


def fraud_exposure_totals(
    flags: DataFrame, txns: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute a cube of flag measures over month, merchant category and account type.

    `rolled_up` is the grouping id: bits 4, 2 and 1 are set when the respective dimension is aggregated away, which
    distinguishes a subtotal from a real null.
    """
    flagged = bloom_filter_join(flags, txns, "transaction_id")
    enriched = flagged.join(accounts, "account_id").join(
        merchants, "merchant_id", "left"
    )
    dimensions = ["month", "category", "account_type"]
    totals = (
        enriched.withColumn("month", utc_month_start("flagged_at"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("customer_id").alias("flagged_customers"),
            *_additive_measures(),
        )
    )
    return with_average_score(totals).select(
        "rolled_up",
        *dimensions,
        "total_flags",
        "flagged_customers",
        "total_flagged_amount",
        "average_risk_score",
    )


def _additive_measures() -> list[Column]:
    return [
        count("*").alias("total_flags"),
        money_total("amount").alias("total_flagged_amount"),
        F.sum("risk_score").alias("score_total"),
    ]
