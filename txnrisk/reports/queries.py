"""Report entry points that read their input tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.period import PERIOD_END
from txnrisk.reports import casework, customers, flags, losses, merchants, traffic
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CHARGEBACKS,
    CUSTOMERS,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    MERCHANTS,
    TXNS,
)
from txnrisk.sources.tables import read_table, read_tables


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags scoring 40 or more with customer and merchant details, highest score first."""
    tables = read_tables(
        spark, data_dir, FRAUD_FLAGS, TXNS, ACCOUNTS, CUSTOMERS, MERCHANTS
    )
    return flags.high_risk_transactions(*tables)


def fraud_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag count, average score and flagged amount per merchant category."""
    return flags.fraud_by_merchant_category(
        *read_tables(spark, data_dir, FRAUD_FLAGS, TXNS, MERCHANTS)
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily flag count and average score, with a moving average of the count."""
    return flags.daily_fraud_trend(read_table(spark, data_dir, FRAUD_FLAGS))


def fraud_exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard cube of flags by month, merchant category and account type."""
    return flags.fraud_exposure_totals(
        *read_tables(spark, data_dir, FRAUD_FLAGS, TXNS, ACCOUNTS, MERCHANTS)
    )


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account holder's risk level and its underlying metrics."""
    return customers.customer_risk_profile(
        *read_tables(spark, data_dir, CUSTOMERS, ACCOUNTS, TXNS, FRAUD_FLAGS)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return accounts whose last successful payment is more than 60 days before `as_of`."""
    return customers.dormant_accounts(
        *read_tables(spark, data_dir, ACCOUNTS, TXNS), as_of
    )


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the merchants in each category by flagged payments."""
    return merchants.merchant_risk_profile(
        *read_tables(spark, data_dir, MERCHANTS, TXNS, FRAUD_FLAGS)
    )


def merchant_distinct_payers_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying accounts per merchant and day over a rolling 7-day window."""
    return merchants.merchant_distinct_payers(read_table(spark, data_dir, TXNS))


def busiest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts, merchants, devices and IP addresses with more than 0.2% of all payments."""
    return traffic.busiest_entities(read_table(spark, data_dir, TXNS))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags awaiting analyst review."""
    return casework.review_queue(read_table(spark, data_dir, FRAUD_FLAGS))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group open flags into one case per customer and incident."""
    return casework.alert_cases(
        *read_tables(spark, data_dir, FRAUD_FLAGS, TXNS, ACCOUNTS)
    )


def flag_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's last five successful payments before each open flag."""
    return casework.flag_evidence(*read_tables(spark, data_dir, FRAUD_FLAGS, TXNS))


def review_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flags opened, closed and awaiting review per day."""
    return casework.review_backlog_by_day(
        *read_tables(spark, data_dir, FRAUD_FLAGS, FLAG_REVIEWS)
    )


def missed_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claimed fraud that was caught in time, caught late or missed, by month and merchant category."""
    return losses.missed_fraud_losses(
        *read_tables(spark, data_dir, TXNS, CHARGEBACKS, FRAUD_FLAGS, MERCHANTS)
    )


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by the excess of payers defrauded soon after paying, which may indicate a card data leak."""
    return losses.compromised_merchants(
        *read_tables(spark, data_dir, TXNS, CHARGEBACKS)
    )
