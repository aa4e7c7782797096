"""Dry runs of the streaming jobs. Each processes all available input into a scratch store and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.auditing import audited_changes
from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    TXN_FEED,
    TXNS,
)
from txnrisk.sources.scratch import scratch_folder
from txnrisk.sources.store import Store
from txnrisk.sources.tables import stream_table
from txnrisk.streaming import (
    account_audit,
    bounded_check,
    dashboards,
    incidents,
    insert_check,
    risk_scores,
)
from txnrisk.streaming.runner import StreamConfig


def stream_insert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment feed into the ledger and return the flags raised by the arrival check."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    existing_flag_ids = store.read(FRAUD_FLAGS).select("flag_id")
    insert_check.stream_insert_check(
        stream_table(spark, data_dir, TXN_FEED), store, stream_config
    ).awaitTermination()
    new_flags = store.read(FRAUD_FLAGS).join(existing_flag_ids, "flag_id", "left_anti")
    return new_flags.select(
        "transaction_id", "rule_triggered", "risk_score", "flagged_at"
    )


def stream_bounded_insert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new payment's features and arrival check outcome, with allowed lateness limited to two days."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    feed = stream_table(spark, data_dir, TXN_FEED)
    bounded_check.stream_bounded_insert_check(
        feed, store, stream_config
    ).awaitTermination()
    return store.read(bounded_check.CHECKED_PAYMENTS)


def stream_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries written for the account change feed, with balances parsed from their JSON."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    changes = stream_table(spark, data_dir, ACCOUNT_CHANGES)
    account_audit.stream_account_audit(changes, store, stream_config).awaitTermination()
    return audited_changes(store)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full ledger and return the high-risk payments."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    risk_scores.stream_risk_scores(
        stream_table(spark, data_dir, TXNS), store, stream_config
    ).awaitTermination()
    return store.read(risk_scores.HIGH_RISK_PAYMENTS).drop("txn_time")


def stream_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flags and return the flag count, flagged amount and mean score per day and merchant category."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    dashboards.stream_category_trend(
        stream_table(spark, data_dir, FRAUD_FLAGS), store, stream_config
    ).awaitTermination()
    return dashboards.CATEGORY_TREND.read(store)


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flags and reviews and return the analyst review queue."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    flags, reviews = (
        stream_table(spark, data_dir, table) for table in (FRAUD_FLAGS, FLAG_REVIEWS)
    )
    dashboards.stream_review_queue(
        flags, reviews, store, stream_config
    ).awaitTermination()
    return store.read(dashboards.LIVE_QUEUE)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, redelivery and lateness metrics for the payment feed."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    dashboards.stream_feed_health(
        stream_table(spark, data_dir, TXN_FEED), store, stream_config
    ).awaitTermination()
    return store.read(dashboards.FEED_HEALTH)


def stream_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per burst of more than five rapid payments in the feed."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    incidents.stream_payment_bursts(
        stream_table(spark, data_dir, TXN_FEED), store, stream_config
    ).awaitTermination()
    return incidents.payment_bursts(store)


def stream_payments_after_account_change(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return payments made within a day after a change to the account's owner, type, currency or active status."""
    store, stream_config = _create_scratch_store_and_config(spark, data_dir)
    feed, changes = (
        stream_table(spark, data_dir, table) for table in (TXN_FEED, ACCOUNT_CHANGES)
    )
    incidents.stream_payments_after_account_change(
        feed, changes, store, stream_config
    ).awaitTermination()
    return store.read(incidents.PAYMENTS_AFTER_CHANGE)


def _create_scratch_store_and_config(
    spark: SparkSession, data_dir: str
) -> tuple[Store, StreamConfig]:
    return Store.working_copy(spark, data_dir), StreamConfig(
        scratch_folder(spark, "progress")
    )
