"""Streaming detection of multi-event patterns. Events can arrive arbitrarily late, so history is persisted in tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txnrisk.audit.entries import UPDATE
from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.rescoring import get_rescore_start_times
from txnrisk.functions.clock import DAY, to_micros, period_start, add_interval
from txnrisk.functions.columns import any_of
from txnrisk.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from txnrisk.operators.joins import anti_join_history, union_all
from txnrisk.operators.sessions import sessionize_buckets
from txnrisk.sources.folders import Period
from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    TXNS,
    Layout,
    Table,
    unconstrained_fields,
)
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Change, Store, Writable
from txnrisk.streaming.runner import StreamConfig, start_payment_stream

_PAYMENT_FIELDS = TXNS.pick("transaction_id", "account_id", "txn_time", "amount")

PAYMENT_RUNS = Table(
    "payment_runs",
    ("account_id", "burst_start"),
    unconstrained_fields(
        account_id="bigint",
        burst_start="timestamp",
        burst_end="timestamp",
        payments="bigint",
        total_amount=MONEY_TOTAL_TYPE,
        max_amount=MONEY_TYPE,
    ),
    Layout("burst_end"),
)

# Unlike a balance update, a change to one of these fields may indicate an account takeover.
SENSITIVE_FIELDS = ("customer_id", "account_type", "currency", "is_active")

WATCHED_PAYMENTS = Table(
    "watched_payments", TXNS.key, _PAYMENT_FIELDS, Layout("txn_time", folder_days=7)
)
SENSITIVE_CHANGES = Table(
    "sensitive_changes",
    ACCOUNT_CHANGES.key,
    ACCOUNT_CHANGES.pick("change_id", "account_id", "changed_at"),
    Layout("changed_at", folder_days=7),
)
PAYMENTS_AFTER_CHANGE = Table(
    "payments_after_change",
    ("change_id", "transaction_id"),
    unconstrained_fields(
        change_id="bigint",
        transaction_id="string",
        account_id="bigint",
        changed_at="timestamp",
        txn_time="timestamp",
        amount=MONEY_TYPE,
    ),
)

_BUCKETS_PER_SPAN = 12


def stream_payment_bursts(
    feed: DataFrame,
    store: Store,
    progress: StreamConfig,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> StreamingQuery:
    """Sessionize each account's payments into `PAYMENT_RUNS`, using the velocity window (ten minutes) as the gap.

    The feed must deliver complete statements in `statement_id` order. Each new payment starts as its own session and
    is merged with stored sessions within the gap, so a late payment can bridge two sessions. Use `payment_bursts` to
    read the sessions that exceed the velocity limit.
    """
    gap = config.velocity_span

    def process_batch(change: Change, _: DataFrame, new_payments: DataFrame) -> None:
        new_payments = materialize(
            new_payments.select("account_id", "txn_time", "amount"), "new-payments"
        )
        affected_period = Period.around(new_payments, "txn_time", back=gap, ahead=None)
        start_times = get_rescore_start_times(new_payments).withColumnRenamed(
            "account_id", "touched"
        )
        is_affected = (col("account_id") == col("touched")) & (
            col("burst_end") >= add_interval("since", -gap)
        )
        new_sessions = new_payments.select(
            "account_id", "txn_time", "txn_time", lit(1), "amount", "amount"
        )
        sessions = (
            change.read(PAYMENT_RUNS, affected_period)
            .join(start_times, is_affected, "left_semi")
            .union(new_sessions)
        )
        change.delete_matching(PAYMENT_RUNS, start_times, is_affected, affected_period)
        change.append(PAYMENT_RUNS, _merge_burst_intervals(sessions, gap))

    return start_payment_stream(feed, store, progress, process_batch)


def payment_bursts(
    store: Writable, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Return the sessions whose payment count exceeds the velocity limit."""
    return store.read(PAYMENT_RUNS).filter(col("payments") > config.velocity_max_count)


def stream_payments_after_account_change(
    feed: DataFrame,
    changes: DataFrame,
    store: Store,
    progress: StreamConfig,
    span: timedelta = DAY,
) -> StreamingQuery:
    """Append payments made within `span` after a sensitive account update to `PAYMENTS_AFTER_CHANGE`.

    The feed must deliver complete statements in `statement_id` order. A match is emitted once both the payment and the
    update have arrived, in either order.
    """
    has_sensitive_change = any_of(
        ~col("old_row")[name].eqNullSafe(col("new_row")[name])
        for name in SENSITIVE_FIELDS
    )
    sensitive_changes = changes.filter(
        (col("op") == UPDATE) & has_sensitive_change
    ).select(*SENSITIVE_CHANGES.columns)

    def process_batch(
        change: Change, batch_df: DataFrame, new_payments: DataFrame
    ) -> None:
        appended_payments = change.append(WATCHED_PAYMENTS, new_payments)
        existing_changes = change.read(
            SENSITIVE_CHANGES, Period.around(appended_payments, "txn_time", back=span)
        )
        batch_changes = (
            batch_df.select(*SENSITIVE_CHANGES.columns)
            .filter("change_id IS NOT NULL")
            .distinct()
        )
        match_period = Period.around(batch_changes, "changed_at", ahead=span)
        new_changes = anti_join_history(
            change.read(SENSITIVE_CHANGES, match_period), batch_changes, "change_id"
        )
        matches = [
            _join_payments_after_changes(
                change.append(SENSITIVE_CHANGES, new_changes),
                change.read(WATCHED_PAYMENTS, match_period),
                span,
            ),
            _join_payments_after_changes(existing_changes, appended_payments, span),
        ]
        change.append(PAYMENTS_AFTER_CHANGE, union_all(matches))

    return start_payment_stream(
        union_all([feed, sensitive_changes]), store, progress, process_batch
    )


def _merge_burst_intervals(sessions: DataFrame, gap: timedelta) -> DataFrame:
    aggregations = [
        F.sum("payments").alias("payments"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    ]
    buckets = sessionize_buckets(
        sessions, "account_id", "burst_start", "burst_end", gap, *aggregations
    )
    grouped = buckets.groupBy("account_id", col("session_start").alias("burst_start"))
    return grouped.agg(F.max("burst_end").alias("burst_end"), *aggregations)


def _join_payments_after_changes(
    changes: DataFrame, payments: DataFrame, span: timedelta
) -> DataFrame:
    """Range join on account and time bucket, which reduces skew from hot accounts and prunes non-matching pairs."""
    bucket_width = span / _BUCKETS_PER_SPAN
    window_end = add_interval("changed_at", span)
    first_bucket, last_bucket = (
        unix_micros(period_start(time_col, bucket_width))
        for time_col in ("changed_at", window_end)
    )
    bucketed_changes = changes.withColumn(
        "bucket",
        explode(
            sequence(
                first_bucket, last_bucket, lit(to_micros(bucket_width)).cast("long")
            )
        ),
    )
    bucketed_payments = payments.withColumn(
        "bucket", unix_micros(period_start("txn_time", bucket_width))
    )
    return bucketed_payments.join(bucketed_changes, ["account_id", "bucket"]).filter(
        col("txn_time").between(col("changed_at"), window_end)
    )
