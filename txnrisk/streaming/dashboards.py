"""Streaming metrics and queues for dashboards. Arbitrarily late rows must be counted, so no stream uses a watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
    utc_day,
)
from txnrisk.operators.copies import deduplicate_stream
from txnrisk.operators.joins import union_all
from txnrisk.plans.summaries import IncrementalSummary
from txnrisk.sources.folders import Period
from txnrisk.sources.schemas import (
    FRAUD_FLAGS,
    TXN_FEED,
    Layout,
    Table,
    unconstrained_fields,
)
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Change, Store
from txnrisk.streaming.runner import StreamConfig, start_stream

CATEGORY_TREND = IncrementalSummary(
    "category_trend",
    unconstrained_fields(flag_day="date", category="string"),
    lambda: [utc_day("flagged_at").alias("flag_day"), "category"],
)

_FLAG_DETAIL_COLUMNS = ("transaction_id", "risk_score", "flagged_at")
LIVE_QUEUE = Table(
    "live_queue",
    FRAUD_FLAGS.key,
    FRAUD_FLAGS.pick("flag_id", *_FLAG_DETAIL_COLUMNS)
    + unconstrained_fields(reviews="bigint"),
    Layout("flagged_at", folder_days=7),
)

_HOURLY_COUNT_COLUMNS = ("delivered_rows", "distinct_rows", "statements", "late_rows")
FEED_HEALTH = Table(
    "feed_health",
    ("received_hour",),
    unconstrained_fields(
        received_hour="timestamp",
        **dict.fromkeys(_HOURLY_COUNT_COLUMNS, "bigint"),
        max_delay_micros="bigint"
    ),
    Layout("received_hour", folder_days=7),
)
# Cumulative delivery count of each feed row, recorded once per micro-batch that contained it.
DELIVERIES = Table(
    "feed_deliveries",
    (),
    TXN_FEED.pick(*TXN_FEED.key)
    + unconstrained_fields(
        received_hour="timestamp", delay="bigint", deliveries="bigint"
    ),
    Layout("received_hour"),
)


def stream_category_trend(
    flags: DataFrame, store: Store, progress: StreamConfig
) -> StreamingQuery:
    """Incrementally aggregate flags into `CATEGORY_TREND` by flag date and merchant category."""
    return start_stream(flags, store, progress, CATEGORY_TREND.fold_in)


def stream_review_queue(
    flags: DataFrame, reviews: DataFrame, store: Store, progress: StreamConfig
) -> StreamingQuery:
    """Maintain the open flags and their review counts in `LIVE_QUEUE`.

    A flag's status comes from its latest review, or from the flag itself if it has no reviews. Both streams feed one
    aggregate per flag, so a review may arrive before its flag or after a newer review.
    """
    events = [
        flags.select(
            "flag_id", struct(*_FLAG_DETAIL_COLUMNS, "reviewed").alias("flag")
        ),
        deduplicate_stream(reviews.select("flag_id", "review_id", "reviewed")),
    ]
    flag_states = (
        union_all(events)
        .groupBy("flag_id")
        .agg(
            F.max("flag").alias("flag"),
            count("review_id").alias("reviews"),
            max_by("reviewed", "review_id").alias("decision"),
        )
    )

    def process_batch(change: Change, batch: DataFrame) -> None:
        is_reviewed = when(col("reviews") > 0, col("decision")).otherwise(
            col("flag.reviewed")
        )
        is_open = isnotnull("flag") & ~is_reviewed
        change.upsert(
            LIVE_QUEUE,
            materialize(batch.select("*", "flag.*"), "flag-states"),
            keep=is_open,
        )

    return start_stream(
        flag_states, store, progress, process_batch, output_mode="update"
    )


def stream_feed_health(
    feed: DataFrame,
    store: Store,
    progress: StreamConfig,
    late_after: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain `FEED_HEALTH` per arrival hour: total rows delivered, plus counts and delays after deduplication."""
    hour = period_start("received_at", HOUR)
    delay = micros_between("txn_time", "received_at")
    deliveries = feed.select(
        *TXN_FEED.key, hour.alias("received_hour"), delay.alias("delay")
    )

    def process_batch(change: Change, batch: DataFrame) -> None:
        affected_period = Period.around(
            change.append(DELIVERIES, batch), "received_hour"
        )
        deduplicated = (
            change.read(DELIVERIES, affected_period)
            .groupBy(*deliveries.columns)
            .agg(F.max("deliveries").alias("deliveries"))
        )
        hourly_metrics = deduplicated.groupBy("received_hour").agg(
            F.sum("deliveries").alias("delivered_rows"),
            count("*").alias("distinct_rows"),
            count_distinct("statement_id").alias("statements"),
            count_if(col("delay") > to_micros(late_after)).alias("late_rows"),
            F.max("delay").alias("max_delay_micros"),
        )
        change.upsert(FEED_HEALTH, materialize(hourly_metrics, "hourly-figures"))

    delivery_counts = deliveries.groupBy(*deliveries.columns).agg(
        count("*").alias("deliveries")
    )
    return start_stream(
        delivery_counts, store, progress, process_batch, output_mode="update"
    )
