"""Helpers for writing streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.detection.payments import deduplicate_feed, is_valid_payment
from txnrisk.operators.copies import KeyOccurrenceCounter
from txnrisk.sources.store import Change, Store


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as '30 seconds', the query runs until stopped. Without one, it processes all available data
    and terminates. The checkpoint also holds the deduplication state, so retain it as long as the stream's tables.
    """

    folder: str
    interval: str | None = None


def start_stream(
    stream: DataFrame,
    store: Store,
    stream_config: StreamConfig,
    process_batch: Callable[[Change, DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch. Writes are committed with the batch ID, so replays are idempotent."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_key = f"stream:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with store.change() as change:
            if batch_id > change.mark(batch_id_key, -1):
                process_batch(change, batch_df)
                change.set_mark(batch_id_key, batch_id)
            else:
                # Force evaluation: stateful operators only commit their state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    trigger_options = (
        {"processingTime": stream_config.interval}
        if stream_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .trigger(**trigger_options)
    )
    return writer.option("checkpointLocation", stream_config.folder).start()


def start_payment_stream(
    feed: DataFrame,
    store: Store,
    stream_config: StreamConfig,
    process_batch: Callable[[Change, DataFrame, DataFrame], object],
    known: DataFrame | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but also pass `process_batch` the new payments: valid, deduplicated by ID and not in `known`."""
    occurrence_counter = KeyOccurrenceCounter("transaction_id", is_valid_payment())

    def process_with_new_payments(change: Change, batch_df: DataFrame) -> None:
        all_rows, unseen_rows = occurrence_counter.split(batch_df)
        process_batch(change, all_rows, deduplicate_feed(unseen_rows))

    return start_stream(
        occurrence_counter.track(feed, known),
        store,
        stream_config,
        process_with_new_payments,
        output_mode="update",
    )
