"""End-to-end nightly pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.functions.clock import as_utc
from txnrisk.plans.merges import merge_flag_reviews
from txnrisk.plans.scan import run_fraud_scan
from txnrisk.plans.summaries import refresh_fraud_summary
from txnrisk.sources.schemas import FLAG_REVIEWS, TXN_FEED
from txnrisk.sources.store import Store
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.insert_check import stream_insert_check
from txnrisk.streaming.runner import StreamConfig

_REVIEWS_MERGED_MARKER = "nightly:reviews_merged_for"


def nightly_run(
    store: Store,
    feed_dir: str,
    checkpoint_dir: str,
    run_time: datetime,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Merge reviews, ingest and fraud-check the payment feed, scan the ledger, then refresh and return the summary.

    If the scan fails, the summary is left unchanged. To resume after any interruption, rerun with the same `run_time`.
    """
    run_id = as_utc(run_time).isoformat()
    with store.change() as change:
        # Merging again after a restart could attach previously unmatched reviews to flag IDs assigned by this run.
        if change.mark(_REVIEWS_MERGED_MARKER) != run_id:
            merge_flag_reviews(change, read_table(store.spark, feed_dir, FLAG_REVIEWS))
            change.set_mark(_REVIEWS_MERGED_MARKER, run_id)

    # A checkpoint skips file names it has already seen, and the next night's feed may reuse a name. Each run therefore
    # gets its own checkpoint and relies on the statement log to skip rows processed by earlier runs.
    stream_config = StreamConfig(
        f"{checkpoint_dir.rstrip('/')}/{as_utc(run_time):%Y%m%dT%H%M%S.%f}"
    )
    stream_insert_check(
        stream_table(store.spark, feed_dir, TXN_FEED), store, stream_config, config
    ).awaitTermination()

    run_fraud_scan(store, run_time, config).raise_if_failed()
    return refresh_fraud_summary(store)
