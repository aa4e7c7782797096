"""Streaming payment ingestion that flags payments breaching both the velocity and amount limits on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.arrival import check_statements, max_lookback_micros
from txnrisk.functions.clock import MICROSECOND
from txnrisk.plans.inserts import append_derived
from txnrisk.plans.intake import ingest_statements
from txnrisk.plans.layout import append_payments
from txnrisk.sources.folders import Period
from txnrisk.sources.schemas import FRAUD_FLAGS, TXNS
from txnrisk.sources.store import Change, Store
from txnrisk.streaming.runner import StreamConfig, start_stream


def stream_insert_check(
    feed: DataFrame,
    store: Store,
    progress: StreamConfig,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> StreamingQuery:
    """Append valid statements to the ledger regardless of score, and write the flags raised by the arrival check.

    The feed must deliver complete statements in `statement_id` order. History is read from the ledger itself, so
    results are exact for arbitrarily late payments and do not depend on micro-batch boundaries.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        accepted = ingest_statements(change, batch_df)
        history = change.read(
            TXNS,
            Period.around(
                accepted, "txn_time", back=max_lookback_micros(config) * MICROSECOND
            ),
        )
        append_derived(change, FRAUD_FLAGS, check_statements(accepted, history, config))
        append_payments(change, accepted)

    return start_stream(feed, store, progress, process_batch)
