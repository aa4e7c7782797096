"""Incremental maintenance of the high-risk payments table under all six rules, including out-of-order payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.payments import PAYMENT_COLUMNS, select_successful_payments
from txnrisk.detection.rescoring import get_rescore_start_times, rescore
from txnrisk.detection.scoring import is_high_risk
from txnrisk.operators.joins import anti_join_history
from txnrisk.sources.folders import Period
from txnrisk.sources.schemas import MERCHANTS, TXNS, Layout, Table, unconstrained_fields
from txnrisk.sources.store import Change, Store
from txnrisk.streaming.runner import StreamConfig, start_stream

_WEEKLY_LAYOUT = Layout("txn_time", folder_days=7)

HIGH_RISK_PAYMENTS = Table(
    "high_risk_payments",
    TXNS.key,
    TXNS.pick("transaction_id", "account_id", "txn_time")
    + unconstrained_fields(total_risk_score="int", rules_triggered="string"),
    _WEEKLY_LAYOUT,
)
STREAMED_PAYMENTS = Table(
    "streamed_payments", TXNS.key, TXNS.pick(*PAYMENT_COLUMNS), _WEEKLY_LAYOUT
)


def stream_risk_scores(
    txns: DataFrame,
    store: Store,
    progress: StreamConfig,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> StreamingQuery:
    """Keep `HIGH_RISK_PAYMENTS` consistent with batch scoring of all ledger rows streamed so far.

    Each micro-batch rescores the affected accounts from their earliest new payment onward, which may insert, update or
    delete rows.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        affected_period = Period.around(batch_df, "txn_time", ahead=None)
        new_payments = anti_join_history(
            change.read(STREAMED_PAYMENTS, affected_period),
            select_successful_payments(batch_df),
            "transaction_id",
        ).distinct()
        start_times = get_rescore_start_times(
            change.append(STREAMED_PAYMENTS, new_payments)
        )
        rescored = rescore(
            change.read(STREAMED_PAYMENTS), start_times, change.read(MERCHANTS), config
        )
        is_stale = (col("account_id") == col("touched")) & (
            col("txn_time") >= col("since")
        )
        change.delete_matching(
            HIGH_RISK_PAYMENTS,
            start_times.withColumnRenamed("account_id", "touched"),
            is_stale,
            affected_period,
        )
        change.append(HIGH_RISK_PAYMENTS, rescored.filter(is_high_risk(config)))

    return start_stream(txns, store, progress, process_batch)
