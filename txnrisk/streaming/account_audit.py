"""The append-only audit trail of account updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.plans.auditing import append_audit_entries
from txnrisk.sources.store import Store
from txnrisk.streaming.runner import StreamConfig, start_stream


def stream_account_audit(
    changes: DataFrame, store: Store, progress: StreamConfig
) -> StreamingQuery:
    """Append one audit entry per account update, tolerating out-of-order and duplicate deliveries."""
    return start_stream(changes, store, progress, append_audit_entries)
