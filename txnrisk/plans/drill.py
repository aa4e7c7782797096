"""Failure recovery drill for the batch scan. Run it on a working copy of the store."""

from datetime import datetime

from pyspark.sql import DataFrame

from txnrisk.plans.scan import run_fraud_scan
from txnrisk.sources.schemas import FRAUD_FLAGS, SCAN_LOG
from txnrisk.sources.store import Store
from txnrisk.sources.tables import create_literal_df


def run_recovery_drill(store: Store, now: datetime | None = None) -> DataFrame:
    """Fail a scan just before it commits, retry it, then rerun it as an expected no-op.

    Returns the three stored scan log rows, with `run_no` and the row count of the flag table after each run.
    """
    runs = []
    for run_no, pre_commit_hook in enumerate([_inject_failure, None, None], start=1):
        result = run_fraud_scan(store, now, before_publishing=pre_commit_hook)
        runs.append((run_no, result.record.scan_id, store.read(FRAUD_FLAGS).count()))
    runs_df = create_literal_df(
        store.spark, runs, "run_no int, scan_id bigint, flags_after bigint"
    )
    scan_log_df = store.read(SCAN_LOG).join(runs_df, "scan_id")
    return scan_log_df.select(
        "run_no",
        "scan_id",
        "scan_start",
        "scan_end",
        "status",
        "rows_inserted",
        "error_message",
        "flags_after",
    )


def _inject_failure(_: DataFrame) -> None:
    raise RuntimeError("interrupted by the recovery drill")
