"""Score the full ledger and insert a flag for each high-risk payment that is not already flagged."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.scoring import new_flags, score_ledger, score_unreviewed
from txnrisk.operators.joins import union_all
from txnrisk.plans.inserts import append_derived, max_serial_key
from txnrisk.plans.layout import payments_by_account, payments_by_id
from txnrisk.sources.schemas import FRAUD_FLAGS, MERCHANTS, SCAN_LOG
from txnrisk.sources.store import Change, Store, Writable
from txnrisk.sources.tables import create_literal_df

SUCCESS, FAILED = "SUCCESS", "FAILED"

logger = logging.getLogger(__name__)


class ScanFailed(RuntimeError):
    """Raised when a scan that downstream steps depend on was logged as failed."""


@dataclass(frozen=True)
class ScanRecord:
    """The scan log entry for one run."""

    scan_id: int
    scan_start: datetime
    scan_end: datetime
    rows_inserted: int
    status: str
    error_message: str | None


@dataclass(frozen=True)
class ScanResult:
    record: ScanRecord
    flags: DataFrame

    def raise_if_failed(self) -> None:
        if self.record.status != SUCCESS:
            raise ScanFailed(self.record.error_message)


def flag_high_risk(
    store: Writable,
    now: datetime | None = None,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Score all successful payments, reviewed or not, append the new flags and return them as stored."""
    with store.change() as change:
        scored = union_all(
            score_ledger(part, change.read(MERCHANTS), config)
            for part in payments_by_account(change)
        )
        return append_derived(
            change,
            FRAUD_FLAGS,
            new_flags(scored, change.read(FRAUD_FLAGS), now, config),
        )


def run_fraud_scan(
    store: Store,
    now: datetime | None = None,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    before_publishing: Callable[[DataFrame], None] | None = None,
) -> ScanResult:
    """Run the batch scan: score unreviewed payments, append the new flags and log the run.

    The flags and the log entry are committed atomically. An error is logged as a failed run instead of being raised.
    `before_publishing` is called with the new flags after the write but before the commit; raising fails the run.
    """
    started_at = datetime.now(UTC)
    try:
        with store.change() as change:
            flags = change.read(FRAUD_FLAGS)
            merchants = change.read(MERCHANTS)
            payments = payments_by_id(change)
            parts = payments_by_account(change)
            scored = union_all(
                score_unreviewed(part, merchants, flags, config, payments)
                for part in parts
            )
            inserted_flags = append_derived(
                change, FRAUD_FLAGS, new_flags(scored, flags, now or started_at, config)
            )
            if before_publishing:
                before_publishing(inserted_flags)
            return ScanResult(
                _log_scan(change, started_at, inserted_flags.count(), SUCCESS),
                inserted_flags,
            )
    except Exception as error:
        logger.warning("the fraud scan failed: %s", error)
        with store.change() as change:
            record = _log_scan(
                change, started_at, 0, FAILED, f"{type(error).__name__}: {error}"
            )
        return ScanResult(record, create_literal_df(store.spark, [], FRAUD_FLAGS.ddl))


def _log_scan(
    change: Change,
    started_at: datetime,
    row_count: int,
    status: str,
    error: str | None = None,
) -> ScanRecord:
    record = ScanRecord(
        max_serial_key(change, SCAN_LOG) + 1,
        started_at,
        datetime.now(UTC),
        row_count,
        status,
        error,
    )
    change.append(
        SCAN_LOG, create_literal_df(change.spark, [astuple(record)], SCAN_LOG.ddl)
    )
    return record
