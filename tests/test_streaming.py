"""Tests that streaming queries match their reference SQL across micro-batches, redeliveries, failures and restarts."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from txnrisk.plans import auditing
from txnrisk.sources.folders import Folder
from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    AUDIT_LOG,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    TXN_FEED,
    TXNS,
    Table,
)
from txnrisk.sources.store import Change, Store
from txnrisk.sources.tables import read_table, stream_parquet
from txnrisk.streaming import (
    account_audit,
    bounded_check,
    dashboards,
    incidents,
    insert_check,
    risk_scores,
)
from txnrisk.streaming.runner import StreamConfig

from .helpers import (
    DAY,
    MINUTE,
    InjectedFailure,
    arrow_table,
    row_multiset,
    collect_by_key,
    payment,
    records,
    settings,
    write_parquet_file,
)
from .plain_results import assert_matches_reference

NUM_PARTS = 4


@dataclass
class StreamCase:
    start: Callable
    feeds: list[Table]
    last_written: Table
    result: Callable
    statement: str


STREAM_CASES = [
    StreamCase(
        insert_check.stream_insert_check,
        [TXN_FEED],
        TXNS,
        lambda store: store.read(FRAUD_FLAGS).filter("flag_id > 447"),
        "streaming/arrival_flags",
    ),
    StreamCase(
        bounded_check.stream_bounded_insert_check,
        [TXN_FEED],
        bounded_check.CHECK_HISTORY,
        lambda store: store.read(bounded_check.CHECKED_PAYMENTS),
        "streaming/bounded_check_outcomes",
    ),
    StreamCase(
        account_audit.stream_account_audit,
        [ACCOUNT_CHANGES],
        auditing.AUDITED_CHANGES,
        auditing.audited_changes,
        "streaming/audit_entries",
    ),
    StreamCase(
        risk_scores.stream_risk_scores,
        [TXNS],
        risk_scores.HIGH_RISK_PAYMENTS,
        lambda store: store.read(risk_scores.HIGH_RISK_PAYMENTS),
        "streaming/high_risk_payments",
    ),
    StreamCase(
        dashboards.stream_category_trend,
        [FRAUD_FLAGS],
        dashboards.CATEGORY_TREND.totals,
        dashboards.CATEGORY_TREND.read,
        "streaming/category_trend",
    ),
    StreamCase(
        dashboards.stream_review_queue,
        [FRAUD_FLAGS, FLAG_REVIEWS],
        dashboards.LIVE_QUEUE,
        lambda store: store.read(dashboards.LIVE_QUEUE),
        "streaming/live_queue",
    ),
    StreamCase(
        dashboards.stream_feed_health,
        [TXN_FEED],
        dashboards.FEED_HEALTH,
        lambda store: store.read(dashboards.FEED_HEALTH),
        "streaming/feed_health",
    ),
    StreamCase(
        incidents.stream_payment_bursts,
        [TXN_FEED],
        incidents.PAYMENT_RUNS,
        incidents.payment_bursts,
        "streaming/payment_bursts",
    ),
    StreamCase(
        incidents.stream_payments_after_account_change,
        [TXN_FEED, ACCOUNT_CHANGES],
        incidents.PAYMENTS_AFTER_CHANGE,
        lambda store: store.read(incidents.PAYMENTS_AFTER_CHANGE),
        "streaming/payments_after_change",
    ),
]


class FileStreamHarness:
    """Writes input files to source directories and restarts the streaming query on each `catch_up` call."""

    def __init__(self, store, base_dir, start, feeds):
        self.store = store
        self.folder = base_dir
        self.start = start
        self.feeds = feeds
        self.store.merge_every, self.delivered = 3, 0

    def deliver(self, *batches):
        self.delivered += 1
        for feed, rows in zip(self.feeds, batches, strict=True):
            file = self.folder / feed.name / f"{self.delivered}.parquet"
            write_parquet_file(file, feed, rows)
            os.utime(file, (self.delivered, self.delivered))

    def catch_up(self):
        spark = self.store.spark
        sources = [
            stream_parquet(spark, feed, str(self.folder / feed.name), files_per_batch=1)
            for feed in self.feeds
        ]
        # Each shuffle partition opens its own state store, which dominates the runtime of a small micro-batch.
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            self.start(
                *sources, self.store, StreamConfig(str(self.folder / "progress"))
            ).awaitTermination()


def split(data_dir, feed):
    """Split a feed into `NUM_PARTS` batches.

    The payment feed is split by statement ID range, keeping each statement intact. Any other table is split
    round-robin in file order, which is already shuffled.
    """
    rows = pq.read_table(f"{data_dir}/{feed.name}.parquet")
    if feed is not TXN_FEED:
        return [
            rows.take(list(range(part, len(rows), NUM_PARTS)))
            for part in range(NUM_PARTS)
        ]
    statement_ids = sorted(set(rows["statement_id"].to_pylist()))
    id_ranges = [
        statement_ids[
            part
            * len(statement_ids)
            // NUM_PARTS : (part + 1)
            * len(statement_ids)
            // NUM_PARTS
        ]
        for part in range(NUM_PARTS)
    ]
    return [
        rows.filter(pc.is_in(rows["statement_id"], pa.array(id_range)))
        for id_range in id_ranges
    ]


def fail_after_commit():
    original_commit = Change.commit

    def commit_and_fail(change):
        original_commit(change)
        raise InjectedFailure("interrupted before the checkpoint")

    return mock.patch.object(Change, "commit", commit_and_fail)


@pytest.fixture
def store(spark, awkward_bank):
    return Store.working_copy(spark, awkward_bank)


def test_insert_check_appends_payments_regardless_of_score(
    spark, store, awkward_bank, tmp_path
):
    harness = FileStreamHarness(
        store, tmp_path, insert_check.stream_insert_check, [TXN_FEED]
    )
    for batch in split(awkward_bank, TXN_FEED):
        harness.deliver(batch)
    harness.catch_up()
    appended = store.read(TXNS).exceptAll(read_table(spark, awkward_bank, TXNS))
    assert_matches_reference(appended, awkward_bank, "plans/appended_payments")


def test_bounded_check_reads_ledger_once_and_evicts_expired_history(
    spark, sample_bank, tmp_path
):
    store = Store.working_copy(spark, sample_bank)
    harness = FileStreamHarness(
        store, tmp_path, bounded_check.stream_bounded_insert_check, [TXN_FEED]
    )
    for batch in split(sample_bank, TXN_FEED):
        harness.deliver(batch)
        harness.catch_up()
        with store.change() as change:
            change.attach(TXNS, [Folder(str(tmp_path / "unreadable"))])

    checked = store.read(bounded_check.CHECKED_PAYMENTS)
    assert_matches_reference(checked, sample_bank, "streaming/bounded_check_outcomes")
    late_ids = row_multiset(store.read(bounded_check.LATE_PAYMENTS), "transaction_id")
    assert late_ids
    assert late_ids == row_multiset(
        checked.filter("outcome = 'late'"), "transaction_id"
    )
    (max_received_at,) = max(
        row_multiset(read_table(spark, sample_bank, TXN_FEED), "received_at")
    )
    (min_txn_time,) = min(
        row_multiset(store.read(bounded_check.CHECK_HISTORY), "txn_time")
    )
    assert min_txn_time >= max_received_at - 33 * DAY


def test_late_payment_merges_two_sessions(store, tmp_path):
    def build_statement(statement_id, minutes):
        rows = [
            payment(f"p{n}", n * MINUTE, statement_id=statement_id, row_no=n)
            for n in minutes
        ]
        return arrow_table(TXN_FEED.ddl, rows)

    harness = FileStreamHarness(
        store, tmp_path, incidents.stream_payment_bursts, [TXN_FEED]
    )
    harness.deliver(build_statement(1, [0, 1, 2, 3, 4, 5, 25, 26]))
    harness.catch_up()
    assert list(row_multiset(incidents.payment_bursts(store), "payments")) == [(6,)]
    harness.deliver(build_statement(2, [15]))
    harness.catch_up()
    assert list(
        row_multiset(incidents.payment_bursts(store), "payments", "total_amount")
    ) == [(9, 900)]


def test_late_payment_retracts_high_risk_score(store, tmp_path):
    harness = FileStreamHarness(store, tmp_path, risk_scores.stream_risk_scores, [TXNS])
    harness.deliver([payment("old", amount=50), payment("spike", 70 * DAY, 15_000)])
    harness.catch_up()
    assert collect_by_key(
        store.read(risk_scores.HIGH_RISK_PAYMENTS), "transaction_id", "total_risk_score"
    ) == {"spike": 40}
    harness.deliver([payment("between", 35 * DAY, 50)])
    harness.catch_up()
    assert store.read(risk_scores.HIGH_RISK_PAYMENTS).isEmpty()


def test_audit_row_images_are_lossless_and_existing_entries_are_preserved(
    spark, store, awkward_bank, tmp_path
):
    harness = FileStreamHarness(
        store, tmp_path, account_audit.stream_account_audit, [ACCOUNT_CHANGES]
    )
    for batch in split(awkward_bank, ACCOUNT_CHANGES):
        harness.deliver(batch)
    harness.catch_up()

    def parse_row_image(image):
        row = image and json.loads(image, parse_float=Decimal)
        return row and row | {
            "opened_at": row["opened_at"] and datetime.fromisoformat(row["opened_at"])
        }

    changes = {
        row["change_id"]: row
        for row in records(read_table(spark, awkward_bank, ACCOUNT_CHANGES))
    }
    for entry in records(auditing.audited_changes(store)):
        change = changes[entry["change_id"]]
        for side in ("old", "new"):
            row = change[f"{side}_row"]
            assert parse_row_image(entry[f"{side}_data"]) == (
                row and row | {"account_id": change["account_id"]}
            )

    existing_entries = read_table(spark, awkward_bank, AUDIT_LOG)
    max_existing_log_id = max(collect_by_key(existing_entries, "log_id", "record_id"))
    assert (
        len(collect_by_key(store.read(AUDIT_LOG), "log_id", "record_id"))
        > existing_entries.count()
    )
    assert row_multiset(
        store.read(AUDIT_LOG).filter(col("log_id") <= max_existing_log_id)
    ) == row_multiset(existing_entries)
