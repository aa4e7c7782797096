"""Check that the cost of a streaming micro-batch depends on the batch size, not on the amount of history."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    TXN_FEED,
    TXNS,
)
from txnrisk.sources.store import Store
from txnrisk.streaming import bounded_check, dashboards

from .awkward_bank import TABLES
from .event_log import recorded
from .helpers import DAY, HOUR, NOW, nothing_small, payment, write_parquet_file
from .test_streaming import STREAM_CASES, FileStreamHarness

ACCOUNT_DEFAULTS = {"customer_id": "c", "account_type": "wallet", "balance": Decimal(0)}


def events(sequence_numbers, start_offset):
    """Generate one row per feed for each sequence number, across two accounts. Event IDs increase with the number."""
    rows = defaultdict(list)
    for n in sequence_numbers:
        txn = payment(
            str(n * 7919 % 10_007),
            start_offset + (n - sequence_numbers[0]) * HOUR / 4,
            account=n % 2,
        )
        txn_time = txn["txn_time"]
        rows[TXNS].append(txn)
        feed_txn = txn | {"transaction_id": f"{txn['transaction_id']}f"}
        rows[TXN_FEED].append(
            feed_txn | {"statement_id": n, "row_no": 0, "received_at": txn_time}
        )
        rows[FRAUD_FLAGS].append(
            txn
            | {
                "flag_id": n,
                "risk_score": 50,
                "flagged_at": NOW + start_offset,
                "reviewed": False,
            }
        )
        rows[FLAG_REVIEWS].append({"review_id": n, "flag_id": n, "reviewed": False})
        rows[ACCOUNT_CHANGES].append(
            txn
            | {
                "change_id": n,
                "op": "UPDATE",
                "changed_at": txn_time,
                "new_row": ACCOUNT_DEFAULTS,
            }
        )
    return rows


def measure_incremental_batch(spark, data_dir, stream, history_size):
    old_events = events(range(history_size), -200 * DAY)
    new_events = events(range(5000, 5020), 0 * DAY)
    table_rows = {
        "txns": old_events[TXNS] + new_events[TXNS],
        "accounts": [ACCOUNT_DEFAULTS | {"account_id": n} for n in (0, 1)],
    }
    table_rows["merchants"] = [{"merchant_id": 1}]
    for table in TABLES:
        write_parquet_file(
            data_dir / f"{table.name}.parquet", table, table_rows.get(table.name, [])
        )
    harness = FileStreamHarness(
        Store.working_copy(spark, str(data_dir)), data_dir, stream.start, stream.feeds
    )
    recent_events = events(range(4000, 4001), -DAY)
    harness.deliver(*(old_events[feed] + recent_events[feed] for feed in stream.feeds))
    harness.catch_up()
    harness.deliver(*(new_events[feed] for feed in stream.feeds))
    with nothing_small(spark), recorded(spark, data_dir / "log") as metrics:
        harness.catch_up()
    return metrics


@pytest.mark.parametrize(
    "stream", STREAM_CASES, ids=lambda stream: stream.start.__name__
)
def test_batch_cost_does_not_scale_with_history_size(spark, tmp_path, stream):
    short_history, long_history = (
        measure_incremental_batch(spark, tmp_path / str(size), stream, size)
        for size in (100, 1000)
    )
    assert 0 < long_history.rows_shuffled <= 1.3 * short_history.rows_shuffled
    if stream.start is bounded_check.stream_bounded_insert_check:
        assert long_history.rows_read == short_history.rows_read
    if stream.start in (dashboards.stream_feed_health, dashboards.stream_review_queue):
        assert not any(
            re.search("Python|Arrow|Pandas", node["nodeName"])
            for node, _ in long_history.nodes()
        )
        scan_nodes = [
            node
            for node, _ in long_history.nodes()
            if "/2.parquet" in node.get("metadata", {}).get("Location", "")
        ]
        assert len(scan_nodes) == len(stream.feeds)
