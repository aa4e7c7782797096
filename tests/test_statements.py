"""Tests for statements with conflicting payment IDs. All payments are synthetic."""

from unittest import mock

import pytest

from txnrisk.detection.arrival import compute_arrival_features
from txnrisk.operators.sizing import GROUP_ROWS_SETTING
from txnrisk.quality.statements import DUPLICATE, resolve_statement_outcomes
from txnrisk.sources.schemas import TXN_FEED, TXNS
from txnrisk.sources.tables import read_parquet

from .event_log import recorded
from .helpers import (
    MINUTE,
    row_multiset,
    create_df,
    collect_by_key,
    nothing_small,
    payment,
    settings,
    write_parquet_file,
)

NUM_FEED_ROWS = 2000


@pytest.fixture
def long_feed(spark, tmp_path):
    rows = [
        payment(f"p{n}", n * MINUTE, statement_id=n, row_no=0)
        for n in range(NUM_FEED_ROWS)
    ]
    write_parquet_file(tmp_path / "feed", TXN_FEED, rows)
    return read_parquet(spark, TXN_FEED, str(tmp_path / "feed"))


@pytest.mark.parametrize("limit", [1000, 6])
def test_id_conflicts_are_resolved_without_collecting_ids_to_driver(spark, limit):
    ids_by_statement = [[f"c{n}", f"c{n + 1}"] for n in range(6)] + [
        [f"own{n}", f"pair{n // 2}"] for n in range(10)
    ]
    rows = [
        payment(txn_id, statement_id=s, row_no=r)
        for s, txn_ids in enumerate(ids_by_statement)
        for r, txn_id in enumerate(txn_ids)
    ]
    feed = create_df(spark, TXN_FEED, rows)
    ledger = create_df(spark, TXNS, [])
    collect_patch = mock.patch.object(
        type(feed), "collect", autospec=True, side_effect=type(feed).collect
    )
    with settings(spark, {GROUP_ROWS_SETTING: limit}), collect_patch as collect_spy:
        outcomes = resolve_statement_outcomes(
            feed, ledger, feed.select("account_id"), feed.select("merchant_id")
        )
    assert not any(
        "transaction_id" in call.args[0].columns for call in collect_spy.call_args_list
    )
    rejected = set(
        row_multiset(
            outcomes.filter("reason IS NOT NULL"), "statement_id", "outcome", "reason"
        )
    )
    assert rejected == {
        (n, DUPLICATE, f"row {int(n > 5)}, transaction_id: duplicate")
        for n in range(1, 16, 2)
    }


def test_value_and_id_checks_share_feed_scans(spark, long_feed, tmp_path):
    ledger = create_df(spark, TXNS, [payment("p7")])
    with recorded(spark, tmp_path / "log") as event_log:
        outcomes = resolve_statement_outcomes(
            long_feed, ledger, ledger.select("account_id"), ledger.select("merchant_id")
        )
    assert set(row_multiset(outcomes.filter("reason IS NOT NULL"), "statement_id")) == {
        (7,)
    }
    assert event_log.rows_read < 4.1 * NUM_FEED_ROWS


def test_arrival_check_scans_new_payments_once(spark, long_feed, tmp_path):
    with recorded(spark, tmp_path / "log") as event_log:
        counts = collect_by_key(
            compute_arrival_features(long_feed, create_df(spark, TXNS, [])),
            "transaction_id",
            "txn_count_10m",
        )
    assert counts == {f"p{n}": min(n + 1, 11) for n in range(NUM_FEED_ROWS)}
    assert event_log.rows_read < 1.1 * NUM_FEED_ROWS


def test_null_duplicate_and_existing_ids_report_first_invalid_row(spark):
    statements = [
        ([None, None], "row 0, transaction_id: required"),
        (["a", "old"], "row 1, transaction_id: already stored"),
        (["old", "old"], "row 0, transaction_id: already stored"),
        (["b", "c", "b"], "row 2, transaction_id: duplicate"),
        (["a", "b"], None),
        (["d", "a"], "row 1, transaction_id: duplicate"),
        (["d"], None),
    ]
    rows = [
        payment(txn_id, statement_id=s, row_no=r)
        for s, (txn_ids, _) in enumerate(statements)
        for r, txn_id in enumerate(txn_ids)
    ]
    feed = create_df(spark, TXN_FEED, rows)
    ledger = create_df(spark, TXNS, map(payment, ["old", "old", None]))
    with nothing_small(spark):
        outcomes = resolve_statement_outcomes(
            feed, ledger, ledger.select("account_id"), ledger.select("merchant_id")
        )
    assert row_multiset(outcomes, "statement_id", "reason") == {
        (s, reason): len(txn_ids) for s, (txn_ids, reason) in enumerate(statements)
    }
