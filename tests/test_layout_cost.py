"""Tests that ledger layout maintenance shuffles few rows and uses all available cores."""

import pytest

from txnrisk.plans import layout
from txnrisk.plans.erasure import purge_transactions
from txnrisk.sources.schemas import DELETE_REQUESTS, TXNS
from txnrisk.sources.store import Store

from .event_log import recorded
from .helpers import DAY, MINUTE, NOW, row_multiset, create_df, payment


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def append_test_payments(store, indices):
    """Append synthetic payments, one per minute, spread across 100 accounts."""
    with store.change() as change:
        change.append(
            TXNS,
            create_df(
                store.spark,
                TXNS,
                [payment(f"p{n}", n * MINUTE, account=n % 100) for n in indices],
            ),
        )


def purge_first_account(store):
    request = {"kind": "purge", "account_id": 1, "after_time": NOW}
    purge_transactions(store, create_df(store.spark, DELETE_REQUESTS, [request]))


def test_purge_does_not_shuffle_rewritten_partitions(spark, store, tmp_path):
    append_test_payments(store, range(5000))
    expected_rows = row_multiset(store.read(TXNS).filter("account_id != 1"))
    with recorded(spark, tmp_path / "log") as metrics:
        purge_first_account(store)
    assert row_multiset(store.read(TXNS)) == expected_rows
    assert (
        layout.transactions_between(store, NOW + DAY, NOW + 2 * DAY).count()
        == 1440 - 14
    )
    assert metrics.rows_shuffled < 500


def test_purge_scans_ledger_once_before_rewriting(spark, store, tmp_path):
    append_test_payments(store, range(5000))
    with recorded(spark, tmp_path / "log") as metrics:
        purge_first_account(store)
    assert store.read(TXNS).count() == 4950
    assert metrics.rows_read < 2.1 * 5000


def test_purge_rewrites_only_affected_partitions_with_null_and_duplicate_ids(
    spark, store
):
    # Synthetic payments.
    retained_rows = [
        payment("twice", -DAY),
        payment(None, 4 * DAY, account=None),
        payment("timeless") | {"txn_time": None},
    ]
    purged_rows = [
        payment(None, DAY),
        payment("twice", 2 * DAY),
        payment("twice", 3 * DAY),
    ]
    with store.change() as change:
        change.append(TXNS, create_df(spark, TXNS, retained_rows + purged_rows))
    folders_before = set(store.snapshot().folders(TXNS))
    for _ in range(2):
        purge_first_account(store)
        assert row_multiset(store.read(TXNS)) == row_multiset(
            create_df(spark, TXNS, retained_rows)
        )
        assert len(folders_before & set(store.snapshot().folders(TXNS))) == 2


def test_purge_compacts_small_files_in_partition(store):
    for index in range(6):
        append_test_payments(store, [index])
    purge_first_account(store)
    assert (store.read(TXNS).count(), len(store.read(TXNS).inputFiles())) == (5, 1)


def test_bucket_count_limits_bucket_size_and_is_multiple_of_parallelism(
    spark, store, monkeypatch
):
    ledger_bytes = 3700 * 2**20
    monkeypatch.setattr(layout, "input_bytes", lambda _: ledger_bytes)
    append_test_payments(store, range(10))
    layout.write_payments_by_id(store)
    num_buckets = store.snapshot().table(layout.PAYMENTS_BY_ID.name).layout.buckets
    assert (
        num_buckets % spark.sparkContext.defaultParallelism == 0
        and ledger_bytes / num_buckets <= 64 * 2**20
    )
    assert store.read(layout.PAYMENTS_BY_ID).count() == 10
