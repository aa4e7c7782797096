"""Tests that reports and deletes touching few payments avoid shuffling or repeatedly scanning the full ledger."""

from contextlib import ExitStack

import pytest

from txnrisk.operators.joins import bloom_filter_join
from txnrisk.plans.erasure import purge_transactions
from txnrisk.plans.summaries import refresh_fraud_summary
from txnrisk.plans.views import register_views, release_flagged_payments, report_totals
from txnrisk.sources.folders import Folder
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DELETE_REQUESTS,
    FRAUD_FLAGS,
    MERCHANTS,
    TXNS,
)
from txnrisk.sources.store import Store

from .event_log import recorded
from .helpers import (
    MINUTE,
    NOW,
    row_multiset,
    create_df,
    collect_by_key,
    nothing_small,
    payment,
    write_parquet_file,
)

NUM_PAYMENTS = 5000


@pytest.fixture
def store(spark, tmp_path):
    """Return a store of synthetic bank data with a fraud flag on every 500th payment."""
    base_flag = {"rule_triggered": "any", "risk_score": 50, "flagged_at": NOW}
    tables = {
        CUSTOMERS: [{"customer_id": "c1", "full_name": "Name"}],
        ACCOUNTS: [{"account_id": 1, "customer_id": "c1"}],
        MERCHANTS: [{"merchant_id": 1, "category": "food"}],
        TXNS: [payment(f"p{n}", n * MINUTE) for n in range(NUM_PAYMENTS)],
        FRAUD_FLAGS: [
            base_flag | {"flag_id": n, "transaction_id": f"p{n}"}
            for n in range(0, NUM_PAYMENTS, 500)
        ],
    }
    store = Store(spark, str(tmp_path / "store"))
    with store.change() as change:
        for table, rows in tables.items():
            write_parquet_file(tmp_path / table.name, table, rows)
            change.attach(table, [Folder(str(tmp_path / table.name))])
    return store


def test_views_shuffle_only_flagged_payments(spark, store, tmp_path):
    with nothing_small(spark), recorded(spark, tmp_path / "log") as metrics:
        register_views(store)
        flag_totals = collect_by_key(report_totals(spark), "report_name", "flag_total")
    assert flag_totals.pop("refresh_fraud_summary") == 0 and set(
        flag_totals.values()
    ) == {10}
    assert metrics.rows_shuffled < NUM_PAYMENTS / 10


def test_views_and_summary_share_single_ledger_scan(spark, store, tmp_path):
    with nothing_small(spark):
        with recorded(spark, tmp_path / "offering") as registration_metrics:
            register_views(store)
        with recorded(spark, tmp_path / "reading") as query_metrics:
            report_totals(spark).collect()
            refresh_fraud_summary(store)
            flag_totals = collect_by_key(
                report_totals(spark), "report_name", "flag_total"
            )
    assert set(flag_totals.values()) == {10}
    assert (
        registration_metrics.rows_read == 0
        and query_metrics.rows_read < 2 * NUM_PAYMENTS
    )


def test_views_handle_null_and_duplicate_ids_and_evict_stale_cache(spark, store):
    def append_and_get_totals(table, rows):
        with store.change() as change:
            change.append(table, create_df(spark, table, rows))
        totals = collect_by_key(report_totals(spark), "report_name", "flag_total")
        return (
            totals["high_risk_transactions"],
            totals["fraud_by_merchant_category"],
            totals["customer_risk_profile"],
        )

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    cached_before = get_cached_rdd_ids()
    register_views(store)
    scores = [("p0", 10), (None, 50), ("late", 50)]
    flags = [
        {"transaction_id": txn_id, "rule_triggered": "any", "risk_score": score}
        for txn_id, score in scores
    ]
    assert append_and_get_totals(FRAUD_FLAGS, flags) == (10, 11, 11)
    assert append_and_get_totals(
        TXNS, [payment("p0"), payment(None), payment("late", merchant_id=None)]
    ) == (12, 13, 14)
    assert len(get_cached_rdd_ids() - cached_before) == 1
    release_flagged_payments(spark)
    assert (
        append_and_get_totals(MERCHANTS, [{"merchant_id": 2}]) == (12, 13, 14)
        and get_cached_rdd_ids() <= cached_before
    )


def test_cached_totals_reread_only_summary_after_refresh(spark, store, tmp_path):
    register_views(store)
    with ExitStack() as caches:
        report_totals(spark, caches).collect()
        refresh_fraud_summary(store)
        with recorded(spark, tmp_path / "log") as metrics:
            flag_totals = collect_by_key(
                report_totals(spark, caches), "report_name", "flag_total"
            )
    assert list(flag_totals.values()) == [10] * 5
    assert metrics.rows_read < 20 and metrics.rows_shuffled <= 1


def test_cached_totals_handle_null_and_duplicate_keys_and_are_unpersisted(spark, store):
    # Synthetic rows, each with the flag totals expected from three of the views after it is appended.
    changes = [
        (ACCOUNTS, {"account_id": 1, "customer_id": None}, (10, 10, 10)),
        (ACCOUNTS, {"account_id": 1, "customer_id": "c1"}, (20, 10, 20)),
        (MERCHANTS, {"merchant_id": 1, "category": None}, (40, 20, 20)),
        (TXNS, payment("p0"), (44, 22, 22)),
    ]
    report_names = (
        "high_risk_transactions",
        "fraud_by_merchant_category",
        "customer_risk_profile",
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    register_views(store)
    with ExitStack() as caches:
        for table, row, expected in changes:
            with store.change() as change:
                change.append(table, create_df(spark, table, [row]))
            flag_totals = collect_by_key(
                report_totals(spark, caches), "report_name", "flag_total"
            )
            assert tuple(map(flag_totals.get, report_names)) == expected
    release_flagged_payments(spark)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_purge_does_not_shuffle_unpartitioned_ledger(spark, store, tmp_path):
    requests_df = create_df(
        spark,
        DELETE_REQUESTS,
        [{"kind": "purge", "account_id": 1, "after_time": NOW + 4989 * MINUTE}],
    )
    with recorded(spark, tmp_path / "log") as metrics:
        purge_transactions(store, requests_df)
    assert set(collect_by_key(store.read(TXNS), "transaction_id", "amount")) == {
        f"p{n}" for n in range(4990)
    }
    assert metrics.rows_shuffled < NUM_PAYMENTS / 10


@pytest.mark.parametrize("keys", [0, 30, 30_000])
def test_bloom_filter_join_matches_inner_join_with_null_and_duplicate_keys(spark, keys):
    small_df = spark.range(keys).selectExpr(
        "string(nullif(id div 2 * 5, 0)) AS key", "id AS flag"
    )
    large_df = spark.range(100_000).selectExpr(
        "string(nullif(id div 2, 0)) AS key", "id AS payment"
    )
    with nothing_small(spark):
        assert row_multiset(
            bloom_filter_join(small_df, large_df, "key")
        ) == row_multiset(small_df.join(large_df, "key"))
