"""Tests for skew handling: a hot key holding a third of the rows must be spread across many tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, pmod, spark_partition_id, when

from txnrisk.detection.payments import new_payments
from txnrisk.detection.rules import city_conflicts
from txnrisk.detection.scoring import risk_features
from txnrisk.operators import frequent, joins, slicing
from txnrisk.operators.joins import (
    broadcast_if_small,
    prefilter_history,
    anti_join_history,
)
from txnrisk.operators.sizing import GROUP_ROWS_SETTING
from txnrisk.operators.timeline import RunningAggregate, with_window_features
from txnrisk.reports.traffic import busiest_entities
from txnrisk.sources.scratch import materialize
from txnrisk.sources.synthetic import Sizes, generate_dimensions, generate_transactions

from .event_log import recorded
from .helpers import NOW, row_multiset, get_executed_plan, collect_by_key, settings

SIZES = Sizes().times(120)
SKEW_TEST_CONF = {
    GROUP_ROWS_SETTING: 1_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 24,
}


def skew_column(column, hot_value):
    return when(pmod(F.hash("transaction_id"), lit(3)) == 0, hot_value).otherwise(
        col(column)
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(generate_transactions(spark, SIZES, NOW), "ledger")


@pytest.mark.parametrize(
    "simultaneous", [False, True], ids=["over months", "at one instant"]
)
def test_hot_account_is_split_across_tasks_without_changing_features(
    spark, ledger, simultaneous
):
    skewed_columns = {"account_id": skew_column("account_id", 7)} | (
        {"txn_time": skew_column("txn_time", NOW)} if simultaneous else {}
    )
    txns, (*_, merchants) = ledger.withColumns(skewed_columns), generate_dimensions(
        spark, SIZES, NOW
    )
    unsliced_df = risk_features(txns, merchants)
    with settings(spark, SKEW_TEST_CONF):
        sliced_df = materialize(
            risk_features(txns, merchants).withColumn("task", spark_partition_id()),
            "features",
        )
    assert (
        max(row["count"] for row in sliced_df.groupBy("task").count().collect())
        < SIZES.txns / 10
    )
    assert sliced_df.count() == SIZES.txns
    assert sliced_df.drop("task").exceptAll(unsliced_df).isEmpty()


def test_hot_payment_id_is_partially_deduplicated_before_shuffle(spark, ledger):
    feed = ledger.withColumns(
        {
            "transaction_id": skew_column("transaction_id", "again"),
            "statement_id": F.hash("txn_time"),
            "row_no": lit(1),
        }
    )
    with settings(spark, SKEW_TEST_CONF):
        assert "1, Partial" in get_executed_plan(new_payments(feed, ledger))


def test_batch_key_range_is_pushed_down_to_history_scan(spark, ledger):
    with settings(spark, SKEW_TEST_CONF):
        plan = get_executed_plan(
            prefilter_history(
                ledger.select("account_id"),
                spark.range(5, 9).toDF("account_id"),
                "account_id",
            )
        )
    assert "GreaterThanOrEqual(account_id,5)" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("max_slices", [16_384, 8])
def test_hot_composite_key_with_null_is_split_even_when_slice_count_is_capped(
    spark, ledger, monkeypatch, max_slices
):
    monkeypatch.setattr(slicing, "MAX_SLICES", max_slices)
    df = ledger.withColumns(
        {
            "account_id": skew_column("account_id", -1),
            "currency": lit(None).cast("string"),
        }
    )
    key_cols = ["account_id", "currency"]
    order_cols = ["txn_time", "transaction_id"]
    with settings(spark, SKEW_TEST_CONF):
        assert (slicing.find_hot_keys(df, key_cols).slice_rows > 2000) == (
            max_slices == 8
        )
        numbered_df = with_window_features(
            df, key_cols, order_cols, {"place": RunningAggregate(F.sum, lit(1))}
        )
        hot_df = materialize(
            numbered_df.withColumn("task", spark_partition_id()), "counted"
        ).filter("account_id = -1")
    task_by_row_number = collect_by_key(hot_df, "place", "task")
    assert sorted(task_by_row_number) == list(range(1, len(task_by_row_number) + 1))
    assert max(row_multiset(hot_df, "task").values()) < len(task_by_row_number) / 2


def test_city_conflicts_evaluates_each_window_once_for_non_skewed_accounts(
    spark, ledger, tmp_path
):
    txns = ledger.withColumns(
        {
            "account_id": skew_column("account_id", 7),
            "location_city": left("transaction_id", lit(1)),
        }
    )
    with settings(
        spark, SKEW_TEST_CONF | {"spark.sql.maxMetadataStringLength": 1000}
    ), recorded(spark, tmp_path / "log") as event_log:
        sliced_rows = row_multiset(city_conflicts(txns))
    scan_ancestors = [
        ancestors
        for node, ancestors in event_log.nodes()
        if "/ledger-" in node.get("metadata", {}).get("Location", "")
    ]
    assert [
        (ancestors.count("Window"), ancestors.count("Exchange"))
        for ancestors in scan_ancestors
        if "Window" in ancestors
    ] == [(2, 1)]
    assert sliced_rows == row_multiset(city_conflicts(txns))


def test_falls_back_to_shuffle_join_above_broadcast_limit(spark, ledger, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    batch = spark.range(-2, 3).toDF("account_id")
    with settings(spark, SKEW_TEST_CONF):
        unmatched_df = anti_join_history(ledger, batch, "account_id")
        joined_df = batch.join(broadcast_if_small(ledger), "account_id")
        assert "Broadcast" not in get_executed_plan(unmatched_df) + get_executed_plan(
            joined_df
        )
        assert sorted(row_multiset(unmatched_df)) == [(-2,), (-1,), (0,)]


def test_heavy_hitters_are_counted_across_multiple_chunks(ledger, monkeypatch):
    monkeypatch.setattr(frequent, "_CHUNK_ROWS", 700)
    txns = ledger.withColumn("account_id", skew_column("account_id", 7))
    merchant_counts = collect_by_key(
        txns.groupBy(col("merchant_id").cast("string")).count(), "merchant_id", "count"
    )
    heavy_hitters = busiest_entities(txns, min_share=0.1, error_share=0.01)
    assert max(merchant_counts.values()) < 0.09 * SIZES.txns
    assert collect_by_key(
        heavy_hitters.filter("entity_type IN ('account_id', 'merchant_id')"),
        "entity_key",
        "payments",
    ) == {"7": txns.filter("account_id = 7").count()}
