from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from txnrisk.functions.clock import EPOCH, to_micros
from txnrisk.sources.folders import Period
from txnrisk.sources.schemas import TXNS, Table, unconstrained_fields
from txnrisk.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from txnrisk.sources.store import ConcurrentModificationError, Store, StoreError

from .helpers import DAY, NOW, MICROSECOND, create_df, collect_by_key, payment

LEFT_TABLE = Table("left_table", ("k",), unconstrained_fields(k="bigint", v="string"))
RIGHT_TABLE = Table("right_table", ("k",), LEFT_TABLE.fields)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store 100%"))


@pytest.fixture
def rows(spark):
    return lambda values: create_df(
        spark, LEFT_TABLE, [{"k": k, "v": v} for k, v in values.items()]
    ).coalesce(1)


def read_as_dict(source, table=LEFT_TABLE):
    return collect_by_key(source.read(table), "k", "v")


def append(store, table, rows):
    with store.change() as change:
        change.append(table, rows)


def test_unwritten_table_reads_as_empty(store):
    assert store.read(LEFT_TABLE).dtypes == [("k", "bigint"), ("v", "string")]
    assert read_as_dict(store) == {}


def test_opening_missing_store_raises(spark, store):
    with pytest.raises(StoreError, match="no store"):
        Store.open(spark, store.root)


def test_commit_is_atomic_and_snapshots_are_isolated(spark, store, rows):
    append(store, LEFT_TABLE, rows({1: "old"}))
    snapshot = store.snapshot()
    with store.change() as change:
        change.replace(LEFT_TABLE, rows({1: "new"}))
        change.append(RIGHT_TABLE, rows({2: "added"}))
        assert (
            read_as_dict(change),
            read_as_dict(store),
            read_as_dict(store, RIGHT_TABLE),
        ) == ({1: "new"}, {1: "old"}, {})
    reopened = Store.open(spark, store.root)
    assert (
        read_as_dict(reopened),
        read_as_dict(reopened, RIGHT_TABLE),
        read_as_dict(snapshot),
    ) == ({1: "new"}, {2: "added"}, {1: "old"})


def test_failed_write_rolls_back_rows_and_files(store, rows, tmp_path):
    with pytest.raises(PySparkException), store.change() as change:
        change.append(LEFT_TABLE, rows({1: "fine"}))
        change.set_mark("done", True)
        change.append(
            RIGHT_TABLE, rows({2: "doomed"}).withColumn("v", raise_error("v"))
        )
    assert (read_as_dict(store), store.snapshot().marks) == ({}, {})
    assert not list(tmp_path.rglob("*.parquet"))


def test_concurrent_writes_to_different_tables_do_not_conflict(store, rows):
    with store.change() as pending_change:
        pending_change.append(LEFT_TABLE, rows({1: "slow"}))
        append(store, RIGHT_TABLE, rows({2: "quick"}))
    assert (read_as_dict(store), read_as_dict(store, RIGHT_TABLE)) == (
        {1: "slow"},
        {2: "quick"},
    )


def test_commit_fails_when_input_table_is_modified_concurrently(store, rows):
    with pytest.raises(
        ConcurrentModificationError, match=LEFT_TABLE.name
    ), store.change() as pending_change:
        pending_change.append(
            RIGHT_TABLE, pending_change.read(LEFT_TABLE).union(rows({2: "slow"}))
        )
        append(store, LEFT_TABLE, rows({1: "quick"}))
    assert (read_as_dict(store), read_as_dict(store, RIGHT_TABLE)) == ({1: "quick"}, {})


def test_upsert_updates_inserts_and_deletes_by_key(store, rows):
    append(store, LEFT_TABLE, rows({1: "a", 2: "b"}))
    append(store, LEFT_TABLE, rows({3: "c", 4: "d", None: "e"}))
    with store.change() as change:
        change.upsert(
            LEFT_TABLE,
            rows({2: "gone", 3: "C", None: "E", 5: "F"}),
            keep=col("v") != "gone",
        )
    assert read_as_dict(store) == {1: "a", 3: "C", 4: "d", None: "E", 5: "F"}


@pytest.fixture
def days(spark, store):
    """Write a table with three daily partitions and return a function that reports which of them are unchanged."""
    rows = [
        payment("eve", -MICROSECOND),
        payment("dawn"),
        payment("dusk", DAY - MICROSECOND),
        payment("next", DAY),
    ]
    with store.change() as change:
        change.replace(TXNS, create_df(spark, TXNS, rows))
    original_folders = store.snapshot().folders(TXNS)
    return lambda: [
        folder in store.snapshot().folders(TXNS) for folder in original_folders
    ]


def test_upserts_and_deletes_rewrite_only_affected_partitions(spark, store, days):
    with store.change() as change:
        change.upsert(
            TXNS,
            create_df(
                spark,
                TXNS,
                [
                    payment("dusk", DAY - MICROSECOND, 7),
                    payment("timeless", txn_time=None),
                ],
            ),
        )
    assert days() == [True, False, True]
    with store.change() as change:
        change.delete_keys(TXNS, spark.sql("SELECT 'next' AS transaction_id"))
    assert days() == [True, False, False]
    assert collect_by_key(store.read(TXNS), "transaction_id", "amount") == {
        "eve": 100,
        "dawn": 100,
        "dusk": 7,
        "timeless": 100,
    }
    assert ".parquet" not in repr(store.snapshot().tables)


def test_late_rows_are_partitioned_by_event_date_and_period_reads_prune_partitions(
    spark, store, days
):
    append(
        store,
        TXNS,
        create_df(
            spark,
            TXNS,
            [payment("late", MICROSECOND), payment("ancient", -25_000 * DAY)],
        ),
    )
    period_df = store.read(
        TXNS,
        Period(
            to_micros(NOW + MICROSECOND - EPOCH),
            to_micros(NOW + DAY - MICROSECOND - EPOCH),
        ),
    )
    assert (
        set(collect_by_key(period_df, "transaction_id", "amount")),
        len(period_df.inputFiles()),
    ) == ({"late", "dusk"}, 2)
    assert days() == [True] * 3 and store.read(TXNS).count() == 6


def test_delete_where_keeps_rows_when_condition_is_null(store, rows):
    append(store, LEFT_TABLE, rows({1: "a", 2: None, 3: "b"}))
    with store.change() as change:
        change.delete_where(LEFT_TABLE, col("v") == "a")
    assert read_as_dict(store) == {2: None, 3: "b"}


def test_appended_folders_are_compacted_only_once(store, rows):
    store.merge_every, folder_history = 3, []
    for k in range(7):
        append(store, LEFT_TABLE, rows({k: "x"}))
        folder_history.append(store.snapshot().folders(LEFT_TABLE))
    assert read_as_dict(store) == dict.fromkeys(range(7), "x")
    assert (
        list(map(len, folder_history)) == [1, 2, 1, 2, 3, 2, 3]
        and folder_history[2][0] == folder_history[-1][0]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        file = Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )
        assert file.exists()
        assert file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "anything")


def test_timestamp_columns_have_parquet_statistics(spark, tmp_path):
    append(Store(spark, str(tmp_path)), TXNS, create_df(spark, TXNS, [payment("only")]))
    (file,) = tmp_path.rglob("*.parquet")
    assert (
        pq.read_metadata(file)
        .row_group(0)
        .column(TXNS.columns.index("txn_time"))
        .statistics.max
        == NOW
    )
