"""Storage layouts for the ledger's access patterns: by day, by account and by payment ID.

The ledger itself is partitioned by day. The other two layouts are bucketed copies: once they exist in a store, every
load and purge updates them together with the ledger, and jobs read them instead of it.
"""

import math
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from txnrisk.detection.payments import TIME_ORDER, busy_accounts, successful
from txnrisk.functions.clock import EPOCH, as_utc, to_micros
from txnrisk.operators.sizing import input_bytes
from txnrisk.sources.folders import Period, register_bucketed_table
from txnrisk.sources.schemas import TXNS, Layout, Table
from txnrisk.sources.store import Change, Writable

ACCOUNT_TIMELINE = Table(
    "account_timeline",
    TXNS.key,
    TXNS.pick(),
    Layout(bucket_by="account_id", then_by=TIME_ORDER),
)
# A single task reads each bucket, so hot accounts are stored separately and partitioned by time to avoid skew.
HOT_ACCOUNT_TIMELINE = Table(
    "busy_account_timeline", TXNS.key, TXNS.pick(), Layout("txn_time", folder_days=7)
)
PAYMENTS_BY_ID = Table(
    "payments_by_id",
    TXNS.key,
    TXNS.pick("transaction_id", "account_id", "merchant_id", "amount", "txn_time"),
    Layout(bucket_by="transaction_id"),
)

_HOT_ACCOUNTS_MARKER = "account_timeline:busy_accounts"
# A single task sorts each bucket, and its rows take several times their on-disk size in memory.
_BUCKET_BYTES = 64 * 2**20
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


def arrange_ledger(store: Writable) -> None:
    """Write all three layouts in a single commit."""
    with store.change() as change:
        write_account_timeline(change)
        write_payments_by_id(change)
        write_daily_ledger(change)


def write_daily_ledger(store: Writable) -> None:
    """Rewrite any unpartitioned ledger data into one partition per UTC day, with evenly sized files."""
    with store.change() as change:
        change.rewrite(TXNS, lambda partition: partition.day is None, lambda rows: rows)


def transactions_between(
    store: Writable, start: datetime, end: datetime, limit: int | None = None
) -> DataFrame:
    """Return the payments in `[start, end)`, newest first. Daily partitions outside the range are pruned."""
    txns_df = store.read(
        TXNS,
        Period(to_micros(as_utc(start) - EPOCH), to_micros(as_utc(end) - EPOCH) - 1),
    )
    sorted_df = txns_df.orderBy(*map(desc, TIME_ORDER))
    return sorted_df if limit is None else sorted_df.limit(limit)


def write_account_timeline(store: Writable, buckets: int | None = None) -> None:
    """Write the successful payments bucketed by account and sorted by time, so that scoring needs no shuffle.

    By default the bucket count scales with the ledger's size. Table statistics are recorded in the Spark catalog.
    """
    with store.change() as change:
        ledger_df = change.read(TXNS)
        change.set_mark(_HOT_ACCOUNTS_MARKER, list(busy_accounts(ledger_df).values))
        table, (regular_df, hot_df) = _with_buckets(
            ACCOUNT_TIMELINE, ledger_df, buckets
        ), _split_by_hot_accounts(change, ledger_df)
        change.replace(table, regular_df)
        change.attach(HOT_ACCOUNT_TIMELINE, [])
        if change.mark(_HOT_ACCOUNTS_MARKER):
            change.replace(HOT_ACCOUNT_TIMELINE, hot_df)
        table_name = register_bucketed_table(
            change.spark,
            table,
            [folder.path for folder in change.snapshot().folders(table)],
        )
        change.spark.sql(
            f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR COLUMNS account_id, merchant_id, txn_time"
        )


def write_payments_by_id(store: Writable, buckets: int | None = None) -> None:
    """Write the payment lookup columns bucketed by ID, so that flag and feed joins shuffle only the other side."""
    with store.change() as change:
        ledger_df = change.read(TXNS)
        change.replace(_with_buckets(PAYMENTS_BY_ID, ledger_df, buckets), ledger_df)


def payments_by_account(store: Writable) -> list[DataFrame]:
    """Return the successful payments as DataFrames with disjoint accounts, from the timeline or else the ledger."""
    with store.change() as change:
        if not change.has(ACCOUNT_TIMELINE):
            return [successful(change.read(TXNS))]
        return [
            change.read(ACCOUNT_TIMELINE),
            *(
                [change.read(HOT_ACCOUNT_TIMELINE)]
                if change.mark(_HOT_ACCOUNTS_MARKER)
                else []
            ),
        ]


def payments_by_id(change: Change) -> DataFrame:
    """Return all payments from `PAYMENTS_BY_ID`, falling back to the same columns of the ledger."""
    return change.read(PAYMENTS_BY_ID if change.has(PAYMENTS_BY_ID) else TXNS).select(
        *PAYMENTS_BY_ID.columns
    )


def append_payments(change: Change, rows: DataFrame) -> DataFrame:
    """Append validated rows to the ledger and its copies, and return them as stored."""
    stored_df = change.append(TXNS, rows)
    snapshot = change.snapshot()
    if change.has(PAYMENTS_BY_ID):
        change.append(snapshot.table(PAYMENTS_BY_ID.name), stored_df)
    if change.has(ACCOUNT_TIMELINE):
        regular_df, hot_df = _split_by_hot_accounts(change, stored_df)
        change.append(snapshot.table(ACCOUNT_TIMELINE.name), regular_df)
        if change.mark(_HOT_ACCOUNTS_MARKER):
            change.append(HOT_ACCOUNT_TIMELINE, hot_df)
    return stored_df


def rewrite_ledger_copies(change: Change) -> None:
    """Rebuild any existing copies after the ledger has been overwritten."""
    if change.has(ACCOUNT_TIMELINE):
        write_account_timeline(change)
    if change.has(PAYMENTS_BY_ID):
        write_payments_by_id(change)


def _split_by_hot_accounts(
    change: Change, txns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the successful payments into (regular, hot), using the hot accounts recorded at the last full write."""
    is_hot = col("account_id").isin(change.mark(_HOT_ACCOUNTS_MARKER))
    return successful(txns).filter(~is_hot), successful(txns).filter(is_hot)


def _with_buckets(table: Table, ledger_df: DataFrame, buckets: int | None) -> Table:
    """Set the bucket count. The default is a multiple of the core count, so no core idles in the last wave of tasks."""
    num_cores = ledger_df.sparkSession.sparkContext.defaultParallelism
    default_buckets = num_cores * max(
        math.ceil(input_bytes(ledger_df) / (num_cores * _BUCKET_BYTES)), 1
    )
    return replace(
        table,
        layout=replace(
            table.layout, buckets=buckets or min(default_buckets, _MAX_BUCKETS)
        ),
    )
