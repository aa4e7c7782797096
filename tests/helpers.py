"""Shared test data builders and comparison helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.operators import sizing
from txnrisk.sources.store import Change

NOW = datetime(2024, 6, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def nothing_small(spark):
    """Force large-table plans: treat no input as small, and broadcast only data that the library has counted."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, large_table_conf), mock.patch.object(
        sizing, "_BYTES_PER_ROW", -1
    ):
        yield


class InjectedFailure(Exception):
    pass


def fail_after_write(table):
    """Return a context manager that fails a job immediately after it writes rows for `table`."""
    original_attach = Change.attach

    def attach_or_fail(change, target, directories):
        if target.name == table.name:
            raise InjectedFailure(f"interrupted at {table.name}")
        original_attach(change, target, directories)

    return mock.patch.object(Change, "attach", attach_or_fail)


def arrow_table(ddl, rows):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(spark, table, rows):
    ddl = getattr(table, "ddl", table)
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def write_parquet_file(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(table.ddl, rows), path
    )


def records(df):
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def row_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    )


def collect_by_key(df, key, *columns):
    """Collect a dict mapping each unique `key` to one column's value, or to a tuple for multiple columns."""
    rows = records(df)
    by_key = {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def payment(name, after=timedelta(0), amount=100, account=1, **others):
    """Build a transaction row at `NOW + after`, defaulting to a successful debit in Mumbai at merchant 1."""
    return {
        "transaction_id": name,
        "account_id": account,
        "merchant_id": 1,
        "amount": None if amount is None else Decimal(str(amount)),
        "currency": "INR",
        "txn_time": NOW + after,
        "txn_type": "debit",
        "location_city": "Mumbai",
        "status": "success",
    } | others
