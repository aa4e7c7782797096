"""Create, populate and profile a store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
)

from txnrisk.operators.joins import union_all
from txnrisk.plans.layout import rewrite_ledger_copies
from txnrisk.sources import synthetic
from txnrisk.sources.schemas import ACCOUNTS, CUSTOMERS, MERCHANTS, STORED_TABLES, TXNS
from txnrisk.sources.store import Store, Writable
from txnrisk.sources.tables import read_table
from txnrisk.tuning.scenarios import SCENARIOS, inject_scenarios


def create_tables(store: Writable) -> None:
    """Drop all existing tables in the store and create the seven base tables, empty."""
    with store.change() as change:
        change.clear()
        for table in STORED_TABLES.values():
            change.attach(table, [])


def load_tables(store: Writable, data_dir: str) -> None:
    """Copy the seven tables from `data_dir` into the store, unchanged."""
    with store.change() as change:
        for table in STORED_TABLES.values():
            change.replace(table, read_table(change.spark, data_dir, table))
        rewrite_ledger_copies(change)


def seed_store(
    store: Writable, sizes: synthetic.Sizes, now: datetime, seed: int = 0
) -> None:
    """Seed a new store with synthetic data, injecting one fraud scenario into each of the first six accounts."""
    customers, accounts, merchants = synthetic.generate_dimensions(
        store.spark, sizes, now, seed
    )
    targets = accounts.select("account_id", (col("account_id") - 1).alias("scenario"))
    txns = inject_scenarios(
        synthetic.generate_transactions(store.spark, sizes, now, seed),
        targets.filter(col("scenario") < len(SCENARIOS)),
        now,
        merchant_id=1,
        watchlisted_merchant_id=synthetic.WATCHLISTED_POSITIONS[0],
    )
    with store.change() as change:
        for table, df in {
            CUSTOMERS: customers,
            ACCOUNTS: accounts,
            MERCHANTS: merchants,
            TXNS: txns,
        }.items():
            change.replace(table, df)
        rewrite_ledger_copies(change)


def profile_store(store: Store) -> DataFrame:
    """Return the `row_count` and `null_count` of every column in the seven tables."""
    snapshot = store.snapshot()
    profiles = []
    for name, table in STORED_TABLES.items():
        null_counts = map_from_arrays(
            lit(table.columns), array(*(count_if(isnull(c)) for c in table.columns))
        )
        counts = snapshot.read(table).agg(lit(name), count("*"), null_counts)
        profiles.append(counts.toDF("table_name", "row_count", "nulls"))
    column_stats = union_all(profiles).select(
        "*", explode("nulls").alias("column_name", "null_count")
    )
    return column_stats.select("table_name", "column_name", "row_count", "null_count")
