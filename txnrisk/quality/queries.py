"""Data-quality checks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.operators.joins import union_all
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.quality import constraints, signups
from txnrisk.quality.defaults import assign_keys, max_key
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    MASTER_FEED,
    MERCHANTS,
    STORED_TABLES,
    TXN_FEED,
    TXNS,
)
from txnrisk.sources.tables import read_table, read_tables

# (child, parent) pairs, where the child table references the parent's primary key.
FOREIGN_KEY_RELATIONS = (
    (ACCOUNTS, CUSTOMERS),
    (TXNS, ACCOUNTS),
    (TXNS, MERCHANTS),
    (FRAUD_FLAGS, TXNS),
    (TXN_FEED, ACCOUNTS),
    (TXN_FEED, MERCHANTS),
    (FLAG_REVIEWS, FRAUD_FLAGS),
)


def check_txn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment feed's violations of the ledger's column constraints."""
    return constraints.check_rows(
        read_table(spark, data_dir, TXN_FEED), TXNS, identify_by=TXN_FEED.key
    ).distinct()


def check_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the violations for each invalid sign-up line."""
    return signups.check_signups(read_table(spark, data_dir, MASTER_FEED))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction IDs, customer IDs and emails in the feeds that would violate a unique constraint."""
    txn_feed, master_feed, txns, customers = read_tables(
        spark, data_dir, TXN_FEED, MASTER_FEED, TXNS, CUSTOMERS
    )
    payment_keys = materialize_if_large(
        txn_feed.select(*TXN_FEED.key, "transaction_id").distinct(), "payment-ids"
    )
    customer_keys = materialize_if_large(
        signups.extract_payload_values(
            master_feed, CUSTOMERS, ["customer_id", "email"]
        ),
        "customer-keys",
    )

    def find_duplicates(key: str, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        duplicates = constraints.check_unique(
            incoming.dropna(subset=key), [key], stored
        )
        return duplicates.select(lit(key), "*").toDF(
            "key_name", "key_value", "feed_rows", "stored_rows"
        )

    return union_all(
        [
            find_duplicates("transaction_id", payment_keys, txns),
            find_duplicates("customer_id", customer_keys, customers),
            find_duplicates("email", customer_keys, customers),
        ]
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in stored tables and feeds that have no matching parent row."""
    orphans = []
    for child, parent in FOREIGN_KEY_RELATIONS:
        (column,) = parent.key
        child_df = read_table(spark, data_dir, child)
        if child.name not in STORED_TABLES:
            child_df = child_df.select(*child.key, column).distinct()
        missing_keys = constraints.check_references(
            child_df, column, read_table(spark, data_dir, parent)
        )
        fk_name = lit(f"{child.name}.{column}").alias("link")
        orphans.append(
            missing_keys.select(
                fk_name, col(column).cast("string").alias("missing_key"), "orphan_rows"
            )
        )
    return union_all(orphans)


def apply_customer_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid customer sign-ups as typed rows, with defaults and generated IDs for omitted fields."""
    customers = signups.valid_signups(
        read_table(spark, data_dir, MASTER_FEED), CUSTOMERS
    )
    return customers.select(
        "line_id", "customer_id", "given_id", *CUSTOMERS.columns[1:]
    )


def assign_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid account sign-ups with serial keys in arrival order, continuing from the largest stored key."""
    feed, accounts = read_tables(spark, data_dir, MASTER_FEED, ACCOUNTS)
    new_accounts = materialize_if_large(
        signups.valid_signups(feed, ACCOUNTS), "new-accounts"
    ).orderBy("line_id")
    return assign_keys(
        new_accounts, ACCOUNTS, after=max_key(accounts, ACCOUNTS)
    ).select("line_id", *ACCOUNTS.columns)
