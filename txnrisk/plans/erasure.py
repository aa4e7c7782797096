"""Delete payments and customers. Deletes cascade within the same commit, so readers never see orphaned rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from txnrisk.operators.joins import skew_join, bloom_filter_join, union_all
from txnrisk.plans.inserts import reserve_used_keys
from txnrisk.plans.intake import STATEMENT_LOG
from txnrisk.sources.folders import ALL_TIME, Period
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FRAUD_FLAGS,
    TXNS,
    Table,
    unconstrained_fields,
)
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Change, Snapshot, Writable

ERASURE_LOG = Table(
    "erasure_log",
    key=(),
    fields=unconstrained_fields(
        customer_id="string",
        outcome="string",
        accounts_deleted="bigint",
        blocking_txns="bigint",
    ),
)


def purge_where(store: Writable, condition: Column) -> None:
    """Delete the payments matching `condition` and cascade to every table that references them."""
    with store.change() as change:
        ids_df = materialize(
            change.read(TXNS).filter(condition).select("transaction_id"), "purged-ids"
        )
        _delete_payment_rows(change, ids_df, _tables_referencing_payments(change))
        change.delete_where(TXNS, condition)


def purge_transactions(store: Writable, requests: DataFrame) -> None:
    """For each 'purge' request, delete the account's payments after `after_time`, regardless of status.

    The delete cascades to flags, ledger copies, stored scores and any other table that references the payments.
    """
    purges_by_account = requests.filter("kind = 'purge'").groupBy(
        col("account_id").alias("purged_account")
    )
    purge_condition = (col("account_id") == col("purged_account")) & (
        col("txn_time") > col("after_time")
    )
    with store.change() as change:
        cutoffs_df = materialize(
            purges_by_account.agg(F.min("after_time").alias("after_time")),
            "purge-cutoffs",
        )
        period = Period.around(cutoffs_df, "after_time", ahead=None)
        # Tables with account and time columns join against the small set of cutoffs instead of the large set of IDs.
        tables = _tables_referencing_payments(change)
        cutoff_tables = [
            t
            for t in tables
            if {"account_id", "txn_time"} <= set(t.columns)
            and t.name != STATEMENT_LOG.name
        ]
        purged_df = change.read(TXNS, period).join(
            cutoffs_df, purge_condition, "left_semi"
        )
        purged_df = materialize(
            purged_df.select("transaction_id", "txn_time"), "purged-payments"
        )
        _delete_payment_rows(
            change,
            purged_df.select("transaction_id"),
            [table for table in tables if table not in cutoff_tables],
        )
        change.delete_matching(TXNS, cutoffs_df, purge_condition, found=purged_df)
        for table in cutoff_tables:
            change.delete_matching(
                table,
                cutoffs_df,
                purge_condition,
                period if table.layout.dated_by == "txn_time" else ALL_TIME,
            )


def purge_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the payments and flags deleted and remaining in `after`, for each account with payments in `before`."""
    dfs = []
    for snapshot, is_after in ((before, False), (after, True)):
        txns_df = snapshot.read(TXNS).withColumn("is_after", lit(is_after))
        flags_df = bloom_filter_join(
            snapshot.read(FRAUD_FLAGS), txns_df, "transaction_id"
        )
        dfs += [
            txns_df.select("account_id", "is_after", "txn_time"),
            flags_df.select("account_id", "is_after", "flag_id"),
        ]

    def count_non_null(column: str, condition: Column) -> Column:
        return count_if(condition & isnotnull(column))

    after_purge = col("is_after")
    return (
        union_all(dfs)
        .groupBy("account_id")
        .agg(
            (
                count_non_null("txn_time", ~after_purge)
                - count_non_null("txn_time", after_purge)
            ).alias("txns_deleted"),
            (
                count_non_null("flag_id", ~after_purge)
                - count_non_null("flag_id", after_purge)
            ).alias("flags_deleted"),
            count_non_null("txn_time", after_purge).alias("txns_left"),
            count_non_null("flag_id", after_purge).alias("flags_left"),
            F.max(when(after_purge, col("txn_time"))).alias("last_txn_time"),
        )
    )


def delete_customers(store: Writable, requests: DataFrame) -> DataFrame:
    """Delete each customer in a 'customer' request, along with their accounts, and return the logged outcomes.

    The outcome is 'unknown' if the customer does not exist, 'refused' if any of their accounts has a payment, and
    'deleted' otherwise.
    """
    requested_df = (
        requests.filter("kind = 'customer'").select("customer_id").dropna().distinct()
    )
    with store.change() as change:
        existing_df = change.read(CUSTOMERS).select(
            "customer_id", lit(True).alias("known")
        )
        accounts_df = skew_join(change.read(ACCOUNTS), requested_df, "customer_id")
        txn_counts_df = change.read(TXNS).groupBy("account_id").count()
        customer_stats = accounts_df.join(txn_counts_df, "account_id", "left").groupBy(
            "customer_id"
        )
        customer_stats = customer_stats.agg(
            count("*").alias("accounts"), F.sum("count").alias("blocking_txns")
        )
        candidates_df = (
            requested_df.join(existing_df, "customer_id", "left")
            .join(customer_stats, "customer_id", "left")
            .fillna(0)
        )

        outcome = (
            when(isnull("known"), "unknown")
            .when(col("blocking_txns") > 0, "refused")
            .otherwise("deleted")
        )
        accounts_deleted = when(outcome == "deleted", col("accounts")).otherwise(0)
        outcomes_df = change.append(
            ERASURE_LOG,
            candidates_df.withColumns(
                {"outcome": outcome, "accounts_deleted": accounts_deleted}
            ),
        )
        deleted_ids_df = outcomes_df.filter("outcome = 'deleted'").select("customer_id")
        reserve_used_keys(change, ACCOUNTS)
        change.delete_keys(ACCOUNTS, deleted_ids_df)
        change.delete_keys(CUSTOMERS, deleted_ids_df)
        return outcomes_df


def _tables_referencing_payments(change: Change) -> list[Table]:
    """Return all tables with a `transaction_id` column, excluding the ledger."""
    snapshot = change.snapshot()
    tables = [snapshot.table(name) for name in snapshot.tables if name != TXNS.name]
    return [table for table in tables if "transaction_id" in table.columns]


def _delete_payment_rows(
    change: Change, ids_df: DataFrame, tables: list[Table]
) -> None:
    """Delete the payments' rows from `tables`. The statement log keeps tombstones, so a rerun cannot reload them."""

    def redact_purged_rows(log_df: DataFrame) -> DataFrame:
        marked_df = log_df.join(
            ids_df.withColumn("purged", lit(True)), "transaction_id", "left"
        )
        return marked_df.withColumns(
            {name: when(isnull("purged"), col(name)) for name in TXNS.columns}
        )

    reserve_used_keys(change, FRAUD_FLAGS)
    for table in tables:
        if table.name == STATEMENT_LOG.name:
            change.rewrite(table, lambda _: True, redact_purged_rows)
        else:
            change.delete_keys(table, ids_df)
