"""Ingest the raw feeds. Outcomes are logged in the same commit as the accepted rows, so nothing is processed twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from txnrisk.operators.joins import skew_join, prefilter_history, anti_join_history
from txnrisk.plans.inserts import append_derived
from txnrisk.plans.layout import append_payments, payments_by_id
from txnrisk.quality.signups import DUPLICATE, STORED, resolve_signup_outcomes
from txnrisk.quality.statements import ACCEPTED, INVALID, resolve_statement_outcomes
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    MASTER_FEED,
    MERCHANTS,
    TXN_FEED,
    TXNS,
    Table,
    unconstrained_fields,
)
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Change, Writable

LATE_ARRIVAL_REASON = "arrived after its statement was decided"

_DECISION_FIELDS = unconstrained_fields(outcome="string", reason="string")

# Rejected rows are logged in full. Accepted rows log only their keys, since their data is in the target table.
STATEMENT_LOG = Table("statement_log", TXN_FEED.key, TXN_FEED.pick() + _DECISION_FIELDS)
SIGNUP_LOG = Table(
    "signup_log",
    MASTER_FEED.key,
    MASTER_FEED.pick() + _DECISION_FIELDS + CUSTOMERS.pick("customer_id", "email"),
)


def load_txn_feed(store: Writable, feed: DataFrame) -> DataFrame:
    """Append the feed's valid statements to the ledger, including late-arriving ones, and return the stored rows."""
    with store.change() as change:
        return append_payments(change, ingest_statements(change, feed))


def ingest_statements(change: Change, feed: DataFrame) -> DataFrame:
    """Validate and log new statements, and return the accepted feed rows for the caller to append.

    Duplicates of previously logged rows are skipped. Any other row of an already processed statement is rejected and
    logged as a late arrival.
    """
    logged_keys_df = prefilter_history(
        change.read(STATEMENT_LOG).select(*TXN_FEED.key), feed, "statement_id"
    )
    processed_df = logged_keys_df.groupBy("statement_id").agg(
        lit(True).alias("settled")
    )
    unlogged_df = feed.distinct().join(logged_keys_df, list(TXN_FEED.key), "left_anti")
    unlogged_df = materialize(
        skew_join(unlogged_df, processed_df, "statement_id", "left"), "new-feed-rows"
    )
    new_df, late_df = (
        unlogged_df.filter(predicate).drop("settled")
        for predicate in ("settled IS NULL", "settled")
    )
    outcomes_df = resolve_statement_outcomes(
        new_df, payments_by_id(change), change.read(ACCOUNTS), change.read(MERCHANTS)
    )
    late_outcomes_df = late_df.withColumns(
        {"outcome": lit(INVALID), "reason": lit(LATE_ARRIVAL_REASON)}
    )
    outcomes_df = materialize(
        outcomes_df.unionByName(late_outcomes_df), "decided-statements"
    )
    is_accepted = col("outcome") == ACCEPTED
    non_key_columns = [name for name in TXNS.columns if name not in TXNS.key]
    change.append(
        STATEMENT_LOG,
        outcomes_df.withColumns(
            {name: when(~is_accepted, col(name)) for name in non_key_columns}
        ),
    )
    return outcomes_df.filter(is_accepted).select(*TXN_FEED.columns)


def rejected_statements(store: Writable) -> DataFrame:
    """Return the rows of all rejected statements, with the rejection reason."""
    return store.read(STATEMENT_LOG).filter(col("outcome") != ACCEPTED)


def load_master_feed(store: Writable, feed: DataFrame) -> DataFrame:
    """Insert the feed's new sign-ups into customers, accounts and merchants, and return their log rows."""
    with store.change() as change:
        log_df = change.read(SIGNUP_LOG)
        is_stored = col("outcome") == STORED
        is_duplicate = col("outcome") == DUPLICATE
        duplicate_keys_df = log_df.filter(is_duplicate).select("customer_id", "email")
        outcomes_df = resolve_signup_outcomes(
            anti_join_history(log_df, feed, "line_id"),
            change.read(CUSTOMERS),
            duplicate_keys_df,
        )
        outcomes_df = materialize(outcomes_df, "decided-signups")

        def get_accepted_rows(table: Table) -> DataFrame:
            return outcomes_df.filter(
                is_stored & (col("target_table") == table.name)
            ).select("line_id", f"{table.name}.*")

        change.append(CUSTOMERS, get_accepted_rows(CUSTOMERS))
        for table in (ACCOUNTS, MERCHANTS):
            append_derived(change, table, get_accepted_rows(table).orderBy("line_id"))
        duplicate_key_exprs = {
            name: when(is_duplicate, col(f"customers.{name}"))
            for name in duplicate_keys_df.columns
        }
        rejected_payload = when(~is_stored, col("payload"))
        return change.append(
            SIGNUP_LOG,
            outcomes_df.withColumns(
                {"payload": rejected_payload, **duplicate_key_exprs}
            ),
        )
