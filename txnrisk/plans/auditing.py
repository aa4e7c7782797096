"""Append account updates to the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit

from txnrisk.audit.entries import audit_account_changes
from txnrisk.functions.numbers import MONEY_TYPE
from txnrisk.operators.joins import anti_join_history, union_all
from txnrisk.plans.inserts import max_serial_key
from txnrisk.plans.merges import (
    LAST_CHANGES,
    merge_account_changes,
    with_superseded_flag,
)
from txnrisk.quality.account_changes import validate_account_changes
from txnrisk.quality.defaults import assign_keys
from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    AUDIT_LOG,
    CUSTOMERS,
    TXNS,
    Table,
    unconstrained_fields,
)
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Store, Writable

# Maps each appended audit entry to its source change.
AUDITED_CHANGES = Table(
    "audited_changes",
    ("change_id",),
    unconstrained_fields(change_id="bigint", log_id="bigint"),
)
CHANGE_LOG = Table(
    "account_change_log",
    ACCOUNT_CHANGES.key,
    ACCOUNT_CHANGES.pick() + unconstrained_fields(reason="string"),
)

SUPERSEDED_REASON = "arrived after a later change was applied"


def append_audit_entries(store: Writable, changes: DataFrame) -> None:
    """Append one audit entry for each unaudited update in `changes`. Existing entries are never modified."""
    with store.change() as change:
        unaudited_df = anti_join_history(
            change.read(AUDITED_CHANGES), changes, "change_id"
        ).distinct()
        entries_df = assign_keys(
            audit_account_changes(unaudited_df),
            AUDIT_LOG,
            after=max_serial_key(change, AUDIT_LOG),
        )
        change.append(AUDIT_LOG, entries_df)
        change.append(AUDITED_CHANGES, entries_df)


def apply_account_changes(store: Writable, changes: DataFrame) -> None:
    """Apply the changes in order and audit the updates in a single atomic commit.

    Each change is processed exactly once. A change that is invalid, or that arrives after a later change to its
    account was applied, is recorded in `CHANGE_LOG` with a `reason`.
    """
    with store.change() as change:
        new_df = anti_join_history(
            change.read(CHANGE_LOG), changes.distinct(), "change_id"
        )
        new_df = materialize(
            with_superseded_flag(change, LAST_CHANGES, new_df), "new-changes"
        )
        in_order_df, superseded_df = (
            new_df.filter(predicate).drop("overtaken")
            for predicate in ("NOT overtaken", "overtaken")
        )
        validated_df = validate_account_changes(
            in_order_df, *(change.read(table) for table in (ACCOUNTS, CUSTOMERS, TXNS))
        )
        logged_df = change.append(
            CHANGE_LOG,
            validated_df.unionByName(
                superseded_df.withColumn("reason", lit(SUPERSEDED_REASON))
            ),
        )
        accepted_df = logged_df.filter("reason IS NULL")
        merge_account_changes(change, accepted_df)
        append_audit_entries(change, accepted_df)


def accounts_with_audit_entries(store: Store) -> DataFrame:
    """Return each appended audit entry joined to its account's current state, plus accounts with no such entry."""
    entries_df = audited_changes(store).withColumn(
        "account_id", col("record_id").try_cast("long")
    )
    entry_columns = [
        "account_id",
        "change_id",
        "log_id",
        "old_data",
        "new_data",
        "old_balance",
        "new_balance",
    ]
    accounts_df = store.read(ACCOUNTS)
    # Use two joins because Spark cannot split a hot account's skewed partition in a full outer join.
    unaudited_df = accounts_df.join(
        entries_df.select("account_id").distinct(), "account_id", "left_anti"
    )
    return union_all(
        [
            entries_df.select(*entry_columns).join(accounts_df, "account_id", "left"),
            unaudited_df,
        ]
    )


def audited_changes(store: Store) -> DataFrame:
    """Return the appended audit entries with their `change_id` and the balances parsed from the old and new JSON."""
    snapshot = store.snapshot()
    entries_df = snapshot.read(AUDITED_CHANGES).join(snapshot.read(AUDIT_LOG), "log_id")
    balance_columns = [
        from_json(f"{prefix}_data", f"balance {MONEY_TYPE}")["balance"].alias(
            f"{prefix}_balance"
        )
        for prefix in ("old", "new")
    ]
    return entries_df.select("change_id", *AUDIT_LOG.columns, *balance_columns)
