"""Merge change feeds into the stored tables.

The store tracks the last change merged into each row, so an older change arriving in a later call is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from txnrisk.operators.ranking import latest_rows
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.plans.inserts import reserve_used_keys
from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    Table,
)
from txnrisk.sources.store import Change, Writable

LAST_REVIEWS = Table(
    "last_flag_reviews", FRAUD_FLAGS.key, FLAG_REVIEWS.pick("flag_id", "review_id")
)
LAST_CHANGES = Table(
    "last_account_changes",
    ACCOUNTS.key,
    ACCOUNT_CHANGES.pick("account_id", "change_id"),
)


def merge_flag_reviews(store: Writable, reviews: DataFrame) -> None:
    """Update each flag with its latest review's status and notes, even if false or null. Unknown flags are ignored."""
    review_columns = ["reviewed", "reviewer_notes"]
    with store.change() as change:
        latest_df = with_superseded_flag(
            change, LAST_REVIEWS, latest_rows(reviews, "flag_id", "review_id")
        )
        updates_df = latest_df.filter("NOT overtaken").select(
            "flag_id", "review_id", *review_columns
        )
        merged_df = materialize_if_large(
            change.read(FRAUD_FLAGS).drop(*review_columns).join(updates_df, "flag_id"),
            "reviewed-flags",
        )
        change.upsert(LAST_REVIEWS, merged_df)
        change.upsert(FRAUD_FLAGS, merged_df)


def merge_account_changes(store: Writable, changes: DataFrame) -> None:
    """Apply each account's latest committed change: delete the account, or upsert `new_row` as is."""
    is_delete = col("op") == "DELETE"
    valid_df = changes.filter(
        is_delete | (col("op").isin("INSERT", "UPDATE") & isnotnull("new_row"))
    )
    with store.change() as change:
        latest_df = with_superseded_flag(
            change, LAST_CHANGES, latest_rows(valid_df, "account_id", "change_id")
        )
        updates_df = materialize_if_large(
            latest_df.filter("NOT overtaken").select(
                "account_id", "change_id", "op", "new_row.*"
            ),
            "changes",
        )
        reserve_used_keys(change, ACCOUNTS)
        change.upsert(LAST_CHANGES, updates_df)
        change.upsert(ACCOUNTS, updates_df, keep=~is_delete)


def with_superseded_flag(
    change: Change, last_merged_table: Table, rows: DataFrame
) -> DataFrame:
    """Add an `overtaken` column that is true if this change, or a later one for the same key, is already merged."""
    key_col, sequence_col = last_merged_table.columns
    joined_df = rows.join(
        change.read(last_merged_table).withColumnRenamed(sequence_col, "_last"),
        key_col,
        "left",
    )
    return joined_df.withColumn(
        "overtaken", (col(sequence_col) <= col("_last")).eqNullSafe(True)
    ).drop("_last")
