"""Validate account changes as if they were applied sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from txnrisk.operators.joins import skew_join, prefilter_history
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.slicing import find_hot_keys
from txnrisk.operators.timeline import LastNonNull, with_window_features
from txnrisk.quality.constraints import first_violation, value_violation
from txnrisk.sources.schemas import ACCOUNT_DETAIL_FIELDS

_INSERT = "INSERT"
_UPDATE = "UPDATE"
_DELETE = "DELETE"


def validate_account_changes(
    changes: DataFrame, accounts: DataFrame, customers: DataFrame, txns: DataFrame
) -> DataFrame:
    """Return each change with its rejection `reason` (null if valid) and a recomputed `old_row`.

    `changes` must already be deduplicated and is evaluated in `change_id` order. An insert requires that the account
    does not exist; an update or delete requires that it does. A new row must satisfy the table's constraints, and an
    account with payments cannot be deleted.
    """
    op, new_row = col("op"), col("new_row")
    stored_rows = accounts.select(
        "account_id",
        struct(*(field.name for field in ACCOUNT_DETAIL_FIELDS)).alias("stored_row"),
    )
    owners = customers.select("customer_id", lit(True).alias("owner_known"))
    accounts_with_txns = prefilter_history(
        txns.select("account_id"), changes.filter(op == _DELETE), "account_id"
    ).distinct()
    enriched = changes.withColumn("customer_id", new_row["customer_id"]).join(
        owners, "customer_id", "left"
    )
    enriched = skew_join(
        enriched, accounts_with_txns.withColumn("pays", lit(True)), "account_id", "left"
    )
    enriched = enriched.join(stored_rows, "account_id", "left")

    field_violation = first_violation(
        {
            field.name: value_violation(field, new_row[field.name])
            for field in ACCOUNT_DETAIL_FIELDS
        }
    )
    row_violation = (
        when(~op.isin(_INSERT, _UPDATE, _DELETE), "op: list")
        .when(op == _DELETE, when(col("pays"), "account_id: has payments"))
        .when(new_row.isNull(), "new_row: required")
        .otherwise(
            coalesce(
                field_violation, when(isnull("owner_known"), "customer_id: orphan")
            )
        )
    )
    hot_keys = find_hot_keys(changes, ["account_id"])
    is_valid = isnull("reason")

    # The account exists after an otherwise valid insert and is absent after such a delete, even if it was skipped.
    existence_features = {
        "present": LastNonNull(when(is_valid & (op != _UPDATE), op == _INSERT))
    }
    with_existence = with_window_features(
        enriched.withColumn("reason", row_violation),
        ["account_id"],
        ["change_id"],
        existence_features,
        hot_keys,
    )
    account_exists = coalesce("present", isnotnull("stored_row"))
    key_violation = when(account_exists & (op == _INSERT), "account_id: duplicate")
    key_violation = key_violation.when(
        ~account_exists & (op != _INSERT), "account_id: unknown"
    )
    validated = materialize_if_large(
        with_existence.withColumn("reason", coalesce("reason", key_violation)),
        "decided-changes",
    )

    last_row_features = {"last_row": LastNonNull(when(is_valid, new_row))}
    versions = with_window_features(
        validated, ["account_id"], ["change_id"], last_row_features, hot_keys
    )
    old_row = when(account_exists, coalesce("last_row", "stored_row"))
    return versions.withColumn("old_row", old_row).select(*changes.columns, "reason")
