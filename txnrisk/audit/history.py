"""Account history analyses based on the audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from txnrisk.audit.entries import parse_account_updates
from txnrisk.detection.payments import successful
from txnrisk.operators.joins import skew_join, union_all
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.slicing import find_hot_keys
from txnrisk.operators.timeline import (
    LastNonNull,
    RunningAggregate,
    Shifted,
    with_window_features,
)
from txnrisk.sources.schemas import ACCOUNTS, unconstrained_fields
from txnrisk.sources.scratch import materialize

STATE_FIELDS = ACCOUNTS.pick(
    "customer_id", "account_type", "balance", "currency", "is_active"
)

# Schema for rendering values as strings: a wide decimal fits any balance, and `opened_at` keeps its original format.
_DISPLAY_FIELDS = ACCOUNTS.pick(
    "customer_id", "account_type", "currency", "is_active"
) + unconstrained_fields(balance="decimal(38,2)", opened_at="string")


def audit_field_changes(audit_log: DataFrame) -> DataFrame:
    """Return one row per account update and changed field, with the old and new values as strings."""
    field_structs = [
        struct(
            lit(field.name).alias("field_name"),
            *(
                col(side)[field.name].cast("string").alias(f"{side}_value")
                for side in ("old", "new")
            ),
        )
        for field in _DISPLAY_FIELDS
    ]
    updates = parse_account_updates(
        audit_log.filter("old_data IS DISTINCT FROM new_data"), _DISPLAY_FIELDS
    )
    exploded = updates.select(
        "log_id", inline(array(*field_structs)), "record_id", "changed_at", "changed_by"
    )
    return exploded.filter("old_value IS DISTINCT FROM new_value")


def account_version_history(audit_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each audited account. Version 0 is the state before its first update."""
    updates = parse_account_updates(
        audit_log.filter("changed_at IS NOT NULL"), STATE_FIELDS
    ).drop("changed_by")
    features = {
        "version_no": RunningAggregate(F.sum, lit(1)),
        "valid_to": Shifted(col("changed_at"), 1),
    }
    hot_keys = find_hot_keys(audit_log, ["record_id"])
    versioned = with_window_features(
        updates, ["record_id"], ["changed_at", "log_id"], features, hot_keys
    )

    def build_version(
        version_no: Column, start: Column, end: Column, state_col: str
    ) -> Column:
        return struct(
            version_no.alias("version_no"),
            start.alias("valid_from"),
            end.alias("valid_to"),
            f"{state_col}.*",
        )

    version_no = col("version_no")
    changed_at = col("changed_at")
    updated = build_version(version_no, changed_at, col("valid_to"), "new")
    original = build_version(
        version_no - 1, lit(None).cast("timestamp"), changed_at, "old"
    )
    versions = when(version_no == 1, array(original, updated)).otherwise(array(updated))
    return versioned.select("record_id", inline(versions))


def audit_chain_breaks(audit_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Detect account changes that bypassed the audit log, listing the affected fields in `changed_fields`.

    A 'gap' is an entry whose old state differs from the previous entry's new state. An account's last entry is
    'stale' if its new state differs from the current account row.
    """
    updates = parse_account_updates(audit_log, STATE_FIELDS).select(
        "log_id", "record_id", "old", "new"
    )
    features = {
        "previous": Shifted(col("new"), -1),
        "next_log_id": Shifted(col("log_id"), 1),
    }
    windowed = with_window_features(
        updates,
        ["record_id"],
        ["log_id"],
        features,
        find_hot_keys(audit_log, ["record_id"]),
    )

    is_last = isnull("next_log_id")
    gap_fields = _differing_fields("previous", "old")
    current_state = accounts.select(
        col("account_id").cast("string").alias("record_id"),
        struct(*(field.name for field in STATE_FIELDS)).alias("stored"),
    )
    candidates = windowed.filter(is_last | (gap_fields != "")).join(
        current_state, "record_id", "left"
    )
    breaks = create_map(
        lit("gap"),
        gap_fields,
        lit("stale"),
        when(is_last, _differing_fields("stored", "new")),
    )
    exploded = candidates.select(
        "log_id", "record_id", explode(breaks).alias("break_kind", "changed_fields")
    )
    return exploded.filter("changed_fields != ''").select(
        "log_id", "break_kind", "record_id", "changed_fields"
    )


def payments_on_inactive_accounts(
    txns: DataFrame, audit_log: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return successful payments made on inactive accounts, with the as-of balance and the supporting audit entry.

    The as-of state comes from the latest update at or before the payment, falling back to the before image of the
    first update and then to the current account row. The as-of join only covers accounts that were ever inactive.
    """
    account_id = col("record_id").try_cast("long")
    valid_log = audit_log.filter(
        isnotnull("changed_at") & (account_id.cast("string") == col("record_id"))
    )
    updates = parse_account_updates(
        valid_log, ACCOUNTS.pick("is_active", "balance")
    ).select(
        account_id.alias("account_id"),
        col("changed_at").alias("txn_time"),
        "log_id",
        *(struct(f"{side}.*", "log_id").alias(side) for side in ("old", "new")),
    )
    updates = materialize(updates, "account-states")

    audit_summary = updates.groupBy("account_id").agg(
        min_by("old", struct("txn_time", "log_id")).alias("original"),
        bool_or(~col("new.is_active")).alias("deactivated"),
    )
    current_state = struct(
        "is_active", "balance", lit(None).cast("long").alias("log_id")
    )
    initial_states = accounts.join(audit_summary, "account_id", "full").withColumn(
        "original", coalesce("original", current_state)
    )
    ever_inactive = initial_states.filter(
        col("deactivated") | ~col("original.is_active")
    ).select("account_id", "original")

    payments = successful(txns).select(
        "transaction_id", "account_id", "txn_time", "amount"
    )
    events = union_all([payments, updates.drop("old")]).withColumn(
        "is_payment", isnull("new")
    )
    events = skew_join(
        events.fillna({"log_id": 0, "transaction_id": ""}), ever_inactive, "account_id"
    )
    order_cols = ["txn_time", "is_payment", "log_id", "transaction_id"]
    features = {"latest": LastNonNull(col("new"))}
    filled = with_window_features(
        materialize_if_large(events, "account-events"),
        ["account_id"],
        order_cols,
        features,
    )
    as_of_state = coalesce("latest", "original")
    return filled.filter(col("is_payment") & ~as_of_state["is_active"]).select(
        *payments.columns,
        as_of_state["balance"].alias("balance_then"),
        as_of_state["log_id"].alias("log_id"),
    )


def _differing_fields(expected_col: str, actual_col: str) -> Column:
    """Return the comma-separated state fields that differ between two structs, or null if `expected_col` is null."""
    names = [field.name for field in STATE_FIELDS]
    differing = [
        when(~col(expected_col)[name].eqNullSafe(col(actual_col)[name]), name)
        for name in names
    ]
    return when(isnotnull(expected_col), concat_ws(", ", *differing))
