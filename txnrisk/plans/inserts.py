"""Insert typed rows into the stored tables, applying defaults, assigning keys and enforcing constraints."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.arrival import check_new_transactions
from txnrisk.plans.layout import append_payments
from txnrisk.quality import constraints
from txnrisk.quality.defaults import apply_defaults, assign_keys, max_key
from txnrisk.sources.schemas import (
    FRAUD_FLAGS,
    STORED_TABLES,
    TXNS,
    GeneratedDefault,
    Table,
)
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Change, Writable

_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint. None of the rows are written."""


def append_rows(
    store: Writable,
    table: Table,
    rows: DataFrame,
    now: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Insert `rows` atomically and return them as stored. Omitted columns take their defaults.

    Raises `ConstraintViolation` and writes nothing if any value, unique or foreign key constraint is violated.
    """
    if unknown_columns := sorted(set(rows.columns) - set(table.columns)):
        raise ConstraintViolation(
            f"{table.name} has no column {', '.join(unknown_columns)}"
        )
    with store.change() as change:
        staged_df = materialize(
            _with_keys_and_defaults(change, table, rows, now, user), "offered-rows"
        )
        require_no_violations(
            constraints.check_rows(staged_df, table), f"{table.name}: invalid values"
        )
        typed_df = staged_df.select(
            *(col(field.name).cast(field.type) for field in table.fields)
        )
        for message, violations_df in _key_checks(change, table, typed_df):
            require_no_violations(violations_df, f"{table.name}: {message}")
        return (
            append_payments(change, typed_df)
            if table is TXNS
            else change.append(table, typed_df)
        )


def insert_transactions(
    store: Writable,
    rows: DataFrame,
    now: datetime | None = None,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Atomically insert payments and the flags raised by the insert-time fraud check. Returns the flags."""
    with store.change() as change:
        ledger_df = change.read(TXNS)
        inserted_df = append_rows(change, TXNS, rows, now)
        return append_derived(
            change,
            FRAUD_FLAGS,
            check_new_transactions(inserted_df, ledger_df, now, config),
        )


def append_derived(change: Change, table: Table, rows: DataFrame) -> DataFrame:
    """Insert rows that a job has computed or validated, applying defaults and keys but skipping constraint checks."""
    return change.append(table, _with_keys_and_defaults(change, table, rows))


def max_serial_key(change: Change, table: Table) -> int:
    """Return the highest serial key ever used in `table`, including deleted rows."""
    return max(
        change.mark(f"serial:{table.name}", 0), max_key(change.read(table), table)
    )


def reserve_used_keys(change: Change, table: Table) -> None:
    """Record the serial key high-water mark. Call this before deleting rows, so that their keys are never reused."""
    change.set_mark(f"serial:{table.name}", max_serial_key(change, table))


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    if examples := violations_df.take(_MAX_ERROR_EXAMPLES):
        raise ConstraintViolation(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def _with_keys_and_defaults(
    change: Change,
    table: Table,
    rows: DataFrame,
    now: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    is_serial = table.field(*table.key).default is GeneratedDefault.SERIAL
    keyed_df = assign_keys(
        rows, table, after=max_serial_key(change, table) if is_serial else 0
    )
    return apply_defaults(keyed_df, table, now, user)


def _key_checks(
    change: Change, table: Table, rows: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    for field in table.fields:
        if field.unique or field.name in table.key:
            yield f"repeated {field.name}", constraints.check_unique(
                rows, [field.name], change.read(table)
            )
        if field.parent:
            parent_df = change.read(STORED_TABLES[field.parent])
            yield f"unknown {field.name}", constraints.check_references(
                rows, field.name, parent_df
            )
