"""Defaults and generated keys for columns omitted from an insert. Supplied columns are unchanged, including nulls."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_user, lit

from txnrisk.functions.clock import timestamp_literal
from txnrisk.functions.keys import deterministic_uuid
from txnrisk.operators.numbering import assign_row_numbers
from txnrisk.sources.schemas import Field, GeneratedDefault, Table


def default_value(field: Field, now: Column, user: str | None = None) -> Column:
    """Return the default for an omitted column, or null if it has no default or is a generated key."""
    if field.default is GeneratedDefault.NOW:
        return now
    if field.default is GeneratedDefault.USER:
        return current_user() if user is None else lit(user)
    return lit(None if field.is_generated_key else field.default).cast(field.type)


def apply_defaults(
    rows: DataFrame, table: Table, now: datetime | None = None, user: str | None = None
) -> DataFrame:
    """Add defaults for the columns of `table` missing from `rows`. Generated keys are left to `assign_keys`."""
    missing_fields = [
        field
        for field in table.fields
        if field.name not in rows.columns and not field.is_generated_key
    ]
    now_col = timestamp_literal(now)
    return rows.withColumns(
        {field.name: default_value(field, now_col, user) for field in missing_fields}
    )


def assign_keys(rows: DataFrame, table: Table, after: int = 0) -> DataFrame:
    """Add the key column if it is missing, using new UUIDs or consecutive serial keys from `after + 1` in row order."""
    (key,) = table.key
    if key in rows.columns:
        return rows
    numbered = assign_row_numbers(rows, key, after)
    if table.field(key).default is GeneratedDefault.UUID:
        return numbered.withColumn(key, deterministic_uuid(lit(uuid.uuid4().hex), key))
    return numbered


def max_key(rows: DataFrame, table: Table) -> int:
    """Return the largest serial key in `rows`, or 0 if there are none."""
    return rows.agg(F.max(*table.key)).first()[0] or 0
