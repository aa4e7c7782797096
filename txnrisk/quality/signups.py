"""Parse and validate raw JSON sign-ups for customers, accounts and merchants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    struct,
    substring_index,
    unix_micros,
    when,
)

from txnrisk.functions import json_values
from txnrisk.functions.keys import deterministic_uuid
from txnrisk.functions.numbers import MONEY_TYPE
from txnrisk.operators.joins import skew_join, prefilter_history, union_all
from txnrisk.operators.sizing import spread
from txnrisk.quality.constraints import (
    first_violation,
    list_violations,
    value_violation,
)
from txnrisk.quality.defaults import default_value
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    MERCHANTS,
    Field,
    GeneratedDefault,
    Table,
)
from txnrisk.sources.scratch import materialize

TARGET_TABLES = (CUSTOMERS, ACCOUNTS, MERCHANTS)
UNREADABLE = "unreadable"
INVALID = "invalid"
DUPLICATE = "duplicate"
ORPHAN = "orphan"
STORED = "stored"


def check_signups(feed: DataFrame) -> DataFrame:
    """List each line's violations as `column_name` and `violation`. A malformed line reports only 'unreadable'."""
    return list_violations(
        _parse_payloads(spread(feed), TARGET_TABLES),
        ["line_id"],
        _violations(TARGET_TABLES),
    ).distinct()


def valid_signups(feed: DataFrame, table: Table) -> DataFrame:
    """Return the valid lines for `table` as typed rows with their `line_id`, applying defaults to omitted fields.

    Serial keys are excluded. For tables with a UUID key, `given_id` holds the ID supplied in the payload, if any.
    """
    lines = _parse_payloads(feed.filter(_targets_table(table)).distinct(), [table])
    valid_lines = lines.filter(first_violation(_violations([table])).isNull())
    return valid_lines.select("line_id", _typed_row(table).alias("row")).select(
        "line_id", "row.*"
    )


def extract_payload_values(
    feed: DataFrame, table: Table, names: Sequence[str]
) -> DataFrame:
    """Extract the named string fields from each parseable line for `table`, even if the line is otherwise invalid."""
    lines = spread(feed.filter(_targets_table(table)))
    lines = json_values.parse_json_object(
        lines, "json", "payload", dict.fromkeys(names, "string")
    )
    return lines.select(
        "line_id", *(col(f"json.{name}.value").alias(name) for name in names)
    ).distinct()


def resolve_signup_outcomes(
    feed: DataFrame, customers: DataFrame, rejected_keys: DataFrame
) -> DataFrame:
    """Determine each line's outcome as if the lines were inserted sequentially in `line_id` order.

    Adds `outcome` ('unreadable', 'invalid', 'duplicate', 'orphan' or 'stored'), the rejection `reason`, and the
    typed row in a struct named after its table. `rejected_keys` holds the `customer_id` and `email` of lines
    previously rejected as duplicates; these conflict with later lines just as stored customers do.
    """
    violation = first_violation(_violations(TARGET_TABLES))
    lines = materialize(
        _parse_payloads(feed.distinct(), TARGET_TABLES).withColumn("fault", violation),
        "signups",
    )
    lines = lines.withColumns(
        {
            table.name: when(_targets_table(table), _typed_row(table))
            for table in TARGET_TABLES
        }
    ).drop("json")
    valid_lines = lines.filter("fault IS NULL")

    new_customers = valid_lines.filter(_targets_table(CUSTOMERS)).select(
        "line_id", "customers.customer_id", "customers.email"
    )
    existing_keys = customers.select(*rejected_keys.columns).unionByName(rejected_keys)
    checked_customers = new_customers
    for key in ("customer_id", "email"):
        checked_customers = _with_key_conflict_flag(
            checked_customers, key, existing_keys, new_customers
        )
    conflict_key = when(col("customer_id_held"), "customer_id").when(
        col("email_held"), "email"
    )
    duplicates = checked_customers.select(
        "line_id", concat(conflict_key, lit(f": {DUPLICATE}")).alias("conflict")
    ).dropna()

    new_accounts = valid_lines.filter(_targets_table(ACCOUNTS)).select(
        "line_id", "accounts.customer_id"
    )
    checked_accounts = _with_key_conflict_flag(
        new_accounts,
        "customer_id",
        customers,
        checked_customers.filter(conflict_key.isNull()),
    )
    orphans = checked_accounts.filter("NOT customer_id_held").select(
        "line_id", lit(f"customer_id: {ORPHAN}").alias("conflict")
    )

    reason = coalesce("fault", "conflict")
    violation_type = substring_index(reason, ": ", -1)
    outcome = when(reason.isNull(), STORED).when(
        violation_type.isin(UNREADABLE, DUPLICATE, ORPHAN), violation_type
    )
    with_conflicts = lines.join(duplicates.union(orphans), "line_id", "left")
    return with_conflicts.withColumns(
        {"outcome": outcome.otherwise(INVALID), "reason": reason}
    ).drop("fault", "conflict")


def _with_key_conflict_flag(
    lines: DataFrame, key: str, stored: DataFrame, other_lines: DataFrame
) -> DataFrame:
    """Add `<key>_held`, true if the line's key exists in `stored` or in `other_lines` with a lower `line_id`."""
    occurrences = union_all(
        [
            other_lines.select(key, "line_id"),
            prefilter_history(stored.select(key), lines, key),
        ]
    )
    first_seen = occurrences.groupBy(key).agg(
        F.min("line_id").alias("_first"), bool_or(isnull("line_id")).alias("_stored")
    )
    key_exists = coalesce(col("_stored") | (col("_first") < col("line_id")), lit(False))
    return (
        skew_join(lines, first_seen, key, "left")
        .withColumn(f"{key}_held", key_exists)
        .drop("_first", "_stored")
    )


def _payload_fields(table: Table) -> list[Field]:
    return [
        field for field in table.fields if field.default is not GeneratedDefault.SERIAL
    ]


def _parse_payloads(feed: DataFrame, tables: Sequence[Table]) -> DataFrame:
    field_types = {
        field.name: field.type for table in tables for field in _payload_fields(table)
    }
    return json_values.parse_json_object(feed, "json", "payload", field_types)


def _targets_table(table: Table) -> Column:
    return col("target_table") == table.name


def _violations(tables: Sequence[Table]) -> dict[str, Column]:
    is_known_target = coalesce(
        col("target_table").isin(*(table.name for table in tables)), lit(False)
    )
    is_parsed = col("json").isNotNull()
    violations = {
        "target_table": when(~is_known_target, UNREADABLE),
        "payload": when(is_known_target & ~is_parsed, UNREADABLE),
    }
    for table in tables:
        for field in _payload_fields(table):
            table_violation = when(
                _targets_table(table) & is_parsed, _field_violation(field)
            )
            violations[field.name] = table_violation.otherwise(
                violations.get(field.name)
            )
    return violations


def _field_violation(field: Field) -> Column:
    json_field = col(f"json.{field.name}")
    # A number that overflows a money column is a range violation, not a type violation.
    cast_violation = (
        when(json_values.is_number(json_field), "range").otherwise("type")
        if field.type == MONEY_TYPE
        else "type"
    )
    violation = when(
        json_values.is_type_mismatch(json_field), cast_violation
    ).otherwise(value_violation(field, json_field["value"]))
    return (
        violation
        if field.default is None
        else when(~json_values.is_missing(json_field), violation)
    )


def _typed_row(table: Table) -> Column:
    columns = []
    for field in _payload_fields(table):
        json_field = col(f"json.{field.name}")
        default = default_value(field, col("received_at"))
        if field.default is GeneratedDefault.UUID:
            columns.append(json_field["value"].alias("given_id"))
            default = deterministic_uuid(
                "line_id", unix_micros("received_at"), "payload"
            )
        columns.append(
            when(json_values.is_missing(json_field), default)
            .otherwise(json_field["value"])
            .alias(field.name)
        )
    return struct(*columns)
