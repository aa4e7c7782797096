"""Validate typed rows against their table's column, unique key and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    when,
)

from txnrisk.sources.schemas import Field, Table


def value_violation(field: Field, value: Column) -> Column:
    """Return the constraint a correctly typed value violates ('required', 'list', 'range' or 'length'), or null."""
    checks = []
    if field.required:
        checks.append(when(value.isNull(), "required"))
    if field.allowed:
        checks.append(when(~value.isin(*field.allowed), "list"))
    if field.minimum is not None:
        checks.append(when(value < field.minimum, "range"))
    if field.maximum is not None:
        checks.append(when(value > field.maximum, "range"))
    if field.max_length is not None:
        checks.append(when(length(value) > field.max_length, "length"))
    return coalesce(*checks, lit(None).cast("string"))


def row_violations(table: Table) -> dict[str, Column]:
    """Map each column to its violation or null. A value that fails the cast to its type is a 'type' violation."""
    violations = {}
    for field in table.fields:
        raw_value = col(field.name)
        typed_value = raw_value.try_cast(field.type)
        type_violation = when(raw_value.isNotNull() & typed_value.isNull(), "type")
        violations[field.name] = type_violation.otherwise(
            value_violation(field, typed_value)
        )
    return violations


def list_violations(
    rows: DataFrame, identify_by: Sequence[str], violations: dict[str, Column]
) -> DataFrame:
    """Return one row per non-null violation, with the `identify_by` columns, `column_name` and `violation`."""
    exploded = rows.select(
        *identify_by,
        posexplode(array(*violations.values())).alias("_place", "violation"),
    )
    column_name = get(lit(list(violations)), "_place").alias("column_name")
    return exploded.filter("violation IS NOT NULL").select(
        *identify_by, column_name, "violation"
    )


def first_violation(violations: dict[str, Column]) -> Column:
    """Return the first non-null violation, formatted as 'column: violation'."""
    return coalesce(
        *(concat(lit(f"{name}: "), violation) for name, violation in violations.items())
    )


def check_rows(
    rows: DataFrame, table: Table, identify_by: Sequence[str] | None = None
) -> DataFrame:
    """List the constraint violations for `table`, identifying rows by `identify_by` (default: the table's key)."""
    return list_violations(rows, identify_by or table.key, row_violations(table))


def check_unique(
    rows: DataFrame, key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """List the keys duplicated within `rows` or already in `stored`, with `new_rows` and `stored_rows` counts."""
    key_values = rows.select(*key, lit(True).alias("is_new"))
    if stored is not None:
        conflicting_keys = stored.select(*key).join(
            rows.select(*key).distinct(), list(key), "left_semi"
        )
        key_values = key_values.unionByName(
            conflicting_keys.withColumn("is_new", lit(False))
        )
    counts = key_values.groupBy(*key).agg(
        count_if("is_new").alias("new_rows"),
        count_if(~col("is_new")).alias("stored_rows"),
    )
    return counts.filter("new_rows + stored_rows > 1")


def check_references(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """List the non-null foreign keys in `column` with no match in `parent`, each with its `orphan_rows` count."""
    key_counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("orphan_rows"))
    )
    return key_counts.join(parent.select(column), column, "left_anti")
