"""Build and parse audit log entries and their JSON before/after row images."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from txnrisk.functions import json_values
from txnrisk.operators.sizing import spread
from txnrisk.sources.schemas import ACCOUNT_DETAIL_FIELDS, ACCOUNTS, Field

UPDATE = "UPDATE"


def audit_account_changes(changes: DataFrame) -> DataFrame:
    """Return one audit entry per update, including no-op updates. Entries have a `change_id` but no `log_id` yet."""

    def serialize_row_image(struct_col: str) -> Column:
        fields = [
            col(struct_col)[field.name].alias(field.name)
            for field in ACCOUNT_DETAIL_FIELDS
        ]
        return when(
            col(struct_col).isNotNull(),
            json_values.to_lossless_json(struct("account_id", *fields)),
        )

    return changes.filter(col("op") == UPDATE).select(
        "change_id",
        lit(ACCOUNTS.name).alias("table_name"),
        col("op").alias("operation"),
        col("account_id").cast("string").alias("record_id"),
        "changed_at",
        "changed_by",
        serialize_row_image("old_row").alias("old_data"),
        serialize_row_image("new_row").alias("new_data"),
    )


def parse_account_updates(audit_log: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the audit log's account updates, with `fields` parsed from the row images into `old` and `new` structs.

    A field that is null, missing or of the wrong type is parsed as null, as is every field of a malformed row image.
    """
    entries = spread(
        audit_log.filter(
            (col("table_name") == ACCOUNTS.name) & (col("operation") == UPDATE)
        )
    )
    field_types = {field.name: field.type for field in fields}
    for side in ("old", "new"):
        entries = json_values.parse_json_object(
            entries, side, f"{side}_data", field_types
        )
        entries = entries.withColumn(
            side,
            struct(*(col(f"{side}.{name}.value").alias(name) for name in field_types)),
        )
    return entries.select(
        "log_id", "record_id", "changed_at", "changed_by", "old", "new"
    )
