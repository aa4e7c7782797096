"""Strict JSON parsing that distinguishes missing fields from nulls, and numbers from numeric strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    replace,
    rtrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
)

from txnrisk.functions.columns import optimizer_barrier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_WITH_OFFSET_PATTERN = r"T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"


def parse_json_object(
    rows: DataFrame, output_col: str, input_col: str, field_types: dict[str, str]
) -> DataFrame:
    """Parse `input_col` into `output_col`, which is null unless the input is exactly one JSON object.

    Each field in `field_types` becomes a struct of its JSON type (`kind`) and its `value` cast to the target type.
    The value is null if the field is missing, null, of the wrong JSON type, malformed or out of range.
    """
    fields_ddl = ", ".join(f"`{field}`: variant" for field in field_types)
    # The parser ignores anything after its first value, so wrap the input in an array with a checksum sentinel that
    # the input cannot forge. The sentinel is the second element only if the input is exactly one object.
    ends_with_brace = rtrim(input_col, lit(" \t\r\n")).endswith("}")
    checksum = md5(input_col)
    wrapped_json = when(
        ends_with_brace,
        concat(lit("["), input_col, lit(',{"_seal":"'), checksum, lit('"}]')),
    )
    parsed_array = from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def parse_fields(raw: Column) -> Column:
        return when(
            raw.isNotNull(),
            struct(
                *(
                    _parse_field(raw[field], field_types[field]).alias(field)
                    for field in field_types
                )
            ),
        )

    is_single_object = (size(output_col) == 2) & (
        get(output_col, 1)["_seal"] == checksum
    )
    parsed_df = rows.withColumn(output_col, optimizer_barrier(parsed_array))
    return parsed_df.withColumn(
        output_col,
        optimizer_barrier(
            when(
                is_single_object, transform(F.slice(output_col, 1, 1), parse_fields)[0]
            )
        ),
    )


def is_missing(field: Column) -> Column:
    return field["kind"].isNull()


def is_type_mismatch(field: Column) -> Column:
    """Check whether the field is non-null but could not be converted to the target type."""
    return (field["kind"] != "VOID") & field["value"].isNull()


def is_number(field: Column) -> Column:
    return _is_numeric_kind(field["kind"])


def to_lossless_json(row: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields, exact decimals and microsecond precision."""
    return to_json(row, _LOSSLESS_JSON_OPTIONS)


def _parse_field(raw: Column, sql_type: str) -> Column:
    kind = schema_of_variant(raw)
    if sql_type.startswith("decimal"):
        value = when(_is_numeric_kind(kind), raw.try_cast(sql_type))
    elif sql_type == "boolean":
        value = when(kind == "BOOLEAN", raw.cast(sql_type))
    else:
        value = when(kind == "STRING", _cast_from_string(raw.cast("string"), sql_type))
    return struct(kind.alias("kind"), value.alias("value"))


def _cast_from_string(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return text
    if sql_type == "date":
        return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))
    if sql_type == "timestamp":
        # Spark's cast requires seconds before a UTC offset, and a period as the decimal separator.
        normalized = regexp_replace(
            replace(text, lit(","), lit(".")), "^(.{16})(?!:)", "$1:00"
        )
        return when(
            text.rlike(rf"^{_DATE_PATTERN}{_TIME_WITH_OFFSET_PATTERN}\z"),
            normalized.try_cast("timestamp"),
        )
    raise ValueError(f"no JSON reading is defined for {sql_type}")


def _is_numeric_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
