"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, regexp_replace, sha2


def deterministic_uuid(*cols: Column | str) -> Column:
    """Derive a UUID from a hash of `cols`, so each row keeps the same ID across task retries."""
    digest = sha2(concat_ws("\x1f", *cols), 256)
    return regexp_replace(
        digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
