"""Top-N rows per group, limited before the shuffle so that skewed groups cost no more than others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    rows: DataFrame, key: str | list[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. For `n` up to 1000, Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")
    )


def latest_rows(rows: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the highest `sequence_col` for each key."""
    return top_n_per_key(rows, key, [desc(sequence_col)])
