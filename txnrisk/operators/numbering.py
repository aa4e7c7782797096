"""Consecutive row numbering without shuffling to a single partition."""

import re
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.sources.scratch import materialize
from txnrisk.sources.tables import create_literal_df

_PART_FILE = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def assign_row_numbers(rows: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`, following the input order if it is sorted.

    The rows are materialized first. Each number is the row's position in its file plus the row counts of the preceding
    files, so it is stable across task retries.
    """
    materialized = materialize(rows, "numbering")
    file_row_number = col("_metadata.row_index") + after + 1
    if len(materialized.inputFiles()) <= 1:
        return materialized.withColumn(output_col, file_row_number)
    numbered = materialized.withColumns(
        {output_col: file_row_number, "_file": col("_metadata.file_name")}
    )
    row_counts = dict(numbered.groupBy("_file").count().collect())
    files = sorted(
        row_counts, key=lambda file: tuple(map(int, _PART_FILE.match(file).groups()))
    )
    cumulative_counts = accumulate((row_counts[file] for file in files), initial=0)
    offsets = create_literal_df(
        rows.sparkSession,
        zip(files, cumulative_counts, strict=False),
        "_file string, _before bigint",
    )
    return (
        numbered.join(offsets, "_file")
        .withColumn(output_col, col(output_col) + col("_before"))
        .drop("_file", "_before")
    )
