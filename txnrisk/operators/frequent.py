"""Single-pass heavy-hitter detection that avoids shuffling rare values."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.batches import iter_chunks

_CHUNK_ROWS = 250_000


def frequent_values(rows: DataFrame, error_share: float) -> DataFrame:
    """Return approximate `(column, value, count)` rows for every column, with values as strings and nulls excluded.

    Each chunk emits only the values that make up more than `error_share` of its rows. Counts are therefore lower
    bounds, underestimated by at most `error_share` of the total row count; values rarer than that may be omitted.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_ROWS):
            for name in chunk.column_names:
                counts = pc.value_counts(chunk[name].drop_null())
                frequent = counts.filter(
                    pc.greater(counts.field("counts"), error_share * chunk.num_rows)
                )
                yield pa.record_batch(
                    {
                        "column": pa.repeat(name, len(frequent)),
                        "value": frequent.field("values").cast(pa.string()),
                        "count": frequent.field("counts"),
                    }
                )

    partial_counts = rows.mapInArrow(
        count_chunks, "column string, value string, count bigint"
    )
    return partial_counts.groupBy("column", "value").agg(F.sum("count").alias("count"))
