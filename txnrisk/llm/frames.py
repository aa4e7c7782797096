"""DataFrame and column helpers shared by several operators."""

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    length,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from txnrisk.operators.sizing import spread
from txnrisk.session import configure_session

_SINGLE_TASK_MAX_BYTES = 24 * 2**20


class Shared:
    """A broadcast variable serialized with cloudpickle, so executors need not import its class definitions."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus small enough to be read by a single task. Larger inputs keep their partitioning."""
    return spread(docs, _SINGLE_TASK_MAX_BYTES)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, repartitioning small inputs for expensive per-text processing."""
    return repartition_if_small(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"), *extra_cols)
    )


def document_key() -> Column:
    """Return a null-safe join key that identifies documents even when ids are null or duplicated.

    The key is cast to the type it has when read back from Parquet. Otherwise a join would add an implicit cast and
    lose the existing partitioning.
    """
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("key")
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's `key` and a `row` struct, which keeps its columns from colliding with temporary ones."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the `row` struct into columns. Each of `result_cols` replaces the field of that name or is appended."""
    fields = {
        name: col("row").getField(name) for name in rows.schema["row"].dataType.names
    }
    columns = {
        name.lower() if name.lower() in result_cols else name: value
        for name, value in fields.items()
    } | result_cols
    # Apply the final names last, or a result could resolve to a lateral column alias instead of a temporary column.
    return rows.select(
        *(value.alias(f"_{i}") for i, value in enumerate(columns.values()))
    ).toDF(*columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often it is referenced, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def powers_of_two(limit: Column) -> Column:
    """Return the array 1, 2, 4, ..., including every power of two up to `limit`."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
