"""Batch and streaming readers for Parquet input with a declared schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.session import configure_session
from txnrisk.sources.files import Location
from txnrisk.sources.schemas import Table


class MissingColumns(ValueError):
    """Raised when an input is missing columns declared in the table's schema."""


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path in `data_dir`: `<name>.parquet`, either a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def require_columns(spark: SparkSession, table: Table, path: str) -> None:
    """Raise if `path` is missing any of the table's columns, which would otherwise be silently read as null."""
    if missing := sorted(set(table.columns) - set(spark.read.parquet(path).columns)):
        raise MissingColumns(
            f"{path} is no {table.name}: it lacks {', '.join(missing)}"
        )


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read `paths` with the table's schema, or return an empty DataFrame if no paths are given."""
    if not paths:
        return create_literal_df(spark, [], table.ddl)
    return configure_session(spark).read.schema(table.ddl).parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet(spark, table, table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_parquet(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files at `path`, oldest first. By default each micro-batch reads all available files."""
    reader = configure_session(spark).readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source accepts a single file only if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_parquet(spark, table, table_path(data_dir, table))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and scanning it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
