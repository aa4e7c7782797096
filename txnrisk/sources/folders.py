"""Read and write a table's folders according to its layout, using Spark's native partitioning and bucketing."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_micros

from txnrisk.functions.clock import DAY, to_micros, period_start, utc_day
from txnrisk.session import configure_session
from txnrisk.sources.files import Location
from txnrisk.sources.schemas import Layout, Table
from txnrisk.sources.tables import read_parquet

_DAY_COLUMN = "day_no"


class Folder(NamedTuple):
    """A data folder's path and, if known, its partition's first epoch `day` and the version that appended it."""

    path: str
    day: int | None = None
    appended_in: int | None = None


@dataclass(frozen=True)
class Period:
    """An inclusive time range from `first` to `last` in epoch microseconds. None means unbounded on that side."""

    first: int | None = None
    last: int | None = None

    @classmethod
    def around(
        cls,
        rows: DataFrame,
        time_col: str,
        back: timedelta = timedelta(0),
        ahead: timedelta | None = timedelta(0),
    ) -> "Period":
        """Return the range of `time_col` in `rows`, padded by `back` and `ahead`, or an empty period if no rows."""
        first, last = rows.agg(
            F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
        ).first()
        if first is None:
            return cls(0, -1)
        return cls(
            first - to_micros(back), None if ahead is None else last + to_micros(ahead)
        )

    def overlaps(self, start_day: int, num_days: int) -> bool:
        start = start_day * to_micros(DAY)
        end = (start_day + num_days) * to_micros(DAY)
        return (self.first is None or self.first < end) and (
            self.last is None or start <= self.last
        )


ALL_TIME = Period()


def write_folders(
    table: Table,
    rows: DataFrame,
    target: Location,
    by_day: bool,
    prepartitioned: bool = False,
) -> list[Folder]:
    """Write `rows` to a new folder using the table's layout: bucketed or, if `by_day`, partitioned by day.

    Set `prepartitioned` to skip the rebalance shuffle when the rows are already partitioned by day.
    """
    layout = table.layout
    spark = configure_session(rows.sparkSession)
    rows = rows.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )
    if layout.bucket_by:
        # Spark only supports bucketed writes to catalog tables. Dropping an external table keeps its files.
        name = f"{table.name}_{uuid.uuid4().hex}"
        writer = rows.repartition(layout.buckets, layout.bucket_by).write.bucketBy(
            layout.buckets, layout.bucket_by
        )
        writer.sortBy(layout.bucket_by, *layout.then_by).saveAsTable(
            name, format="parquet", path=target.path
        )
        spark.sql(f"DROP TABLE {name}")
    elif layout.dated_by and by_day:
        dated = rows.withColumn(_DAY_COLUMN, _partition_day(layout))
        (
            dated if prepartitioned else dated.hint("rebalance", _DAY_COLUMN)
        ).write.parquet(target.path, partitionBy=_DAY_COLUMN)
        partition_days = {
            name: name.partition("=")[2]
            for name in target.children()
            if name.startswith(_DAY_COLUMN)
        }
        return [
            Folder(
                f"{target.path}/{name}", int(day) if day.lstrip("-").isdigit() else None
            )
            for name, day in sorted(partition_days.items())
        ]
    else:
        rows.write.parquet(target.path)
    return [Folder(target.path)]


def read_folders(
    spark: SparkSession,
    table: Table,
    folders: Sequence[Folder],
    period: Period = ALL_TIME,
) -> DataFrame:
    """Read the rows in `period`. Partitions outside it are pruned before file listing."""
    layout = table.layout
    paths = [
        path
        for path, day, _ in folders
        if day is None or period.overlaps(day, layout.folder_days)
    ]
    if layout.bucket_by and paths:
        return spark.table(register_bucketed_table(spark, table, paths)).select(
            *table.columns
        )
    rows = read_parquet(spark, table, *paths)
    if period.first is not None:
        rows = rows.filter(col(layout.dated_by) >= timestamp_micros(lit(period.first)))
    if period.last is not None:
        rows = rows.filter(col(layout.dated_by) <= timestamp_micros(lit(period.last)))
    return rows


def register_bucketed_table(
    spark: SparkSession, table: Table, paths: Sequence[str]
) -> str:
    """Register the bucketed folders as partitions of a catalog table and return its name.

    Spark only takes advantage of bucketing when reading through the catalog.
    """
    layout = table.layout
    name = f"{table.name}_{hashlib.sha256(repr(paths).encode()).hexdigest()[:24]}"
    locations = {f"path{index}": path for index, path in enumerate(paths)}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}, folder_no int) USING parquet PARTITIONED BY (folder_no)"
        f" CLUSTERED BY ({layout.bucket_by}) SORTED BY ({', '.join([layout.bucket_by, *layout.then_by])})"
        f" INTO {layout.buckets} BUCKETS LOCATION :path0",
        args=locations,
    )
    # ALTER TABLE discards table statistics, so skip it if all partitions are already registered.
    if len(spark.sql(f"SHOW PARTITIONS {name}").collect()) < len(paths):
        partitions = " ".join(
            f"PARTITION (folder_no = {n}) LOCATION :path{n}" for n in range(len(paths))
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}", args=locations)
    return name


def get_partition_days(rows: DataFrame, layout: Layout) -> set[int | None]:
    """Return the distinct partition days of `rows`."""
    return {day for (day,) in rows.select(_partition_day(layout)).distinct().collect()}


def _partition_day(layout: Layout) -> Column:
    return unix_date(utc_day(period_start(layout.dated_by, layout.folder_days * DAY)))
