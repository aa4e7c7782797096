"""Parquet table storage with atomic multi-table commits through a small versioned manifest.

Jobs only ever write new folders. A manifest then lists the folders that make up each table, so readers see all of a
job's writes or none, and a failed job needs no cleanup. The manifest tracks folders only; file listing is left to Spark.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from txnrisk.functions.columns import all_of
from txnrisk.operators.sizing import input_bytes, is_small
from txnrisk.session import configure_session
from txnrisk.sources.files import Location, ManagedFolder
from txnrisk.sources.folders import (
    ALL_TIME,
    Folder,
    Period,
    get_partition_days,
    read_folders,
    write_folders,
)
from txnrisk.sources.schemas import STORED_TABLES, Layout, Table, unconstrained_fields
from txnrisk.sources.scratch import scratch_folder, scratch_scope
from txnrisk.sources.tables import table_path

RowFilter = Callable[[DataFrame], DataFrame]

# Partitions need compaction if their file count exceeds _FILES_PER_DAY each plus one per _FILE_BYTES of data.
_FILES_PER_DAY, _FILE_BYTES = 4, 16 * 2**20

# Watcher name -> (store root, callback to run after this process commits to that store).
_watchers: dict[str, tuple[str, Callable[[], object]]] = {}


class StoreError(RuntimeError):
    """Raised when a store operation fails."""


class ConcurrentModificationError(StoreError):
    """Raised when another job has modified a table that this one used. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """One committed version of a store. `marks` holds the small progress markers that jobs commit with their data."""

    spark: SparkSession
    version: int
    tables: dict[str, dict[str, Any]]
    marks: dict[str, Any]

    def folders(self, table: Table) -> list[Folder]:
        return [
            Folder(*folder)
            for folder in self.tables.get(table.name, {}).get("folders", [])
        ]

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the table, limited to `period` if it is date-partitioned. A table that was never written is empty."""
        resolved_table = (
            self.table(table.name)
            if table.layout.bucket_by and table.name in self.tables
            else table
        )
        return read_folders(self.spark, resolved_table, self.folders(table), period)

    def table(self, name: str) -> Table:
        """Return the schema and layout that a table was written with."""
        if name not in self.tables:
            raise StoreError(
                f"there is no table {name}; the store has {', '.join(sorted(self.tables))}"
            )
        return Table(
            name,
            (),
            unconstrained_fields(**self.tables[name]["columns"]),
            Layout(**self.tables[name]["layout"]),
        )


class Store:
    """Versioned tables under one root folder. A table's appended folders are compacted every `merge_every` appends."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 25):
        self.spark = configure_session(spark)
        self.root = Location(spark, root).qualified()
        self.merge_every = merge_every
        self._known_version = 0

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """Open an existing store. Raises if there is none, so a mistyped path is not treated as an empty store."""
        store = cls(spark, root)
        if not store._latest_version():
            raise StoreError(f"there is no store at {store.root}")
        return store

    @classmethod
    def working_copy(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Create a temporary store from the tables in `data_dir` without copying or ever modifying their files."""
        store = cls(spark, scratch_folder(spark, "store"))
        with store.change() as change:
            for table in STORED_TABLES.values():
                change.attach(table, [Folder(table_path(data_dir, table))])
        return store

    def snapshot(self) -> Snapshot:
        version = self._latest_version()
        manifest = (
            json.loads(self._manifest(version).read_text())
            if version
            else {"tables": {}, "marks": {}}
        )
        return Snapshot(self.spark, version, **manifest)

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        return self.snapshot().read(table, period)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        change = Change(self)
        try:
            with scratch_scope():
                yield change
        except Exception:
            change.abandon()
            raise
        change.commit()

    def watch(self, name: str, callback: Callable[[], object]) -> None:
        """Register a callback for this process's commits to the store, replacing any watcher with the same name."""
        _watchers[name] = (self.root, callback)

    def publish(
        self, version: int, tables: dict[str, dict[str, Any]], marks: dict[str, Any]
    ) -> bool:
        """Write the manifest for `version`. Returns False if another job has already committed that version."""
        if not self._manifest(version).publish_text(
            json.dumps({"tables": tables, "marks": marks})
        ):
            return False
        for root, callback in list(_watchers.values()):
            if root == self.root:
                callback()
        return True

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:012d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


class Change:
    """A transaction on top of one snapshot. Reads see its own uncommitted writes.

    Deletes are copy-on-write: they rewrite the affected date partitions, or the whole table if it is unpartitioned.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self._store = store
        self._base = store.snapshot()
        self._from_scratch = False
        self._used: set[str] = set()
        self._tables: dict[str, dict[str, Any]] = {}
        self._marks: dict[str, Any] = {}
        self._written: list[ManagedFolder] = []

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Reuse this transaction, so jobs that are passed a `Change` instead of a `Store` commit together."""
        yield self

    def snapshot(self) -> Snapshot:
        return self._applied_to(self._base)

    def has(self, table: Table) -> bool:
        return table.name in self._using(table).tables

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        return self._using(table).read(table, period)

    def mark(self, name: str, default: Any = None) -> Any:
        return self.snapshot().marks.get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        self._marks[name] = value

    def clear(self) -> None:
        """Drop all tables and progress markers."""
        self._from_scratch, self._tables, self._marks = True, {}, {}

    def attach(self, table: Table, folders: Iterable[Folder]) -> None:
        """Register existing Parquet folders as the table's full contents."""
        columns = {field.name: field.type for field in table.fields}
        self._tables[table.name] = {
            "columns": columns,
            "layout": asdict(table.layout),
            "folders": list(folders),
        }

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` without validation and return them as written.

        The rows are partitioned by date unless all of the table's existing data is unpartitioned.
        """
        folders = self._using(table).folders(table)
        new_folders = self._write(table, rows, by_day=not _are_unpartitioned(folders))
        folders += [
            folder._replace(appended_in=self._base.version + 1)
            for folder in new_folders
        ]
        self.attach(table, folders)
        if (
            len({folder.appended_in for folder in folders} - {None})
            >= self._store.merge_every
        ):
            self.rewrite(
                table,
                lambda folder: folder.appended_in is not None,
                lambda rows: rows.hint("rebalance"),
            )
        return read_folders(self.spark, table.unbucketed, new_folders)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them as written."""
        new_folders = self._write(table, rows)
        self.attach(table, new_folders)
        return read_folders(self.spark, table.unbucketed, new_folders)

    def upsert(self, table: Table, rows: DataFrame, keep: Column | None = None) -> None:
        """Upsert `rows` by key within their date partitions. Rows that do not satisfy `keep` act as deletes.

        `rows` is evaluated more than once, so it should be cheap to compute.
        """
        upserts = (rows if keep is None else rows.filter(keep)).select(*table.columns)
        targets, join_condition = _build_key_match(rows.select(*table.key))
        self._rewrite_days(
            table,
            rows,
            lambda df: df.join(targets, join_condition, "left_anti").unionByName(
                upserts
            ),
        )

    def delete_where(self, table: Table, condition: Column) -> None:
        """Delete the rows where `condition` is true. Rows where it is null are kept."""
        rows_to_delete = self.read(table).filter(condition)
        self._delete(
            table,
            rows_to_delete,
            lambda rows: rows.filter(~condition.eqNullSafe(True)),
            in_place=True,
        )

    def delete_matching(
        self,
        table: Table,
        targets: DataFrame,
        condition: Column,
        period: Period = ALL_TIME,
        found: DataFrame | None = None,
    ) -> None:
        """Delete the rows that join to `targets` on `condition`.

        If all matches fall within a known `period`, pass it to limit the scan. If the caller already has all matching
        rows, pass them as `found`; their timestamps then identify the partitions to rewrite without another scan.
        """
        in_place = is_small(targets)
        targets = broadcast(targets) if in_place else targets
        rows_to_delete = (
            self.read(table, period).join(targets, condition, "left_semi")
            if found is None
            else found
        )
        self._delete(
            table,
            rows_to_delete,
            lambda rows: rows.join(targets, condition, "left_anti"),
            in_place,
        )

    def delete_keys(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match a row of `keys` on all of its columns, using null-safe equality."""
        self.delete_matching(table, *_build_key_match(keys))

    def rewrite(
        self,
        table: Table,
        should_rewrite: Callable[[Folder], bool],
        transform: RowFilter,
        by_day: bool = True,
        in_place: bool = False,
    ) -> None:
        """Rewrite the folders selected by `should_rewrite`, applying `transform` to their rows.

        `by_day` partitions the output by date if the table's layout has a date column. Set `in_place` if `transform`
        preserves partitioning; date partitions are then shuffled only when they need compaction.
        """
        folders = self._using(table).folders(table)
        selected = list(filter(should_rewrite, folders))
        rows = read_folders(self.spark, table, selected)
        new_folders = self._write(
            table,
            transform(rows),
            by_day,
            grouped=in_place and _are_partitions_compacted(selected, rows),
        )
        self.attach(
            table,
            [
                *(folder for folder in folders if not should_rewrite(folder)),
                *new_folders,
            ],
        )

    def commit(self) -> None:
        """Commit on top of the latest version, failing if a table used here was modified concurrently."""
        while self._tables or self._marks:
            latest = self._store.snapshot()
            conflicts = sorted(
                name
                for name in self._used
                if latest.tables.get(name) != self._base.tables.get(name)
            )
            if conflicts:
                self.abandon()
                raise ConcurrentModificationError(
                    f"another job has changed {', '.join(conflicts)}"
                )
            new_snapshot = self._applied_to(latest)
            if self._store.publish(
                new_snapshot.version, new_snapshot.tables, new_snapshot.marks
            ):
                return

    def abandon(self) -> None:
        for folder in self._written:
            folder.remove()

    def _using(self, table: Table) -> Snapshot:
        self._used.add(table.name)
        return self.snapshot()

    def _applied_to(self, base: Snapshot) -> Snapshot:
        tables, marks = ({}, {}) if self._from_scratch else (base.tables, base.marks)
        return Snapshot(
            self.spark, base.version + 1, tables | self._tables, marks | self._marks
        )

    def _delete(
        self,
        table: Table,
        rows_to_delete: DataFrame,
        row_filter: RowFilter,
        in_place: bool,
    ) -> None:
        """Rewrite the affected folders with `row_filter` applied.

        Unpartitioned data stays unpartitioned: partitioning it would shuffle the whole table to delete a few rows.
        """
        if _are_unpartitioned(self._using(table).folders(table)):
            self.rewrite(table, lambda _: True, row_filter, by_day=False)
        else:
            self._rewrite_days(table, rows_to_delete, row_filter, in_place)

    def _rewrite_days(
        self,
        table: Table,
        affected_rows: DataFrame,
        transform: RowFilter,
        in_place: bool = False,
    ) -> None:
        is_partitioned = any(
            folder.day is not None for folder in self._using(table).folders(table)
        )
        days = {
            None,
            *(
                get_partition_days(affected_rows, table.layout)
                if is_partitioned
                else ()
            ),
        }
        self.rewrite(
            table, lambda folder: folder.day in days, transform, in_place=in_place
        )

    def _write(
        self, table: Table, rows: DataFrame, by_day: bool = True, grouped: bool = False
    ) -> list[Folder]:
        self._written.append(
            ManagedFolder(
                self.spark,
                f"{self._store.root}/{table.name}",
                f"v{self._base.version + 1}",
            )
        )
        return write_folders(table, rows, self._written[-1], by_day, grouped)


def _are_unpartitioned(folders: list[Folder]) -> bool:
    return bool(folders) and all(folder.day is None for folder in folders)


def _are_partitions_compacted(folders: list[Folder], rows: DataFrame) -> bool:
    days = {folder.day for folder in folders}
    if not days or None in days:
        return False
    return (
        len(rows.inputFiles())
        <= len(days) * _FILES_PER_DAY + input_bytes(rows) // _FILE_BYTES
    )


def _build_key_match(keys: DataFrame) -> tuple[DataFrame, Column]:
    targets = keys.toDF(*(f"_target_{name}" for name in keys.columns))
    return targets, all_of(
        col(name).eqNullSafe(col(f"_target_{name}")) for name in keys.columns
    )


Writable = Store | Change
