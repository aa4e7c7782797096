"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import configure_session
from txnrisk.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new temporary folder path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    folder = ManagedFolder(spark, _get_application_folder(spark), label)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch folder and read them back.

    This avoids recomputation, truncates the lineage and gives the planner a known size.
    """
    path = scratch_folder(configure_session(rows.sparkSession), label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so long-running jobs do not accumulate them."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        folder = ManagedFolder(spark, shared_dir, "txnrisk")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
