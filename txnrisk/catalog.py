"""Discovery of named queries: functions in each package's `queries` module that take a session and input directory."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "detection",
    "quality",
    "reports",
    "audit",
    "tuning",
    "networks",
    "models",
    "plans",
    "streaming",
)


def discover_named_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"txnrisk.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
