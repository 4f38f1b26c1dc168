"""Registry of named queries. Each takes a Spark session and a directory of tables and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "streaming", "lake", "website", "analytics", "models")


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"searchtrail.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
