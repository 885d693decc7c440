"""Discover named queries: the ``(spark, data_dir)`` functions in each ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "audits",
    "analytics",
    "models",
    "streaming",
)


def package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries keyed by name, in definition order."""
    module = import_module(f"lintel.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in package_queries(package).items()
    }
