"""Registry of the query entry points of all packages, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "reports", "audits", "items", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module; each takes a session and a folder."""
    modules = (
        importlib.import_module(f"lakemart.{package}.queries") for package in PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
