"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("mailweave.plans", "mailweave.streaming")

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir, ...)`` functions in the query packages, by name."""
    modules = (
        import_module(f"{package}.{module_info.name}")
        for package in QUERY_PACKAGES
        for module_info in pkgutil.iter_modules(import_module(package).__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and _is_query(function, module.__name__)
    }


def _is_query(function: Query, module_name: str) -> bool:
    is_public = function.__module__ == module_name and not function.__name__.startswith(
        "_"
    )
    return is_public and list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
