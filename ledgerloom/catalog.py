"""Registry of built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = ("plans", "marts", "quality", "stats", "forecasting", "streaming", "learning")


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every area's ``queries`` module, keyed by name."""
    modules = [import_module(f"ledgerloom.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
