"""Discovery of the analyses and jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyframe import jobs, queries

Runnable = Callable[..., DataFrame]


def discover_runnables() -> dict[str, Runnable]:
    """Map names to the public `queries` and `jobs` functions requiring only `(spark, data_dir)`."""
    runnables = {}
    for package in (queries, jobs):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            runnables.update(
                _find_module_runnables(importlib.import_module(module_info.name))
            )
    return dict(sorted(runnables.items()))


def get_reference_sql(runnable: Runnable) -> str | None:
    """Return the DuckDB reference SQL for an analysis, or None if it has no SQL equivalent."""
    return getattr(
        sys.modules[runnable.__module__], f"{runnable.__name__.upper()}_SQL", None
    )


def _find_module_runnables(module: ModuleType) -> dict[str, Runnable]:
    runnables = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required_params = [p.name for p in parameters if p.default is p.empty]
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and required_params == ["spark", "data_dir"]:
            runnables[name] = function
    return runnables
