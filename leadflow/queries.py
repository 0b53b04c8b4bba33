"""Registry of the library's queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadflow import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Discover functions in ``plans`` and ``streaming`` whose required parameters are exactly ``(spark, data_dir)``."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            registry.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(registry.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
