"""Discovery of named queries: the public functions with the signature ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barrelbook import analyses, models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the queries keyed by name. Each query reads its input tables from ``data_dir``."""
    queries = {}
    for package in (plans, streaming, analyses, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                {name: query for name, query in functions if _is_query(query)}
            )
    return queries


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters == ["spark", "data_dir"] and not function.__name__.startswith("_")
