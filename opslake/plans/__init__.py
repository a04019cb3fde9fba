"""Predefined queries over the standard tables, each a function of ``(spark, data_dir)``.

A query passes its input tables to an operator or job with fixed parameters. Any output is written
to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a
DuckDB reference implementation in ``sql/<name>.sql``, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "files",
    "tables",
    "inventory",
    "events",
    "calls",
    "items",
    "logs",
    "traffic",
    "metrics",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL with ``{{path}}`` includes expanded, or None if missing."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: get_query_sql(match[1]),
        sql_file.read_text("utf-8"),
    )
