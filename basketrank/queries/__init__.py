"""Predefined queries over a folder of shop tables.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write results
also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Where a plain SQL equivalent exists, it is defined after the function as ``<NAME>_SQL``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_SUPPORT_MODULES = ("inputs", "sql")


def all_queries() -> dict[str, Query]:
    """Return all public queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.name not in _SUPPORT_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
