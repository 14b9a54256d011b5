"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries import insights, loads, metrics, quality, requests, steps, streams

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("tripflow.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries in the package, keyed by name."""
    return {
        name: function
        for module in (loads, metrics, requests, quality, insights, streams, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and fitted models cannot be reproduced in SQL."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return the reference DuckDB SQL over the raw tables for a query or shared subquery."""
    return expand_sql((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Replace each ``${name}`` placeholder in ``template`` with the named SQL file as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
