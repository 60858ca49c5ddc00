"""Catalog of named queries over a dataset directory, and the SQL specs that define their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent

# In a .sql file, {{name}} inlines name.sql in parentheses; {{name(x)}} also replaces its $input with x.
_INCLUDE = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the batch and streaming ``queries`` modules, keyed by name."""
    queries = {}
    packages = [
        f"plans.{subpackage.name}"
        for subpackage in iter_modules([str(_ROOT / "plans")])
    ] + ["streaming"]
    for module in [
        import_module(f"{__package__}.{package}.queries") for package in packages
    ]:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def has_sql_spec(name: str) -> bool:
    """Check whether the query has a SQL spec. Sketch and model queries are approximate, so they have none."""
    return any(_ROOT.rglob(f"{name}.sql"))


def load_sql_spec(name: str) -> str:
    """Load a query's spec as one DuckDB statement over the dataset's tables. Tests validate the query against it."""
    if not has_sql_spec(name):
        raise KeyError(f"There is no {name}.sql")

    def expand_include(match: re.Match) -> str:
        return f"({load_sql_spec(match[1])}\n)".replace("$input", match[2] or "$input")

    return _INCLUDE.sub(
        expand_include,
        next(_ROOT.rglob(f"{name}.sql")).read_text(encoding="utf-8").strip(),
    )
