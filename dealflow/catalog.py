"""Catalog of the library's named queries and the reference SQL that defines their expected results.

A named query is a function ``query_<name>(spark, folder)`` that runs its module's logic, with default
settings, on a folder of tables. Its SQL is ``sql/<name>.sql`` in the same package. The SQL is written for
DuckDB and serves as an independent check; a ``${other}`` placeholder expands to ``other.sql`` as a subquery.
"""

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "reports",
    "measures",
    "analysis",
    "quality",
    "leads",
    "models",
    "sources",
    "plans",
    "streaming",
)
_QUERY_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    """Scan the query packages and return all query functions, keyed by query name."""
    queries = {}
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).items()
            queries |= {
                key.removeprefix(_QUERY_PREFIX): value
                for key, value in members
                if key.startswith(_QUERY_PREFIX)
            }
    return queries


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _load_sql_files()


def get_query_sql(name: str) -> str:
    """Return the query's fully expanded SQL, which references source tables by name."""
    return expand_sql(_load_sql_files()[name])


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the corresponding SQL file as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{get_query_sql(name)})" for name in template.get_identifiers()}
    )


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (
        resources.files(__package__) / package_name / "sql"
        for package_name in _QUERY_PACKAGES
    )
    sql_files = (
        file for folder in folders if folder.is_dir() for file in folder.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
