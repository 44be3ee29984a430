"""Registry of jobs by name, with reference SQL queries for some of them."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

# Packages with a ``jobs`` module, in pipeline order.
AREAS = (
    "plans",
    "sources",
    "validation",
    "coins",
    "entities",
    "drift",
    "runs",
    "listings",
    "monitoring",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions of an area's ``jobs`` module. Each takes ``(spark, data_dir)`` and options."""
    module = import_module(f"quoteloom.{area}.jobs")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def load_sql_definitions(areas: Sequence[str] = AREAS) -> dict[str, str]:
    """Load the DuckDB reference queries by job name. They assume default options and are not designed to scale."""
    sql_dirs = (resources.files(f"quoteloom.{area}") / "sql" for area in areas)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=str)
    }
