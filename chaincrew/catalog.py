"""Registry of runnable jobs and the DuckDB reference queries used to validate them."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("chaincrew.plans", "chaincrew.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir, ...)`` function under its name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_duckdb_sql(function: Callable[..., DataFrame]) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has no SQL equivalent.

    The query is loaded from the ``.sql`` file next to the job and reads views named after the
    feeds. A ``$name`` placeholder expands to a subquery: either another ``.sql`` file in the same
    directory or another job's query.
    """
    sql_path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return _render_sql_template(sql_path) if sql_path.exists() else None


def _render_sql_template(sql_path: Path) -> str:
    def render_subquery(name: str) -> str:
        sibling = sql_path.with_stem(name)
        return f"({_render_sql_template(sibling) if sibling.exists() else get_duckdb_sql(get_jobs()[name])})"

    template = Template(sql_path.read_text(encoding="utf-8").strip())
    return template.substitute(
        {name: render_subquery(name) for name in template.get_identifiers()}
    )
