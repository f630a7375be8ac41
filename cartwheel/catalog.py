"""Registry of jobs and their reference SQL queries."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from cartwheel.plans.models import jobs as models
from cartwheel.plans.operations import jobs as operations
from cartwheel.plans.parcels import jobs as parcels
from cartwheel.plans.quality import jobs as quality
from cartwheel.plans.web import jobs as web
from cartwheel.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(web, parcels, operations, quality, models, streaming)


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return DuckDB SQL over the input tables that reproduces the job's result with default arguments.

    Returns None for approximate and machine learning jobs, which have no reference query.
    """
    return (
        expand_sql(_load_sql_files()[job.__name__])
        if job.__name__ in _load_sql_files()
        else None
    )


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder with the package's ``name.sql`` as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{expand_sql(_load_sql_files()[match[1]])})",
        sql,
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
