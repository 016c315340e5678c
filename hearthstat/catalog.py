"""Job registry and the reference SQL that defines the expected output of most jobs."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from hearthstat.jobs import (
    estimates,
    loads,
    parcel_steps,
    parcels,
    places,
    quality,
    reports,
    sheet_steps,
    transit,
    updates,
    workbooks,
)
from hearthstat.streaming import jobs as streams

_JOB_MODULES = (
    reports,
    workbooks,
    loads,
    updates,
    streams,
    places,
    transit,
    parcels,
    quality,
    estimates,
    sheet_steps,
    parcel_steps,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all population and housing jobs, keyed by name."""
    return discover_jobs(*_JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Load the DuckDB query that computes the job's default result from the input tables, or None if it has none.

    The query is read from ``sql/<job>.sql`` in the job's package, with the shared views it uses prepended.
    Reference queries are deliberately naive and share no logic with the Spark code they validate.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        prepend_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Recursively collect the shared views and job queries that a query references, in dependency order."""
    sql_dir = resources.files("hearthstat.jobs") / "sql"
    views = {}
    for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)):
        for sql_file in (sql_dir / "views" / f"{name}.sql", sql_dir / f"{name}.sql"):
            if sql_file.is_file():
                view_sql = sql_file.read_text(encoding="utf-8")
                views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
