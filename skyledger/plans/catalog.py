"""Job registry and the reference SQL queries that define the expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    conditions,
    live,
    loads,
    models,
    observing,
    quality,
    standing,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (loads, live, standing, observing, conditions, quality, upkeep, models)

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_FILE = "shared_views.sql"


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each job module, keyed by name in definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_views(query: str) -> str:
    """Prepend the views in ``shared_views.sql`` to a DuckDB query so it runs directly on the raw tables."""
    return f"{(_SQL_DIR / _SHARED_VIEWS_FILE).read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB reference query for each job with an exact result, keyed by job name.

    The queries run on the raw tables. They favor readability over scalability, so they use
    unpartitioned windows and range joins freely.
    """
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for file in _SQL_DIR.iterdir()
        if file.name != _SHARED_VIEWS_FILE
    }
