"""Registry of runnable queries and jobs, keyed by name, for the CLI and other callers."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "plans.refresh_run",
    "plans.rendering",
    "plans.intake.ingestion",
    "plans.intake.merges",
    "plans.feeds.jobs",
    "plans.feeds.queries",
    "plans.marts.jobs",
    "plans.marts.queries",
    "plans.weekly.jobs",
    "plans.weekly.queries",
    "plans.overview.jobs",
    "plans.overview.queries",
    "plans.growth.queries",
    "plans.search.queries",
    "streaming.jobs",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``_MODULES`` whose first parameters are ``spark, source``."""
    return {
        name: member
        for module in map(import_module, (f"tillwise.{path}" for path in _MODULES))
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
