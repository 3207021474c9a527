"""Registry of built-in jobs."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "mirrors",
    "feeds",
    "scans",
    "conversions",
    "history",
    "audits",
    "views",
    "monitoring",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [
        importlib.import_module(f"changeflow.plans.{package}.jobs")
        for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
