"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lotwatch.plans import (
    buildings,
    cleaning,
    diagnostics,
    estimates,
    exploration,
    files,
    maintenance,
    maps,
    modelling,
    quality,
    spatial,
    steps,
    timing,
)
from lotwatch.streaming import jobs as streams

JOB_MODULES = (
    cleaning,
    files,
    quality,
    exploration,
    maps,
    buildings,
    spatial,
    timing,
    estimates,
    diagnostics,
    modelling,
    maintenance,
    streams,
    steps,
)

Catalog = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Catalog:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*JOB_MODULES)
