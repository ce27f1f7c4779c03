"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from regulars.plans import (
    details,
    estimates,
    extracts,
    forecasts,
    market,
    quality,
    reports,
    retention,
    upkeep,
)
from regulars.streaming import jobs as streams

Job = Callable[..., DataFrame]

AREAS = (
    reports,
    details,
    upkeep,
    quality,
    retention,
    market,
    estimates,
    forecasts,
    streams,
    extracts,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for module in AREAS for name, job in discover_jobs(module).items()}
