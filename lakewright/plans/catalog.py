"""Discover jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lakewright import plans

Job = Callable[..., DataFrame]


def discover_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir)``, except ``load_*`` readers."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        has_job_signature = list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
        if (
            has_job_signature
            and function.__module__ == module.__name__
            and not name.startswith(("_", "load_"))
        ):
            jobs[name] = function
    return jobs


def discover_all_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in this package, keyed by name."""
    names = [
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: job
        for module in map(importlib.import_module, names)
        for name, job in discover_module_jobs(module).items()
    }
