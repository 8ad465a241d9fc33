"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfscope import plans, streaming

Job = Callable[..., DataFrame]


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the module that take ``(spark, data_dir)``, excluding ``read_*``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))
