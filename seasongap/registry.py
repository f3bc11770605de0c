"""Job discovery. A job is a public function that takes a Spark session and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from seasongap import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs(
    module: ModuleType, data_dir_param: str = "data_dir"
) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        == ["spark", data_dir_param]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all batch, streaming and model jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(discover_jobs(import_module(module.name)))
    return jobs
