"""Job discovery for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from wardstar import plans, streaming

type Job = Callable[..., DataFrame | None]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.KEYWORD_ONLY
    ]
    return required == ["spark", "data_dir"]


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    """Return jobs by name: functions whose only required positional arguments are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def find_jobs() -> dict[str, Job]:
    """Return all hospital data jobs, keyed by name."""
    module_names = [
        module.name
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return find_jobs_in_modules(*map(import_module, module_names))
