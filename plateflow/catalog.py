"""Job discovery and lookup of the reference SQL that defines each job's expected result."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from plateflow import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in every module under `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` that require exactly `(spark, data_dir)`."""
    functions = inspect.getmembers(module, inspect.isfunction)
    module_functions = (
        func for _, func in functions if func.__module__ == module.__name__
    )
    return {job.__name__: job for job in module_functions if _is_job(job)}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB SQL file named after `job` from its package; None if it has no SQL form."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required_params = [
        param.name for param in parameters if param.default is param.empty
    ]
    return required_params == ["spark", "data_dir"] and not func.__name__.startswith(
        "_"
    )
