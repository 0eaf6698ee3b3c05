"""Registry of jobs that can be run by name: reports, checks, audits, models and dry runs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import learning, quality, rehearsals, reports

Job = Callable[[SparkSession, str], DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Discover public functions in the job packages that take ``spark``, then ``location`` or ``export_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (reports, quality, learning, rehearsals)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_input_parameter(function) in ("location", "export_dir")
    }


def needs_export(job: Job) -> bool:
    """Return whether the job requires an export and cannot run on a warehouse."""
    return _get_input_parameter(job) == "export_dir"


def parse_parameters(job: Job, settings: Iterable[str]) -> dict[str, object]:
    """Parse settings like ``top=5`` or ``cutoff=2024-07-01`` into kwargs, inferring types from the job's defaults."""
    parameters = inspect.signature(job).parameters.values()
    types = {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }
    parsed = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in types:
            raise ValueError(
                f"no parameter {name!r}; it has {', '.join(types) or 'none'}"
            )
        parsed[name] = (
            types[name].fromisoformat(value)
            if issubclass(types[name], date)
            else types[name](value)
        )
    return parsed


def _get_input_parameter(function: Callable) -> str | None:
    first, second, *_ = [*inspect.signature(function).parameters, None, None]
    return second if first == "spark" else None
