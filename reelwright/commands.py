"""Command discovery for queries, batch jobs and streaming jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelwright import jobs, plans, streaming


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans``, ``jobs`` and ``streaming`` whose first parameter is ``spark``."""
    commands = {}
    for package in (jobs, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            commands |= get_module_commands(importlib.import_module(module_info.name))
    return commands


def get_module_commands(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }
