"""Job discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions under ``wardlens.plans`` that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and _is_job(function):
                jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith(("_", "read_"))
    )
