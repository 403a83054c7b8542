"""Discovery of jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("jobs", "audits", "reports", "models", "streaming")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with a ``(spark, source_dir, ...)`` signature, keyed by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"ledgerstar.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public_definition and parameters[:2] == ["spark", "source_dir"]:
                    jobs[name] = function
    return jobs
