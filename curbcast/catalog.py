"""Job registry. Every public function defined in a `queries` module is a job that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.ingest",
    "plans.snow",
    "plans.closure",
    "plans.communities",
    "plans.report",
    "plans.monitoring",
    "plans.breakdowns",
    "streaming",
)


def get_module_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"curbcast.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for package in JOB_MODULES
        for name, job in get_module_jobs(package).items()
    }
