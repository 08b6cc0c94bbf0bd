"""Discover the tables, jobs and queries of every subject area and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from millrace import plans
from millrace.datasets import Dataset

Runnable = Callable[..., DataFrame]


def subjects() -> list[str]:
    """Return the names of all subject packages."""
    return [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]


def _import_subject_module(subject: str, module_name: str) -> ModuleType:
    return import_module(f"{plans.__name__}.{subject}.{module_name}")


def _iter_public_members(module_name: str) -> Iterator[tuple[ModuleType, object]]:
    for subject in subjects():
        module = _import_subject_module(subject, module_name)
        yield from (
            (module, member)
            for name, member in vars(module).items()
            if not name.startswith("_")
        )


def _discover_functions(module_name: str, required_param: str) -> dict[str, Runnable]:
    return {
        member.__name__: member
        for module, member in _iter_public_members(module_name)
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and required_param in inspect.signature(member).parameters
    }


def datasets() -> dict[str, Dataset]:
    """Return all declared tables and views by name."""
    return {
        member.name: member
        for _, member in _iter_public_members("tables")
        if isinstance(member, Dataset)
    }


def jobs() -> dict[str, Runnable]:
    """Return all load jobs by name. Each takes a lake and a warehouse."""
    return _discover_functions("jobs", "lake")


def routine_jobs(subject: str) -> Sequence[Runnable]:
    """Return the jobs that together refresh all of a subject's tables. They are independent of each other."""
    if subject not in subjects():
        raise ValueError(
            f"Unknown subject {subject!r}; choose from {', '.join(subjects())}."
        )
    return _import_subject_module(subject, "jobs").ROUTINE


def queries() -> dict[str, Runnable]:
    """Return all queries by name. Each takes a SparkSession and a data directory, and can run against a lake."""
    return _discover_functions("queries", "spark")


def reports() -> dict[str, Runnable]:
    """Return the queries that can also run against a loaded warehouse."""
    return _discover_functions("queries", "data_dir")


def get_subject(runnable: Runnable) -> str:
    """Return the name of the subject package that defines a query or job."""
    return runnable.__module__.split(".")[-2]


def get_summary(runnable: Runnable) -> str:
    """Return the first line of a query's or job's docstring."""
    return inspect.getdoc(runnable).splitlines()[0]
