"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECT_AREAS = (
    "ingest",
    "facts",
    "stations",
    "fleet",
    "routes",
    "demand",
    "riders",
    "quality",
    "maintenance",
    "streams",
    "network",
    "estimates",
    "predictions",
)

Job = Callable[..., DataFrame]


def get_subject_jobs(subject: str) -> dict[str, Job]:
    """Return the public functions defined in a subject area's ``jobs`` module, keyed by name."""
    module = import_module(f"spokehouse.plans.{subject}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for subject in SUBJECT_AREAS
        for name, job in get_subject_jobs(subject).items()
    }
