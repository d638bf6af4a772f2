"""Discover the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonewire.plans import (
    features,
    logs,
    messages,
    quality,
    scoring,
    streams,
    training,
    vocabulary,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    messages,
    vocabulary,
    features,
    training,
    scoring,
    quality,
    logs,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
