"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the tables described in ``spendmap.sources.inputs``. Jobs that write output
use a new workspace in the shared folder and return the data read back from it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendmap.plans import (
    analytics,
    blocks,
    estimates,
    geography,
    landing,
    learning,
    publishing,
    records,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    records,
    blocks,
    geography,
    landing,
    publishing,
    analytics,
    estimates,
    learning,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return all predefined jobs, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
