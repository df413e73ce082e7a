"""Predefined queries over a data folder. Every query takes ``(spark, folder)``.

Queries that run a job write its output to a scratch folder that lasts until the application ends.
To keep the outputs, call the job in :mod:`airshed.jobs` or :mod:`airshed.streaming` with a target path.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    cleaning,
    countries,
    ingest,
    profiles,
    stations,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            cleaning,
            countries,
            stations,
            profiles,
            updates,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
