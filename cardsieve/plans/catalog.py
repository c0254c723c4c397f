"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import (
    detection,
    exposure,
    intake,
    layers,
    learning,
    streams,
    velocity,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (
            intake,
            layers,
            streams,
            velocity,
            exposure,
            detection,
            learning,
        )
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
