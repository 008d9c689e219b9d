"""Registry of predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    audits,
    demand,
    evaluation,
    forecasts,
    preparation,
    priorities,
    runs,
    steps,
    streams,
    training,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    priorities,
    training,
    forecasts,
    evaluation,
    runs,
    audits,
    demand,
    upkeep,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
