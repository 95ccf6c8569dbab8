"""Plan registry used by the CLI to look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgetally.plans import (
    agents,
    clients,
    loads,
    models,
    packages,
    raw_logs,
    storage,
    streams,
    traffic,
    usage,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    raw_logs,
    agents,
    usage,
    clients,
    packages,
    traffic,
    storage,
    loads,
    streams,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
