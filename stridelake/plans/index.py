"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans import (
    activities,
    audits,
    dashboards,
    efficiency,
    environment,
    events,
    fatigue,
    live,
    models,
    routes,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


PLANS: dict[str, Plan] = get_public_functions(
    activities,
    events,
    environment,
    fatigue,
    efficiency,
    dashboards,
    routes,
    audits,
    live,
    models,
)
