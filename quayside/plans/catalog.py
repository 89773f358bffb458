"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    core,
    files,
    loads,
    marts,
    models,
    monitoring,
    quality,
    sample,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def _discover_plans(module: ModuleType) -> Iterator[Plan]:
    """Yield the functions defined in ``module`` whose only required parameters are ``spark`` and ``snapshot_dir``."""
    for member in vars(module).values():
        if inspect.isfunction(member) and member.__module__ == module.__name__:
            parameters = inspect.signature(member).parameters.values()
            if [param.name for param in parameters if param.default is param.empty] == [
                "spark",
                "snapshot_dir",
            ]:
                yield member


PLANS: dict[str, Plan] = {
    plan.__name__: plan
    for module in (
        loads,
        files,
        monitoring,
        quality,
        sample,
        core,
        marts,
        streams,
        models,
    )
    for plan in _discover_plans(module)
}
