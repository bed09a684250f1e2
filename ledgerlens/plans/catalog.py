"""Job discovery by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerlens.plans import (
    attribution,
    collection,
    control,
    detection,
    estimates,
    events,
    ledger,
    live,
    matching,
    predictions,
    reconciliation,
    reports,
)

JOB_MODULES = (
    reconciliation,
    events,
    ledger,
    detection,
    reports,
    matching,
    attribution,
    collection,
    live,
    control,
    estimates,
    predictions,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
