"""Report discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from deedworks.plans import (
    full_run,
    linkage,
    loading,
    maps,
    market,
    models,
    prices,
    quality,
    timeline,
    updates,
)

REPORT_MODULES = (
    full_run,
    loading,
    quality,
    market,
    timeline,
    prices,
    maps,
    linkage,
    models,
    updates,
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the report modules, keyed by name."""
    return {
        name: member
        for module in REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
