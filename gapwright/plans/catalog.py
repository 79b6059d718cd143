"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gapwright.plans import (
    audit,
    cleaning,
    completeness,
    estimates,
    gaps,
    loads,
    market,
    membership,
    pages,
    streams,
    unpaired,
    vendor,
)

_TOPIC_MODULES = (
    loads,
    gaps,
    completeness,
    membership,
    cleaning,
    pages,
    vendor,
    audit,
    market,
    estimates,
    streams,
    unpaired,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Every public function defined in a topic module is a query."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
