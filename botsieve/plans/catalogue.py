"""Catalogue of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from botsieve.plans import (
    detection,
    detectors,
    messages,
    models,
    registries,
    reports,
    streams,
    tuning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        messages,
        detection,
        detectors,
        streams,
        registries,
        tuning,
        reports,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
