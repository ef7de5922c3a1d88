"""Registry of query entry points and their reference SQL files."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from termbook.plans.booking import queries as booking
from termbook.plans.calibration import queries as calibration
from termbook.plans.lifecycle import queries as lifecycle
from termbook.plans.loading import queries as loading
from termbook.plans.maintenance import queries as maintenance
from termbook.plans.models import queries as models
from termbook.plans.pricing import queries as pricing
from termbook.plans.quality import queries as quality
from termbook.plans.revenue import queries as revenue
from termbook.plans.workflows import queries as workflows
from termbook.streaming import queries as streaming

Query = Callable[..., DataFrame]

_AREAS = (
    booking,
    revenue,
    loading,
    pricing,
    quality,
    maintenance,
    lifecycle,
    calibration,
    models,
    workflows,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: query
    for module in _AREAS
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def load_reference_sql(query: Query, name: str | None = None) -> str | None:
    """Load the DuckDB SQL that reproduces ``query`` with its default arguments, over views of the input tables.

    The file is named after the query and stored next to its module. Queries that depend on random draws, sketches
    or fitted models have no such file; pass ``name`` to load a sibling file that covers the exact part of the result.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    return path.read_text(encoding="utf-8") if name or path.exists() else None
