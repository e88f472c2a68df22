"""Registry of ready-to-run jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.plans import (
    analytics,
    ingest,
    models,
    quality,
    reports,
    streams,
    warehouse,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, warehouse, reports, quality, analytics, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
