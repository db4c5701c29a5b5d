"""Registry of predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfledger.plans import analytics, extracts, loads, models, quality, reports

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (extracts, loads, reports, quality, analytics, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
