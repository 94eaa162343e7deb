"""Finding the queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from firstdue.fraud import queries as fraud
from firstdue.models import queries as models
from firstdue.operators import queries as operators
from firstdue.plans import queries as plans
from firstdue.quality import queries as quality
from firstdue.reports import queries as reports
from firstdue.streaming import queries as streaming

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Every public function of a `queries` module. Each takes a session, a folder and `Options`."""
    return {
        name: query
        for module in (plans, operators, quality, reports, fraud, models, streaming)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
