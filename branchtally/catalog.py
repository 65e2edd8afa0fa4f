"""Registry of runnable queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from branchtally.forecasting import queries as forecasting
from branchtally.models import queries as models
from branchtally.plans import queries as plans
from branchtally.quality import queries as quality
from branchtally.reports import chart_queries
from branchtally.reports import queries as reports
from branchtally.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        quality,
        reports,
        chart_queries,
        forecasting,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]


def get_output_dir_param(name: str) -> str | None:
    """Return the name of the query's output directory parameter, or None if it writes no tables."""
    _, _, *extra_params = inspect.signature(QUERIES[name]).parameters
    return next((param for param in extra_params if param.endswith("_dir")), None)
