"""Registry of the queries that can be run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiretally.jobs import queries as jobs
from wiretally.models import queries as models
from wiretally.operators import queries as operators
from wiretally.plans import queries as plans
from wiretally.sources import queries as sources
from wiretally.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Register every public function defined in each package's ``queries`` module.
QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, plans, streaming, models, sources, operators)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
