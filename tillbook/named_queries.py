"""Looking up the named queries, each a function of a session and a dataset folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.discovery import public_functions
from tillbook.jobs import queries as jobs
from tillbook.models import queries as models
from tillbook.plans import queries as plans
from tillbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """The public functions of all `queries` modules, by name."""
    return public_functions(jobs, plans, models, streaming)
