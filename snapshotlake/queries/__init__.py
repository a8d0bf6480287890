"""Entry points that run each job against a directory of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
use a new directory from ``sources.scratch.output_folder`` and return the data read back from it.
The ``*_sql`` modules contain equivalent DuckDB SQL that the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapshotlake.queries import (
    analytics,
    audits,
    lake,
    landing,
    models,
    reports,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            landing,
            lake,
            warehouse,
            reports,
            audits,
            analytics,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
