"""Select each title's latest record: per day in the snapshots, and overall in the history tables.

Deduplication uses aggregates, so a frequently polled title is reduced to one row per task before
the shuffle. The result has at most one row per title and day, so downstream modules can safely
use windows partitioned by title.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from snapshotlake.functions.dates import descending_time_key
from snapshotlake.operators.picks import first_per_key, last_per_key
from snapshotlake.schemas import LIST_STATES

# The latest counter state sorts last; the counters are only tiebreakers.
COUNTER_ORDER_COLUMNS = ("load_date", "total", *LIST_STATES)


def get_latest_per_day(
    snapshots: DataFrame, *columns: str, **expressions: str
) -> DataFrame:
    """Select values from the highest ``record_no`` per non-null ``mal_id`` and snapshot date."""
    projections = {**{name: name for name in columns}, **expressions}
    return (
        snapshots.where("mal_id IS NOT NULL")
        .selectExpr(
            "mal_id",
            "snapshot_date",
            "record_no",
            *(f"{expr} AS {name}" for name, expr in projections.items()),
        )
        .groupBy("mal_id", "snapshot_date")
        .agg(*(F.expr(f"max_by({name}, record_no) AS {name}") for name in projections))
    )


def get_daily_audience_totals(documents: DataFrame) -> DataFrame:
    """Return the last non-null ``total`` per title and day."""
    return get_latest_per_day(
        documents.where("data.total IS NOT NULL"), total="data.total"
    )


def daily_title_window(*extra_keys: str, backward: bool = False) -> WindowSpec:
    """Build a per-title window ordered by snapshot date, descending if ``backward`` is set."""
    order = desc("snapshot_date") if backward else "snapshot_date"
    return Window.partitionBy("mal_id", *extra_keys).orderBy(order)


def get_latest_titles(titles: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest version per id. Ties prefer non-airing rows, then the smallest title."""
    return first_per_key(
        titles,
        ["id"],
        [descending_time_key("load_date"), "airing", "title"],
        **extra_aggs,
    )


def get_latest_counters(counters: DataFrame) -> DataFrame:
    """Return the latest counter state per id."""
    return last_per_key(counters, ["anime_id"], COUNTER_ORDER_COLUMNS)
