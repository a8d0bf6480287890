"""Operators on a table's distinct dates, whose number is bounded by days elapsed, not row count."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, nvl

from snapshotlake.functions.dates import date_literal
from snapshotlake.schemas import DATE, struct
from snapshotlake.sources.scratch import create_local_dataframe


def collect_distinct_days(df: DataFrame, day_col: str) -> list[date]:
    """Collect the distinct non-null values of a date column in ascending order."""
    return sorted(row[0] for row in df.select(day_col).dropna().distinct().collect())


def filter_by_days(df: DataFrame, day_col: str, days: Sequence[date]) -> DataFrame:
    """Filter to rows whose date is in ``days``, using a predicate that can be pushed down."""
    return df.where(f"{day_col} IN ({', '.join(map(date_literal, days)) or 'NULL'})")


def filter_by_day_range(
    df: DataFrame, day_col: str, start: date, end: date
) -> DataFrame:
    """Filter to rows whose date is between ``start`` and ``end``, inclusive."""
    return df.where(
        f"{day_col} >= {date_literal(start)} AND {day_col} <= {date_literal(end)}"
    )


def days_in_range(days: Sequence[date], start_col: str, end_col: str) -> Column:
    """Return an array of the ``days`` between two date columns; a null bound means unbounded."""
    calendar = expr(f"CAST(array({', '.join(map(date_literal, days))}) AS ARRAY<DATE>)")
    return F.filter(
        calendar, lambda day: day.between(nvl(start_col, day), nvl(end_col, day))
    )


def with_adjacent_day(
    df: DataFrame,
    day_col: str,
    days: Sequence[date],
    output_col: str,
    later: bool = False,
) -> DataFrame:
    """Add each row's previous date in ``days`` (next if ``later``), or null if there is none."""
    pairs = list(pairwise(sorted(days, reverse=not later)))
    calendar = create_local_dataframe(
        df.sparkSession, pairs, struct(**{day_col: DATE, output_col: DATE})
    )
    return df.join(broadcast(calendar), day_col, "left")
