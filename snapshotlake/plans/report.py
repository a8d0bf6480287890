"""Build the report that joins each title's audience counters with its ten-bucket vote histogram."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from snapshotlake.functions.dates import calendar_day
from snapshotlake.operators.days import collect_distinct_days, filter_by_days
from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.operators.skew import Sharding
from snapshotlake.schemas import COUNTERS, LOAD_DAY, SCORES, VOTE_COLUMNS

REPORT_COLUMNS = ("anime_id", "anime_title", *COUNTERS, *VOTE_COLUMNS, "load_date")

IS_EXPECTED_SCORE = f"score BETWEEN {SCORES[0]} AND {SCORES[-1]}"

# Numeric sort key for (load_date, votes): epoch seconds, with 32-bit votes in the low-order digits.
# Its fixed width allows hash aggregation, which is faster than sorting for many small groups.
_DATED_RECENCY = f"""
    CAST(load_date - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))
    + coalesce(votes, -{2**32}) * 1E-16BD
"""


class Histories(NamedTuple):
    """DataFrames for the warehouse's three history tables."""

    titles: DataFrame
    counters: DataFrame
    scores: DataFrame

    def where(self, condition: Column) -> "Histories":
        """Filter all three DataFrames by ``condition``."""
        return Histories(*(df.where(condition) for df in self))

    def loaded_on(self, days: Sequence[date]) -> "Histories":
        """Filter counter and bucket states to the given load days, keeping all title versions."""
        counters, scores = (
            filter_by_days(
                df, LOAD_DAY if LOAD_DAY in df.columns else "date(load_date)", days
            )
            for df in (self.counters, self.scores)
        )
        return Histories(self.titles, counters, scores)

    def of_ids(self, ids: WantedKeys) -> "Histories":
        """Prefilter by title ID. The result may also include rows for other IDs."""
        return Histories(*map(ids.narrow, self, ("id", "anime_id", "anime_id")))


def pivot_latest_votes(
    scores: DataFrame,
    keys: Sequence[str],
    recency: str = "struct(load_date, votes)",
    also: Sequence[str] = (),
) -> DataFrame:
    """Pivot bucket states to the latest votes per key for scores 1 to 10, or null if missing.

    The latest row has the greatest ``recency``: by default load time (nulls first), then votes.
    ``also`` lists extra aggregates. Conditional aggregation needs one shuffle; ``pivot`` needs two.
    """
    vote_exprs = [
        f"max_by(votes, recency) FILTER (WHERE score = {score}) AS {column}"
        for score, column in zip(SCORES, VOTE_COLUMNS, strict=True)
    ]
    valid_scores = scores.where(IS_EXPECTED_SCORE).withColumn("recency", expr(recency))
    return valid_scores.groupBy(*keys).agg(*map(expr, [*vote_exprs, *also]))


def votes_by_day(scores: DataFrame) -> DataFrame:
    """Pivot the buckets that changed per ID and ``day``, without forward-filling."""
    dated_scores = scores.where("load_date IS NOT NULL").withColumn(
        "day", calendar_day("load_date")
    )
    return pivot_latest_votes(dated_scores, ["anime_id", "day"], _DATED_RECENCY)


def votes_by_title(scores: DataFrame) -> DataFrame:
    """Return each ID's latest votes per bucket and its first ``day``. Null dates rank as latest."""
    first_day = "CAST(min(load_date) AS DATE) AS day"
    recency = "struct(load_date IS NULL, load_date, votes)"
    return pivot_latest_votes(scores, ["anime_id"], recency, also=[first_day])


def daily_report(histories: Histories) -> DataFrame:
    """Build the report for each title and day that has both new counters and new votes."""
    return assemble_report(
        votes_by_day(histories.scores), histories.counters, histories.titles
    )


def title_report(histories: Histories) -> DataFrame:
    """Build the report that joins each title's latest votes with its first day's counters."""
    return assemble_report(
        votes_by_title(histories.scores), histories.counters, histories.titles
    )


REPORT_BUILDERS = {"day": daily_report, "title": title_report}


def assemble_report(
    votes: DataFrame, counters: DataFrame, titles: DataFrame
) -> DataFrame:
    """Join pivoted votes with all of the title's same-day counter states and all its versions.

    Votes are unique per ID and day, so only counters and title versions can cause join skew.
    """
    counter_states = counters.select(
        "anime_id", *COUNTERS, calendar_day("load_date").alias("day")
    )
    title_names = titles.selectExpr("id AS anime_id", "title AS anime_title")
    sharding = Sharding.of_matches(counter_states, title_names, ["anime_id"])
    return (
        sharding.left(counter_states)
        .join(sharding.everywhere(votes), ["anime_id", "day", *sharding.columns])
        .join(sharding.right(title_names), ["anime_id", *sharding.columns])
        .withColumnRenamed("day", "load_date")
        .select(*REPORT_COLUMNS)
    )


def find_affected_days(histories: Histories, new_rows: Histories) -> DataFrame:
    """Return the ``anime_id`` and ``day`` of every daily report row that ``new_rows`` can affect.

    A new counter or bucket state affects its own day. A new title version affects all days for its ID.
    """
    key_columns = ["anime_id", "load_date"]
    changed_title_ids = new_rows.titles.selectExpr("id AS anime_id")
    affected_keys = (
        WantedKeys.of(changed_title_ids, "anime_id")
        .narrow(histories.counters.select(key_columns), "anime_id")
        .join(changed_title_ids, "anime_id", "left_semi")
        .union(new_rows.counters.select(key_columns))
        .union(new_rows.scores.select(key_columns))
    )
    return (
        affected_keys.select("anime_id", calendar_day("load_date").alias("day"))
        .dropna()
        .distinct()
    )


def daily_report_for_keys(histories: Histories, affected_keys: DataFrame) -> DataFrame:
    """Build the daily report for the given (``anime_id``, ``day``) keys, reading only those days."""
    ids = WantedKeys.of(affected_keys, "anime_id")
    titles, counters, scores = histories.loaded_on(
        collect_distinct_days(affected_keys, "day")
    ).of_ids(ids)
    votes = votes_by_day(scores).join(affected_keys, ["anime_id", "day"], "left_semi")
    return assemble_report(votes, counters, titles)
