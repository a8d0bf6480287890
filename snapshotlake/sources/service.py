"""The web service interface for landing jobs, and an implementation that replays response logs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapshotlake.operators.days import filter_by_days
from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.operators.picks import first_per_key
from snapshotlake.operators.skew import lookup_join
from snapshotlake.sources.scratch import materialize

OK = 200
THROTTLED = 429

FetchFn = Callable[[DataFrame, int], DataFrame]
"""Sends each request once for the given attempt number, adding ``status`` and ``body`` columns."""


class Service(Protocol):
    """Provides the final response to each request. The status is 429 if all attempts were throttled."""

    def pages(self, days: Sequence[date], page_limit: int | None = None) -> DataFrame:
        """Return each day's catalog pages as ``run_date``, ``page``, ``status`` and ``body``."""

    def statistics(self, requests: DataFrame, days: Sequence[date]) -> DataFrame:
        """Add ``status`` and ``body`` to requests that are unique by ``run_date`` and ``mal_id``.

        Both columns are null if there is no response. All requests must fall on ``days``.
        """


@dataclass(frozen=True)
class ReplayService:
    """Replays a crawler's response logs to land or rebuild previously crawled days."""

    catalog_log: DataFrame | None = None
    stats_log: DataFrame | None = None

    def pages(self, days: Sequence[date], page_limit: int | None = None) -> DataFrame:
        """Return the logged pages for ``days``, limited to pages 1 to ``page_limit`` if set."""
        log_df = filter_by_days(self.catalog_log, "run_date", days)
        if page_limit is not None:
            log_df = log_df.where(col("page").between(1, page_limit))
        return get_final_responses(log_df, "page").select(
            "run_date", "page", "status", "body"
        )

    def statistics(self, requests: DataFrame, days: Sequence[date]) -> DataFrame:
        """Join each request to its final logged response, ignoring unrequested responses."""
        join_keys = ["run_date", "mal_id"]
        log_df = filter_by_days(self.stats_log, "run_date", days)
        log_df = WantedKeys.of(requests, "mal_id").narrow(log_df, "mal_id")
        responses = get_final_responses(log_df, "mal_id").select(
            *join_keys, "status", "body"
        )
        return requests.join(responses, join_keys, "left")


def get_final_responses(log_df: DataFrame, key: str, **extra_aggs: Column) -> DataFrame:
    """Return the first unthrottled response per day and ``key``, or the first if all are throttled."""
    order_by = [col("status") == THROTTLED, "attempt", "response_id"]
    return first_per_key(log_df, [key, "run_date"], order_by, **extra_aggs)


def get_latest_run_responses(log_df: DataFrame, key: str) -> DataFrame:
    """Return the logged responses from the latest run that requested each ``key``."""
    latest_runs = log_df.groupBy(key).agg(F.max("run_date").alias("run_date"))
    return lookup_join(log_df, latest_runs, [key, "run_date"], "left_semi")


def make_replay_fetcher(log_df: DataFrame, keys: list[str]) -> FetchFn:
    """Build a fetch function that replays a response log by attempt number.

    Retries are materialized up front, so the log is scanned only twice.
    """
    deduplicated_retries = first_per_key(
        log_df.where("attempt > 1"), ["attempt", *keys], ["response_id"]
    )
    retries = materialize(deduplicated_retries)

    def fetch(requests: DataFrame, attempt: int) -> DataFrame:
        if attempt == 1:
            responses = first_per_key(
                log_df.where("attempt = 1"), keys, ["response_id"]
            )
        else:
            responses = retries.where(f"attempt = {attempt}")
        return requests.join(responses.select(*keys, "status", "body"), keys, "left")

    return fetch
