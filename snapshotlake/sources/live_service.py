"""The live HTTP API source for the landing jobs."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from snapshotlake.functions.keys import STATISTICS_PATH, request_path
from snapshotlake.schemas import DATE, INT, struct
from snapshotlake.sources.http import HttpClient
from snapshotlake.sources.requests import get_page_counts, build_page_requests
from snapshotlake.sources.retries import (
    MAX_ATTEMPTS,
    ServiceUnavailable,
    fetch_with_retries,
)
from snapshotlake.sources.scratch import create_local_dataframe, scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveService:
    """Fetches responses over HTTP, retrying throttled requests and raising on an outage.

    A run's responses are checkpointed in ``folder`` and reused on restart. A rate-limited crawl
    takes hours, so it is split into batches that each take about ``save_every``. An interruption
    or executor failure loses at most one batch of work.
    """

    spark: SparkSession
    client: HttpClient
    folder: str
    max_attempts: int = MAX_ATTEMPTS
    save_every: timedelta = timedelta(minutes=15)

    def pages(self, days: Sequence[date], page_limit: int | None = None) -> DataFrame:
        """Fetch pages 1 to ``page_limit``, which defaults to the page count reported by page 1."""
        counts = (
            self._page_counts(days)
            if page_limit is None
            else dict.fromkeys(days, page_limit)
        )
        requests = self._page_requests(counts)
        return self._fetch(requests, sum(counts.values()), f"{self.folder}/pages")

    def statistics(self, requests: DataFrame, days: Sequence[date]) -> DataFrame:
        """Fetch statistics for each ``run_date`` and ``mal_id``."""
        log.info("fetching statistics for %s", ", ".join(map(str, days)))
        with_path_df = requests.withColumn(
            "path", request_path(STATISTICS_PATH, "mal_id")
        )
        return self._fetch(with_path_df, requests.count(), f"{self.folder}/statistics")

    def _page_counts(self, days: Sequence[date]) -> dict[date, int]:
        first_page_requests = self._page_requests(dict.fromkeys(days, 1))
        responses = self._fetch(
            first_page_requests, len(days), scratch_path(self.spark)
        )
        counts = dict(get_page_counts(responses).dropna().collect())
        if set(days) - counts.keys():
            raise ServiceUnavailable(f"no page count from {self.client.base_url}")
        return counts

    def _page_requests(self, counts: dict[date, int]) -> DataFrame:
        schema = struct(run_date=DATE, pages=INT)
        return build_page_requests(
            create_local_dataframe(self.spark, list(counts.items()), schema)
        )

    def _fetch(self, requests: DataFrame, num_requests: int, folder: str) -> DataFrame:
        duration = timedelta(seconds=num_requests / self.client.requests_per_second)
        log.info("%d requests will take about %s", num_requests, duration)
        num_batches = max(math.ceil(duration / self.save_every), 1)
        responses = fetch_with_retries(
            requests,
            self.client.ask,
            folder,
            self.max_attempts,
            num_batches,
            must_answer=True,
        )
        return responses.where("is_final").drop("path", "attempt", "is_final")
