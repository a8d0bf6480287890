"""Tests for HTTP fetching, using a mock service that runs inside the tasks and opens no port."""

import time
import urllib.error
import urllib.request
import uuid
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pytest

from snapshotlake.plans import landing
from snapshotlake.queries import landing as landing_queries
from snapshotlake.sources import retries
from snapshotlake.sources.http import HttpClient, RateLimiter, http_get
from snapshotlake.sources.live_service import LiveService
from snapshotlake.sources.requests import build_page_requests
from snapshotlake.sources.retries import ServiceUnavailable
from tests.samples import (
    DAY_1,
    DAY_2,
    make_stats_body,
    make_catalog_records,
    entry,
    make_logged_service,
    make_page_body,
)
from tests.support import make_df, collect_sorted, stopped_at, write_tables

THROTTLED = (429, None)
NO_RESPONSE = (None, None)


def statistics_path(mal_id):
    return f"/anime/{mal_id}/statistics"


def page_path(page):
    return f"/anime?page={page}&sfw=true"


class ScriptedService:
    """Mock service that returns each path's responses in order and logs each request to a file."""

    def __init__(self, folder, script):
        self.folder = Path(folder, "requests")
        self.folder.mkdir()
        self.script = script

    def client(self, rate=1_000):
        folder, script = self.folder, self.script

        def respond(path):
            received_at = time.time()
            prior_attempts = sum(
                log_file.read_text() == path for log_file in folder.iterdir()
            )
            (folder / f"{received_at} {uuid.uuid4()}").write_text(path)
            responses = script.get(path, [(404, None)])
            return responses[min(prior_attempts, len(responses) - 1)]

        return HttpClient("", rate, workers=3, transport=respond)

    def requests(self):
        return Counter(log_file.read_text() for log_file in self.folder.iterdir())

    def times(self):
        return sorted(
            float(log_file.name.split()[0]) for log_file in self.folder.iterdir()
        )


def test_retries_only_retryable_requests_without_duplicates_on_restart(spark, folder):
    script = {"a": [(200, "A")], "b": [THROTTLED, (200, "B")], "d": [THROTTLED]}
    script["e"] = [NO_RESPONSE, (500, None)]
    service = ScriptedService(folder, script)
    requests_df = make_df(
        spark, "run_date date, path string", [(DAY_1, path) for path in "abcde"]
    )

    def fetch():
        return retries.fetch_with_retries(
            requests_df, service.client().ask, f"{folder}/log", 3
        )

    with stopped_at(retries, "_send", call=3):
        fetch()
    responses = fetch()
    retries.store_outcomes(responses, folder)

    succeeded_df, failed_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("succeeded", "failed")
    )
    assert collect_sorted(succeeded_df, "path", "body") == [("a", "A"), ("b", "B")]
    assert collect_sorted(failed_df, "path", "status") == [
        ("c", 404),
        ("d", 429),
        ("e", 500),
    ]
    assert collect_sorted(retries.summarize_retries(responses).drop("run_date")) == [
        (1, 5, 1, 2, 2, 1),
        (2, 2, 1, 1, 0, 2),
        (3, 1, 0, 1, 0, 2),
    ]
    assert service.requests() == {"a": 1, "b": 2, "c": 1, "d": 3, "e": 2}


def test_rate_limiter_assigns_distinct_slots_to_workers():
    limiters = [RateLimiter(rate=4, worker=worker, workers=3) for worker in range(3)]
    send_times = sorted(
        limiter.reserve(now) for now in (10.1, 10.1, 10.2, 15.0) for limiter in limiters
    )
    assert send_times[0] >= 10.1
    assert all(later - earlier >= 0.25 for earlier, later in pairwise(send_times))
    assert send_times[8] - send_times[0] == 2.0


def test_rate_limit_is_enforced_across_tasks(spark, folder):
    service = ScriptedService(folder, {})
    start_time = time.time()
    assert (
        service.client(rate=20)
        .ask(spark.range(60).selectExpr("string(id) path"))
        .count()
        == 60
    )
    assert all(
        timestamp >= start_time + n / 20 for n, timestamp in enumerate(service.times())
    )


@pytest.fixture
def catalog_service(folder):
    pages = [
        make_page_body(*map(entry, range(first_id, first_id + 30)), last=2)
        for first_id in (1, 31)
    ]
    script = {
        page_path(1): [(200, pages[0])],
        page_path(2): [THROTTLED, (200, pages[1])],
    }
    script |= {statistics_path(n): [(200, make_stats_body(n))] for n in range(60)}
    return ScriptedService(folder, script)


def test_full_ingest_requests_all_pages_and_catalog_ids(spark, zone, catalog_service):
    live_service = LiveService(
        spark, catalog_service.client(), f"{zone.root}/responses"
    )
    assert landing.ingest(live_service, zone, [DAY_1], "run") == landing.IngestReport(
        [DAY_1], 60, 59
    )
    totals = collect_sorted(
        zone.read_statistics([DAY_1]).select("mal_id", "data.total")
    )
    assert totals == [(n, n) for n in range(1, 60)]


def test_long_fetch_resumes_from_last_checkpoint(spark, folder, catalog_service):
    checkpoint_interval = timedelta(
        seconds=20 / 1_000
    )  # 20 requests at 1,000 per second
    live_service = LiveService(
        spark, catalog_service.client(), f"{folder}/log", save_every=checkpoint_interval
    )
    requests_df = make_df(
        spark, "run_date date, mal_id bigint", [(DAY_1, n) for n in range(60)]
    )
    with stopped_at(retries, "_send", call=3):
        live_service.statistics(requests_df, [DAY_1])
    assert 0 < catalog_service.requests().total() < 60
    responses_df = live_service.statistics(requests_df, [DAY_1])
    assert collect_sorted(responses_df, "mal_id", "status") == [
        (n, 200) for n in range(60)
    ]
    assert catalog_service.requests().total() == 60


@pytest.mark.parametrize("lost_path", [page_path(2), statistics_path(7)])
def test_outage_fails_ingest_preserves_snapshot_and_allows_resume(
    spark, zone, catalog_service, lost_path
):
    def ingest():
        live_service = LiveService(
            spark, catalog_service.client(), f"{zone.root}/responses"
        )
        return landing.ingest(live_service, zone, [DAY_1], "rerun")

    landing.ingest(make_logged_service(spark), zone, [DAY_1], "first")
    read_snapshot = (
        zone.read_catalog if lost_path == page_path(2) else zone.read_statistics
    )
    landed_rows = collect_sorted(read_snapshot([DAY_1]))
    with mock.patch.dict(catalog_service.script, {lost_path: [NO_RESPONSE]}):
        with pytest.raises(ServiceUnavailable, match="connection was lost"):
            ingest()
    assert collect_sorted(read_snapshot([DAY_1])) == landed_rows != []
    assert catalog_service.requests()[lost_path] == 1 + HttpClient.reconnects
    assert ingest() == landing.IngestReport([DAY_1], 60, 59)


def test_fetch_query_reads_url_and_rate_from_spark_conf(spark, folder):
    script = {f"here{statistics_path(n)}": [(200, str(n))] for n in range(20)}
    script[f"here{statistics_path(3)}"].insert(0, THROTTLED)
    service = ScriptedService(folder, script)
    session = spark.newSession()
    session.conf.set(landing_queries.SERVICE_URL_SETTING, "here")
    session.conf.set(landing_queries.SERVICE_RATE_SETTING, "20")
    duplicated_records = make_catalog_records(*((DAY_1, n // 2, "") for n in range(40)))
    write_tables(folder, catalog_snapshots=duplicated_records)
    responses_df = landing_queries.fetch_live_responses(
        session, folder, service.client().transport
    )
    assert collect_sorted(responses_df, "mal_id", "body") == [
        (n, str(n)) for n in range(20)
    ]
    request_times = service.times()
    assert len(request_times) == 21 and request_times[-1] - request_times[0] > 19 / 20


def test_sample_run_requests_only_sampled_pages_and_ids(spark, zone, catalog_service):
    live_service = LiveService(
        spark, catalog_service.client(), f"{zone.root}/responses"
    )
    landing.ingest(live_service, zone, [DAY_1], "run", sample_pages=1)
    expected_paths = [page_path(1), *map(statistics_path, range(1, 26))]
    assert catalog_service.requests() == Counter(expected_paths)


def test_missing_page_count_raises_service_unavailable(spark, folder):
    client = ScriptedService(folder, {page_path(1): [(503, None)]}).client()
    with pytest.raises(ServiceUnavailable):
        LiveService(spark, client, f"{folder}/responses").pages([DAY_1])


def test_large_and_empty_page_ranges_expand_without_gaps(spark):
    page_counts_df = make_df(
        spark, "run_date date, pages int", [(DAY_1, 250_001), (DAY_2, 0)]
    )
    summary_df = build_page_requests(page_counts_df).selectExpr(
        "count(*)", "count(DISTINCT page)", "max(page)"
    )
    assert collect_sorted(summary_df) == [(250_001,) * 3]


def test_http_get_returns_status_on_http_error_and_none_on_timeout():
    ok_response = mock.MagicMock(status=200, read=lambda: "é".encode())
    ok_response.__enter__.return_value = ok_response
    side_effects = [
        ok_response,
        urllib.error.HTTPError("", 429, "", None, None),
        TimeoutError(),
    ]
    with mock.patch.object(urllib.request, "urlopen", side_effect=side_effects):
        responses = [http_get("https://catalog.invalid") for _ in side_effects]
    assert responses == [(200, "é"), (429, None), (None, None)]
