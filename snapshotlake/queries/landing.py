"""Queries for API ingestion into the raw zone. Response logs are replayed to simulate the API."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from snapshotlake.operators.days import collect_distinct_days, filter_by_days
from snapshotlake.plans import landing
from snapshotlake.plans.sampling import parse_sample_size
from snapshotlake.schemas import (
    CATALOG_DATASET,
    CATALOG_RECORD,
    CATALOG_SNAPSHOTS,
    COUNTERS,
    PAGE_SIZE,
)
from snapshotlake.session import run_concurrently
from snapshotlake.sources import retries
from snapshotlake.sources.http import HttpClient, Response, http_get
from snapshotlake.sources.inputs import load, load_spread
from snapshotlake.sources.live_service import LiveService
from snapshotlake.sources.raw_zone import RawZone, select_catalog_snapshots
from snapshotlake.sources.requests import page_progress, statistics_progress
from snapshotlake.sources.scratch import materialize, output_folder
from snapshotlake.sources.service import (
    OK,
    THROTTLED,
    ReplayService,
    get_latest_run_responses,
    make_replay_fetcher,
)

SERVICE_URL_SETTING = "spark.snapshotlake.service.url"
SERVICE_RATE_SETTING = "spark.snapshotlake.service.rate"


def land_catalog(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = landing.DEFAULT_FIELDS
) -> DataFrame:
    """Land every logged run's catalog pages as a dated snapshot, and read the records back."""
    service = ReplayService(catalog_log=load(spark, data_dir, "catalog_responses"))
    raw_zone = _create_raw_zone(spark)
    days = collect_distinct_days(service.catalog_log, "run_date")
    landing.land_catalog(service, raw_zone, days, fields=fields)
    return raw_zone.read_catalog(days).selectExpr(
        "snapshot_date AS run_date", "page", "pos", *CATALOG_RECORD.names
    )


def land_stats(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Land and return statistics for each catalog record on ``day``, or on all logged days."""
    service = ReplayService(stats_log=load(spark, data_dir, "stats_responses"))
    catalog, days = _load_input_snapshots(spark, data_dir, service, day)
    raw_zone = _create_raw_zone(spark)
    landing.land_statistics(service, raw_zone, catalog, days)
    sum_of_votes = """aggregate(data.scores.votes, bigint(NULL),
                                (sum, votes) -> coalesce(sum + votes, sum, votes))"""
    return raw_zone.read_statistics(days).selectExpr(
        "record_no",
        "snapshot_date",
        "mal_id",
        *(f"data.{name}" for name in COUNTERS),
        "array_size(data.scores) AS buckets",
        f"{sum_of_votes} AS votes",
    )


def ingest_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily catalog and statistics ingestion and flag records whose statistics landed."""
    raw_zone, days = _ingest(spark, data_dir, sample_pages=None)
    return _with_stats_landed_flag(
        raw_zone.read_catalog(days), raw_zone, days
    ).selectExpr(
        "snapshot_date AS run_date",
        "page",
        "pos",
        "mal_id",
        "title",
        "stats_landed",
        "total",
    )


def ingest_sample_run(
    spark: SparkSession, data_dir: str, arguments: Sequence[str] = ("sample", "-n", "4")
) -> DataFrame:
    """Ingest the first N pages as a sample. Invalid ``arguments`` fall back to a full run."""
    sample_pages = parse_sample_size(arguments)
    raw_zone, days = _ingest(spark, data_dir, sample_pages)
    sample = landing.limit_records_per_day(
        raw_zone.read_catalog(days), sample_pages and sample_pages * PAGE_SIZE
    )
    return _with_stats_landed_flag(sample, raw_zone, days).selectExpr(
        "snapshot_date AS run_date",
        "position",
        "page",
        "mal_id",
        "title",
        "stats_landed",
        "total",
    )


def land_stats_sample(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    arguments: Sequence[str] = ("sample", "-n", "20"),
) -> DataFrame:
    """Land statistics for the first N records of each day and return each request's outcome."""
    service = ReplayService(stats_log=load(spark, data_dir, "stats_responses"))
    catalog, days = _load_input_snapshots(spark, data_dir, service, day)
    sample = materialize(
        landing.limit_records_per_day(catalog, parse_sample_size(arguments))
    )
    raw_zone = _create_raw_zone(spark)
    landing.land_statistics(service, raw_zone, sample, days)

    failures = raw_zone.quarantine.records(
        landing.FAILED_STATISTICS, "run_date date, mal_id bigint, status int"
    ).withColumnRenamed("run_date", "snapshot_date")
    return (
        _with_stats_landed_flag(sample, raw_zone, days)
        .join(failures, ["snapshot_date", "mal_id"], "left")
        .selectExpr(
            "snapshot_date",
            "position",
            "mal_id",
            f"IF(stats_landed, {OK}, nullif(status, {THROTTLED})) AS status",
            "stats_landed AS landed",
            "total",
        )
    )


def plan_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page requests required by each run, with their outcomes."""
    return page_progress(load_spread(spark, data_dir, "catalog_responses"))


def plan_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List one statistics request per catalog record, in order, and whether it has landed."""
    return statistics_progress(
        load(spark, data_dir, "catalog_snapshots"),
        load(spark, data_dir, "stats_snapshots"),
    )


def fetch_retry_rounds(
    spark: SparkSession, data_dir: str, max_attempts: int = retries.MAX_ATTEMPTS
) -> DataFrame:
    """Fetch each day's logged IDs, retry throttled requests, and summarize each attempt."""
    response_log = load(spark, data_dir, "stats_responses")
    output_dir = output_folder(spark, "fetch")
    requests = response_log.select("run_date", "mal_id").distinct()
    fetcher = make_replay_fetcher(response_log, ["run_date", "mal_id"])
    responses = retries.fetch_with_retries(requests, fetcher, output_dir, max_attempts)
    retries.store_outcomes(responses, output_dir)
    return retries.summarize_retries(responses).withColumnRenamed("attempt", "round")


def fetch_live_responses(
    spark: SparkSession, data_dir: str, transport: Callable[[str], Response] = http_get
) -> DataFrame:
    """Request statistics for each distinct catalog ID and day, and return the final responses.

    Requests are sent to ``spark.snapshotlake.service.url`` and rate-limited to
    ``spark.snapshotlake.service.rate`` per second. If no URL is configured, each attempt is
    replayed from the ID's latest logged run, and requests missing from the log get a null status.
    """
    catalog = load(spark, data_dir, "catalog_snapshots")
    requests = (
        catalog.selectExpr("snapshot_date AS run_date", "mal_id").dropna().distinct()
    )
    output_dir = output_folder(spark, "responses")
    if url := spark.conf.get(SERVICE_URL_SETTING, None):
        rate_limit = float(
            spark.conf.get(SERVICE_RATE_SETTING, str(HttpClient.requests_per_second))
        )
        service = LiveService(
            spark, HttpClient(url, rate_limit, transport=transport), output_dir
        )
        return service.statistics(
            requests, collect_distinct_days(catalog, "snapshot_date")
        )
    fetcher = make_replay_fetcher(
        get_latest_run_responses(load(spark, data_dir, "stats_responses"), "mal_id"),
        ["mal_id"],
    )
    responses = retries.fetch_with_retries(requests, fetcher, output_dir)
    return responses.where("is_final").drop("attempt", "is_final")


def scan_snapshot_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Write all catalog snapshots partitioned by date and read back ``day`` (default: latest)."""
    raw_zone = _create_raw_zone(spark)
    raw_zone.write_catalog(load(spark, data_dir, "catalog_snapshots"), regroup=False)
    days = [day] if day else raw_zone.days(CATALOG_DATASET)[-1:]
    return raw_zone.read_catalog(days).select(*CATALOG_SNAPSHOTS.names)


def _create_raw_zone(spark: SparkSession) -> RawZone:
    return RawZone(spark, output_folder(spark, "raw"))


def _ingest(
    spark: SparkSession, data_dir: str, sample_pages: int | None
) -> tuple[RawZone, list[date]]:
    service = ReplayService(
        load(spark, data_dir, "catalog_responses"),
        load(spark, data_dir, "stats_responses"),
    )
    raw_zone = _create_raw_zone(spark)
    days = collect_distinct_days(service.catalog_log, "run_date")
    return (
        raw_zone,
        landing.ingest(service, raw_zone, days, "replay", sample_pages).days,
    )


def _load_input_snapshots(
    spark: SparkSession, data_dir: str, service: ReplayService, day: date | None
) -> tuple[DataFrame, list[date]]:
    """Return the catalog snapshots and their dates for ``day``, or for all logged days.

    If ``day`` is given, it must have a catalog snapshot.
    """
    snapshots = load(spark, data_dir, "catalog_snapshots")
    catalog = snapshots.select("record_no", "snapshot_date", "mal_id")
    if day:
        return select_catalog_snapshots(catalog, [day]), [day]
    catalog_days, logged_days = run_concurrently(
        spark,
        lambda: collect_distinct_days(catalog, "snapshot_date"),
        lambda: collect_distinct_days(service.stats_log, "run_date"),
    )
    days = sorted(set(catalog_days) & set(logged_days))
    return filter_by_days(catalog, "snapshot_date", days), days


def _with_stats_landed_flag(
    records: DataFrame, raw_zone: RawZone, days: Sequence[date]
) -> DataFrame:
    join_keys = ["snapshot_date", "record_no"]
    landed_stats = raw_zone.read_statistics(days).selectExpr(
        *join_keys, "true AS found", "data.total"
    )
    return records.join(landed_stats, join_keys, "left").withColumn(
        "stats_landed", isnotnull("found")
    )
