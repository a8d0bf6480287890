"""Streaming materialized views of the catalog, daily audiences and crawler throttling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from snapshotlake.functions.dates import calendar_day
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.picks import last_per_key
from snapshotlake.operators.skew import lookup_join
from snapshotlake.schemas import INT, struct
from snapshotlake.sources.service import OK, THROTTLED
from snapshotlake.streaming.views import (
    MaterializedView,
    build_recomputed_view,
    build_upsert_view,
)


def current_catalog(catalog: DataFrame, root: str) -> MaterializedView:
    """Build a view of each title's latest record, first and last seen dates, and record count."""
    latest_records = last_per_key(
        catalog.where("mal_id IS NOT NULL"),
        ["mal_id"],
        ["snapshot_date", "record_no"],
        first_seen=F.min("snapshot_date"),
        last_seen=F.max("snapshot_date"),
        records=count("*"),
    ).drop("snapshot_date", "record_no")
    return build_upsert_view(latest_records, ["mal_id"], root)


def throttle_windows(
    log: DataFrame, root: str, length: str = "30 minutes", every: str = "10 minutes"
) -> MaterializedView:
    """Build a view of total, throttled and failed response counts per sliding fetch-time window."""
    counts = log.groupBy(window("fetched_at", length, every)).agg(
        expr("count(*) AS responses"),
        expr(f"count_if(status = {THROTTLED}) AS throttled"),
        expr(f"count_if(status NOT IN ({OK}, {THROTTLED})) AS failed"),
    )
    windows = counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "* EXCEPT (window)",
        "throttled / responses AS throttled_share",
    )
    return build_upsert_view(windows, ["window_start"], root)


def daily_audience(staged: DataFrame, root: str) -> MaterializedView:
    """Build a view of each title's first, last and peak total per day, from distinct readings."""
    readings = (
        with_parsed_json(staged, "document", "scores", struct(total=INT))
        .select(
            "anime_id",
            "load_date",
            "document.total",
            calendar_day("load_date").alias("day"),
        )
        .dropna()
    )
    return build_recomputed_view(readings, "anime_id", "day", _summarize_readings, root)


def retry_recovery(log: DataFrame, root: str) -> MaterializedView:
    """Build a view of throttled requests and the time from their first HTTP 429 to success."""
    events = log.where(f"status IN ({OK}, {THROTTLED})").select(
        "run_date", "mal_id", "attempt", "status", "fetched_at"
    )
    return build_recomputed_view(
        events, "mal_id", "run_date", _summarize_recoveries, root
    )


def _summarize_readings(readings: DataFrame) -> DataFrame:
    return (
        readings.distinct()
        .groupBy("anime_id", "day")
        .agg(
            expr("count(*) AS readings"),
            expr("min(struct(load_date, total)).total AS first_total"),
            expr("max(struct(load_date, total)).total AS last_total"),
            expr("max(total) AS peak_total"),
        )
    )


def _summarize_recoveries(events: DataFrame) -> DataFrame:
    request_keys = ["run_date", "mal_id"]
    throttled_requests = (
        events.where(f"status = {THROTTLED}")
        .groupBy(request_keys)
        .agg(
            expr("min(fetched_at) AS throttled_at"),
            expr("count(DISTINCT attempt) AS throttles"),
        )
    )
    responses = events.select(*request_keys, "status", "fetched_at").distinct()
    recovery_condition = f"status = {OK} AND fetched_at >= throttled_at"
    # Include throttled responses, so requests that never succeeded are kept without a second join.
    recoveries = (
        lookup_join(responses, throttled_requests, request_keys)
        .groupBy(throttled_requests.columns)
        .agg(
            expr(f"min(fetched_at) FILTER (WHERE {recovery_condition}) AS recovered_at")
        )
    )
    wait_expr = (
        "double(CAST(recovered_at - throttled_at AS DECIMAL(20, 6))) AS wait_seconds"
    )
    return recoveries.selectExpr("*", wait_expr)
