"""Crawl health metrics, coverage gaps and recrawl prioritization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc_nulls_first,
    expr,
    lag,
    lit,
    session_window,
    try_divide,
    when,
    window,
)

from snapshotlake.analytics.latest import get_daily_audience_totals, daily_title_window
from snapshotlake.operators.ordering import number_rows
from snapshotlake.sources.scratch import materialize
from snapshotlake.sources.service import OK, THROTTLED


def summarize_run_health(log: DataFrame, key: str, endpoint: str) -> DataFrame:
    """Summarize request outcomes, throttling and timing for each run of one endpoint."""
    unthrottled_order = f"IF(status = {THROTTLED}, NULL, struct(attempt, response_id))"
    requests = log.groupBy(key, "run_date").agg(
        expr(f"min_by(status, {unthrottled_order}) AS answer"),
        expr("count(*) AS logged"),
        expr(f"count_if(status = {THROTTLED}) AS throttled"),
        expr("max(attempt) AS attempts"),
        expr("min(fetched_at) AS first_at"),
        expr("max(fetched_at) AS last_at"),
    )
    return requests.groupBy(lit(endpoint).alias("endpoint"), "run_date").agg(
        expr("count(*) AS requests"),
        expr(f"count_if(answer = {OK}) AS ok"),
        expr(f"count_if(answer <> {OK}) AS failed"),
        expr("count_if(answer IS NULL) AS unanswered"),
        expr("sum(logged) AS responses"),
        expr("sum(throttled) / sum(logged) AS throttled_share"),
        expr("max(attempts) AS max_attempt"),
        expr("min(first_at) AS started_at"),
        expr("max(last_at) AS ended_at"),
    )


def find_throttled_intervals(
    log: DataFrame, min_throttle_rate: float = 0.25, max_gap_minutes: int = 5
) -> DataFrame:
    """Find the intervals in which a run was throttled, to help tune the request rate.

    A minute qualifies if at least ``min_throttle_rate`` of its responses were throttled. Qualifying
    minutes are sessionized with gaps of up to ``max_gap_minutes``; other minutes are not counted.
    """
    throttled_minutes = (
        log.groupBy(
            "run_date", window("fetched_at", "1 minute")["start"].alias("minute")
        )
        .agg(
            expr("count(*) AS responses"),
            expr(f"count_if(status = {THROTTLED}) AS throttled"),
        )
        .where(col("throttled") >= min_throttle_rate * col("responses"))
    )
    return (
        throttled_minutes.groupBy(
            "run_date", session_window("minute", f"{max_gap_minutes + 1} minutes")
        )
        .agg(
            expr("min(minute) AS first_minute"),
            expr("max(minute) AS last_minute"),
            expr("count(*) AS rough_minutes"),
            expr("sum(responses) AS responses"),
            expr("sum(throttled) AS throttled"),
        )
        .drop("session_window")
    )


def find_duplicate_listings(entries: DataFrame) -> DataFrame:
    """Find titles that appear on multiple pages in the same run.

    Duplicates mean the catalog shifted during pagination, so other titles may have been skipped.
    """
    return (
        entries.where("entry.mal_id IS NOT NULL")
        .groupBy("run_date", col("entry.mal_id").alias("mal_id"))
        .agg(
            expr("count(*) AS listings"),
            expr("min(page) AS first_page"),
            expr("max(page) AS last_page"),
        )
        .where("first_page < last_page")
    )


def compute_daily_presence(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Count ``records`` with an id and ``documents`` with data, per day and id in either table."""
    keys = ["snapshot_date", "mal_id"]
    return (
        catalog.selectExpr(*keys, "mal_id IS NOT NULL AS lists", "false AS measures")
        .union(documents.selectExpr(*keys, "false", "data IS NOT NULL"))
        .groupBy(keys)
        .agg(
            expr("count_if(lists) AS records"), expr("count_if(measures) AS documents")
        )
    )


def compute_daily_coverage(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Reconcile catalog and statistics per day: count matched ids, unmatched ids and duplicates."""
    matched_count = "count_if(records > 0 AND documents > 0)"
    per_day = compute_daily_presence(catalog, documents).groupBy("snapshot_date")
    return per_day.agg(
        expr(f"{matched_count} AS matched"),
        expr("count_if(records > 0 AND documents = 0) AS without_stats"),
        expr("count_if(records = 0 AND documents > 0) AS without_title"),
        expr("sum(greatest(records - 1, 0)) AS extra_records"),
        expr("sum(greatest(documents - 1, 0)) AS extra_documents"),
        expr(f"try_divide({matched_count}, count_if(records > 0)) AS coverage"),
    )


def find_coverage_gaps(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Find the date ranges in which a title was in the catalog but had no statistics.

    ``measured_again`` is the next day with statistics, or null if the gap is still open.
    """
    stats_date = when(col("documents") > 0, col("snapshot_date"))
    return (
        compute_daily_presence(catalog, documents)
        .withColumn(
            "measured_again", F.min(stats_date).over(daily_title_window(backward=True))
        )
        .where("records > 0 AND documents = 0")
        .groupBy("mal_id", "measured_again")
        .agg(
            expr("min(snapshot_date) AS first_day"),
            expr("max(snapshot_date) AS last_day"),
            expr("count(*) AS missed_days"),
        )
        .select("mal_id", "first_day", "last_day", "missed_days", "measured_again")
    )


def rank_recrawl_priority(documents: DataFrame) -> DataFrame:
    """Rank titles by expected audience change between their last snapshot and the next day's run.

    The rate limit caps daily requests, so ``priority`` favors titles whose stored values are most
    stale. ``daily_change`` is a title's mean absolute change per day. It is null for titles seen
    only once, which rank first.
    """
    change = F.abs(col("total") - lag("total").over(daily_title_window()))
    change_rates = materialize(
        get_daily_audience_totals(documents)
        .withColumn("change", change)
        .groupBy("mal_id")
        .agg(
            expr("max(snapshot_date) AS last_seen"),
            try_divide(
                F.sum("change"),
                datediff(F.max("snapshot_date"), F.min("snapshot_date")),
            ).alias("daily_change"),
        )
    )
    staleness_days = (
        datediff(change_rates.agg(F.max("last_seen")).scalar(), "last_seen") + 1
    )
    estimates = change_rates.withColumn(
        "unseen_change", staleness_days * col("daily_change")
    )
    return number_rows(
        estimates, [], [desc_nulls_first("unseen_change"), "mal_id"], "priority"
    )
