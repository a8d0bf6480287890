"""Queries for the report, its lookup tables, and other views of the history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapshotlake.analytics import histories as views
from snapshotlake.analytics.latest import get_latest_titles
from snapshotlake.plans import report
from snapshotlake.plans.export import export_scores
from snapshotlake.plans.stored_report import (
    ReportLookup,
    StoredReport,
    query_by_id,
    query_by_title,
    count_request_matches,
)
from snapshotlake.plans.warehouse_tables import REPORT_COMMENT
from snapshotlake.queries.common import (
    HISTORY_INPUTS,
    load_histories,
    unique_sql_name,
    create_warehouse_from_inputs,
)
from snapshotlake.session import run_concurrently
from snapshotlake.sources.inputs import load, load_spread
from snapshotlake.sources.scratch import materialize, materialized, output_folder

LAST_REFRESH = datetime(2023, 12, 21, 12)


def report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main report of counters and votes per title and day, and read it back."""
    return _store_report(report.daily_report(load_histories(spark, data_dir))).read()


def report_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of each title's latest votes and first-day counters, and read it back."""
    return _store_report(report.title_report(load_histories(spark, data_dir))).read()


def report_daily_current_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report using only each title's latest name, to avoid join fan-out."""
    histories = load_histories(spark, data_dir)
    return report.daily_report(
        histories._replace(titles=get_latest_titles(histories.titles))
    )


def pivot_votes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot votes into ten columns per title and day, including titles with no counters or name."""
    return report.votes_by_day(load(spark, data_dir, "score_history"))


def pivot_votes_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each title's latest votes into ten columns, with its earliest vote load date."""
    return report.votes_by_title(load(spark, data_dir, "score_history"))


def refresh_report_changes(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Write the report as of ``last_refresh``, refresh it incrementally, and return the changes."""
    histories = load_histories(spark, data_dir)
    is_new = expr(f"(load_date >= TIMESTAMP_NTZ '{last_refresh}') IS TRUE")
    stored_report = _store_report(report.daily_report(histories.where(~is_new)))
    change_feed_path = output_folder(spark, "report_changes")
    return stored_report.catch_up_and_publish(
        histories, histories.where(is_new), change_feed_path
    )


def lookup_by_id_and_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report lookup table by id and day, and query it for each id and date range."""
    id_lookup = _build_lookup(spark, data_dir, "anime_id")
    return query_by_id(id_lookup, load(spark, data_dir, "report_requests"))


def lookup_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report lookup table by title, and query it for exact matches to requested titles."""
    title_lookup = _build_lookup(spark, data_dir, "anime_title")
    return query_by_title(title_lookup, load(spark, data_dir, "report_requests"))


def serve_current_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each request before and after promoting the staged data."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, *HISTORY_INPUTS)
    lookup_args = (
        warehouse.by_id,
        warehouse.by_title,
        load(spark, data_dir, "report_requests"),
    )
    warehouse.refresh_report()
    warehouse.report.build_lookups()
    before_df, *_ = run_concurrently(
        spark,
        lambda: materialize(
            count_request_matches(*lookup_args).selectExpr(
                "request_id", "rows AS rows_before"
            )
        ),
        lambda: warehouse.promote_titles(load(spark, data_dir, "staged_titles"), "all"),
        lambda: warehouse.promote_statistics(
            load_spread(spark, data_dir, "staged_stats"), "all"
        ),
    )
    warehouse.refresh_report()
    return before_df.join(
        count_request_matches(*lookup_args).withColumnRenamed("rows", "rows_after"),
        "request_id",
    )


def report_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title with its latest name, counters and votes."""
    return views.build_current_report(load_histories(spark, data_dir))


def report_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill counters and votes into a continuous daily series per title."""
    return views.forward_fill_daily(
        load(spark, data_dir, "counter_history"), load(spark, data_dir, "score_history")
    )


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse ids missing from the daily report, with the reason for each."""
    return views.find_missing_from_report(load_histories(spark, data_dir))


def counters_with_title_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each counter state to the title version in effect at its load time."""
    return views.join_titles_as_of(
        load(spark, data_dir, "counter_history"), load(spark, data_dir, "title_history")
    )


def lost_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title updates discarded by the history table's first-write-wins rule."""
    return views.find_lost_updates(
        load(spark, data_dir, "title_history"), load(spark, data_dir, "staged_titles")
    )


def score_bucket_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vote buckets in the score history with the ten that the report expects."""
    return views.summarize_score_buckets(load(spark, data_dir, "score_history"))


def export_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the score history globally sorted, and read it back with each row's position."""
    return export_scores(
        load(spark, data_dir, "score_history"), output_folder(spark, "export")
    )


def _store_report(rows: DataFrame) -> StoredReport:
    stored_report = StoredReport(
        rows.sparkSession, output_folder(rows.sparkSession, "report")
    )
    stored_report.table.register(
        unique_sql_name(stored_report.table.path), REPORT_COMMENT
    )
    stored_report.refresh(rows)
    return stored_report


def _build_lookup(spark: SparkSession, data_dir: str, key: str) -> ReportLookup:
    lookup = ReportLookup(spark, output_folder(spark, f"report_by_{key}"), key)
    with materialized(
        report.daily_report(load_histories(spark, data_dir))
    ) as report_df:
        lookup.refresh(report_df)
    return lookup
