"""Crawl health checks and data quality audits for landed data."""

from pyspark.sql import DataFrame, SparkSession

from snapshotlake.analytics import audits, crawl, names
from snapshotlake.plans import landing
from snapshotlake.sources.inputs import load, load_spread
from snapshotlake.sources.service import get_final_responses


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes and duration per run and endpoint."""
    catalog_health_df = crawl.summarize_run_health(
        load(spark, data_dir, "catalog_responses"), "page", "catalog"
    )
    stats_health_df = crawl.summarize_run_health(
        load(spark, data_dir, "stats_responses"), "mal_id", "stats"
    )
    return catalog_health_df.union(stats_health_df)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged requests that produced no usable data, with final status and failure reason."""
    catalog_responses_df = get_final_responses(
        load(spark, data_dir, "catalog_responses"), "page"
    )
    stats_responses_df = get_final_responses(
        load(spark, data_dir, "stats_responses"), "mal_id"
    )
    validated_df = landing.validate_page_responses(catalog_responses_df).unionByName(
        landing.validate_statistics_responses(stats_responses_df),
        allowMissingColumns=True,
    )
    return landing.failed_requests(validated_df).select(
        "run_date", "page", "mal_id", "status", "reason"
    )


def throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of heavy throttling in each run, across both endpoints."""
    catalog_responses_df, stats_responses_df = (
        load(spark, data_dir, table_name).select("run_date", "status", "fetched_at")
        for table_name in ("catalog_responses", "stats_responses")
    )
    return crawl.find_throttled_intervals(
        catalog_responses_df.union(stats_responses_df)
    )


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed on multiple pages in one run, a sign that pagination shifted mid-crawl."""
    catalog_responses_df = get_final_responses(
        load(spark, data_dir, "catalog_responses"), "page"
    )
    return crawl.find_duplicate_listings(
        landing.explode_page_entries(catalog_responses_df, ["mal_id"])
    )


def missed_crawl_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a listed title has no statistics."""
    return crawl.find_coverage_gaps(
        load(spark, data_dir, "catalog_snapshots"),
        load(spark, data_dir, "stats_snapshots"),
    )


def plan_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by refresh priority for a crawl with a limited request budget."""
    return crawl.rank_recrawl_priority(load(spark, data_dir, "stats_snapshots"))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's catalog with its statistics."""
    return crawl.compute_daily_coverage(
        load(spark, data_dir, "catalog_snapshots"),
        load(spark, data_dir, "stats_snapshots"),
    )


def catalog_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog records with missing required values or values outside the documented domain."""
    return audits.find_catalog_violations(load(spark, data_dir, "catalog_snapshots"))


def stats_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose totals or percentages are inconsistent with their counters and votes."""
    return audits.find_statistics_violations(
        load_spread(spark, data_dir, "stats_snapshots")
    )


def reverted_counter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a title's counters reverted to an earlier state."""
    return audits.find_counter_reversions(load(spark, data_dir, "stats_snapshots"))


def score_disagreements(
    spark: SparkSession, data_dir: str, min_votes: int = 1_000, gap: float = 0.25
) -> DataFrame:
    """Find daily mismatches between catalog score and vote histogram for titles with enough votes."""
    catalog_df = load(spark, data_dir, "catalog_snapshots")
    return audits.find_score_discrepancies(
        catalog_df, load(spark, data_dir, "stats_snapshots"), min_votes, gap
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct IDs that share a name after case, whitespace and Unicode normalization."""
    return names.find_shared_names(load(spark, data_dir, "title_history"))


def title_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that are transitively linked by a shared current or former name."""
    return names.find_alias_groups(load(spark, data_dir, "title_history"))
