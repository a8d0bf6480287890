"""Analytics queries over catalog, audience and vote data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapshotlake.analytics import audience, catalog, genres, sketches, votes
from snapshotlake.sources.inputs import load
from snapshotlake.sources.scratch import output_folder, store
from snapshotlake.sources.service import get_final_responses
from snapshotlake.sources.table import Table

AS_OF = date(2023, 12, 31)


def title_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title version's validity interval, including reversions to earlier values."""
    return catalog.build_version_intervals(load(spark, data_dir, "catalog_snapshots"))


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between consecutive catalog snapshots."""
    return catalog.build_change_feed(load(spark, data_dir, "catalog_snapshots"))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three titles by score for each premiere season."""
    return catalog.get_top_titles_by_season(load(spark, data_dir, "title_history"))


def titles_on_air(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the titles airing, premiering and ending in each calendar month."""
    return catalog.count_airing_by_month(load(spark, data_dir, "title_history"), as_of)


def genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's title-genre pairs, then aggregate title count, score and audience by genre."""
    title_genres_df = genres.explode_title_genres(
        get_final_responses(load(spark, data_dir, "catalog_responses"), "page")
    )
    table = Table(
        spark,
        output_folder(spark, "title_genres"),
        title_genres_df.schema,
        ["run_date"],
    )
    table.write(title_genres_df)
    stats_responses_df = get_final_responses(
        load(spark, data_dir, "stats_responses"), "mal_id"
    )
    return genres.summarize_genres(table.read(), stats_responses_df)


def audience_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and drop rates by airing status and age rating, with all subtotals."""
    return audience.funnel_cube(
        load(spark, data_dir, "title_history"), load(spark, data_dir, "counter_history")
    )


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and seven-day audience growth per title, accounting for missed crawls."""
    return audience.growth(load(spark, data_dir, "stats_snapshots"))


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 titles by members gained in each week."""
    return audience.trending(
        load(spark, data_dir, "stats_snapshots"),
        load(spark, data_dir, "catalog_snapshots"),
    )


def rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by audience on each day and compute each title's rank change."""
    return audience.daily_ranks(load(spark, data_dir, "stats_snapshots"))


def audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each day's membership is in the largest titles."""
    return audience.concentration(load(spark, data_dir, "stats_snapshots"))


def premiere_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average audience share of each watch status by week relative to the premiere."""
    return audience.premiere_curves(
        load(spark, data_dir, "catalog_snapshots"),
        load(spark, data_dir, "stats_snapshots"),
    )


def finale_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each finished title's audience just before its finale and a week after it."""
    return audience.finale_conversion(
        load(spark, data_dir, "catalog_snapshots"),
        load(spark, data_dir, "stats_snapshots"),
    )


def fit_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each title's audience over time."""
    return audience.growth_trends(load(spark, data_dir, "stats_snapshots"))


def vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote count, mean, standard deviation, median and mode per title and day."""
    return votes.summarize_daily_votes(load(spark, data_dir, "stats_snapshots"))


def weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by Bayesian average, shrinking each mean score toward the global mean."""
    return votes.rank_by_bayesian_average(load(spark, data_dir, "score_history"))


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in lowest- or highest-score votes relative to each title's recent vote rate."""
    return votes.detect_vote_bursts(load(spark, data_dir, "stats_snapshots"))


def approx_distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct titles and states per period."""
    daily_sketches_df = sketches.build_daily_state_sketches(
        load(spark, data_dir, "stats_snapshots")
    )
    return sketches.estimate_distinct_by_period(
        store(daily_sketches_df, output_folder(spark, "state_sketches"))
    )


def approx_audience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily quantiles of each audience counter across the catalog."""
    return sketches.estimate_audience_quantiles(
        load(spark, data_dir, "stats_snapshots")
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: titles with at least 1% of a load day's staged documents."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "staged_stats"))
