"""Vote histogram analytics: summary statistics, Bayesian ranking and burst detection."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    inline,
    lag,
    lit,
    sort_array,
    sqrt,
    when,
)

from snapshotlake.analytics.latest import get_latest_per_day, daily_title_window
from snapshotlake.functions.columns import sum_of
from snapshotlake.operators.ordering import rank_descending
from snapshotlake.plans.report import IS_EXPECTED_SCORE, pivot_latest_votes
from snapshotlake.schemas import SCORES, VOTE_COLUMNS
from snapshotlake.sources.scratch import materialize

_SCORE_TO_COLUMN = dict(zip(SCORES, VOTE_COLUMNS, strict=True))


def get_latest_votes(scores: DataFrame) -> DataFrame:
    """Return each id's latest votes per bucket and in total. Missing or negative votes become 0."""
    clamped_votes = {
        name: greatest(col(name).cast("bigint"), lit(0)) for name in VOTE_COLUMNS
    }
    return (
        pivot_latest_votes(scores, ["anime_id"])
        .withColumns(clamped_votes)
        .withColumn("votes", _total_votes())
    )


def get_end_of_day_votes(
    documents: DataFrame, scores: Sequence[int] = SCORES, **extra_exprs: str
) -> DataFrame:
    """Return end-of-day ``votes``, with one row per title, day and ``score`` in ``scores``.

    Duplicate buckets resolve to the highest count. ``extra_exprs`` selects additional values from
    the day's last document.
    """
    votes_template = (
        "array_max(transform(data.scores, b -> IF(b.score = {}, b.votes, NULL)))"
    )
    daily = get_latest_per_day(
        documents,
        **{_SCORE_TO_COLUMN[k]: votes_template.format(k) for k in scores},
        **extra_exprs,
    )
    pairs = ", ".join(f"{score}, {_SCORE_TO_COLUMN[score]}" for score in scores)
    unpivot_expr = f"stack({len(scores)}, {pairs}) AS (score, votes)"
    return daily.selectExpr(
        "mal_id", "snapshot_date", *extra_exprs, unpivot_expr
    ).where("votes IS NOT NULL")


def summarize_daily_votes(documents: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, median and mode of each title's end-of-day votes."""
    keys = ["mal_id", "snapshot_date"]
    bucket_sums = [
        expr(f"sum(IF(score = {score}, votes, 0)) AS {name}")
        for score, name in _SCORE_TO_COLUMN.items()
    ]
    sum_of_squares = sum_of(
        n * (score - col("mean_score")) ** 2 for score, n in _histogram().items()
    )
    # This aggregation uses the same keys as get_latest_per_day, so it adds no shuffle.
    return (
        get_latest_per_day(documents, buckets="data.scores")
        .select(*keys, inline("buckets"))
        .where(f"{IS_EXPECTED_SCORE} AND votes > 0")
        .groupBy(keys)
        .agg(*bucket_sums, F.sum("votes").alias("votes"))
        .withColumn("mean_score", _weighted_score_sum() / col("votes"))
        .select(
            *keys,
            "votes",
            "mean_score",
            sqrt(sum_of_squares / col("votes")).alias("stddev_score"),
            _median_score().alias("median_score"),
            _mode_score().alias("mode_score"),
        )
    )


def rank_by_bayesian_average(scores: DataFrame, prior_votes: int = 100) -> DataFrame:
    """Rank titles by Bayesian average, with a prior of ``prior_votes`` votes at the global mean."""
    with_votes = get_latest_votes(scores).where("votes > 0")
    titles = materialize(
        with_votes.select("anime_id", "votes", _weighted_score_sum().alias("points"))
    )
    points, votes = col("points"), col("votes")
    (global_mean,) = titles.agg(F.sum(points) / F.sum(votes.cast("double"))).first()
    prior_points = prior_votes * lit(global_mean).cast("double")
    weighted = titles.select(
        "anime_id",
        "votes",
        (points / votes).alias("mean_score"),
        ((points + prior_points) / (votes + prior_votes)).alias("weighted_score"),
    )
    return rank_descending(weighted, [], "weighted_score", "rank")


def detect_vote_bursts(
    documents: DataFrame, lookback: int = 7, min_gain: int = 50, factor: float = 10
) -> DataFrame:
    """Find days when the lowest or highest score's vote rate exceeds ``factor`` times its baseline.

    The baseline is the median of the preceding ``lookback`` daily rates.
    """
    window = daily_title_window("score")
    gain = col("votes") - lag("votes").over(window)
    elapsed_days = datediff("snapshot_date", lag("snapshot_date").over(window))
    previous_rates = array(
        *(lag("rate", offset).over(window) for offset in range(1, lookback + 1))
    )
    sorted_rates = sort_array("earlier")
    median = (sorted_rates[(lookback - 1) // 2] + sorted_rates[lookback // 2]) / 2
    return (
        get_end_of_day_votes(documents, (SCORES[0], SCORES[-1]))
        .withColumns({"gain": gain, "rate": gain / elapsed_days})
        .withColumn("earlier", previous_rates)
        .where((col("gain") >= min_gain) & col("earlier")[lookback - 1].isNotNull())
        .select(
            "mal_id",
            "snapshot_date",
            "score",
            "gain",
            "rate",
            median.alias("usual_rate"),
        )
        .where(col("rate") > factor * col("usual_rate"))
    )


def _histogram() -> dict[int, Column]:
    return {score: col(name) for score, name in _SCORE_TO_COLUMN.items()}


def _total_votes() -> Column:
    return sum_of(_histogram().values())


def _weighted_score_sum() -> Column:
    return sum_of(float(score) * votes for score, votes in _histogram().items())


def _median_score() -> Column:
    cumulative_votes = zip(SCORES, accumulate(_histogram().values()), strict=True)
    return coalesce(
        *(when(n >= col("votes") - n, score) for score, n in cumulative_votes)
    )


def _mode_score() -> Column:
    return array_position(array(*VOTE_COLUMNS), greatest(*VOTE_COLUMNS)).cast("int")
