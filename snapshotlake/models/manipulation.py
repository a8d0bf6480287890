"""Detect titles whose votes for any one score grow faster than audience growth explains.

Legitimate votes come from viewers, so every score bucket grows in proportion to the users who have
started a title. The growth ratio and its noise are estimated per airing status from historical
data, using medians and quantiles so that past manipulation campaigns do not distort the baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, expr, lag, struct, when

from snapshotlake.analytics.latest import daily_title_window
from snapshotlake.analytics.votes import get_end_of_day_votes
from snapshotlake.operators.ordering import rank_descending
from snapshotlake.operators.picks import last_per_key
from snapshotlake.schemas import FINISHED, STATUSES
from snapshotlake.sources.scratch import materialize

# Minimum audience-proportional vote gain for a day to be informative when estimating the pace.
_MIN_INFORMATIVE_VOTES = 5

_EXPECTED_GAIN_SQL = "coalesce(pace, 1) * proportional"
_RESIDUAL_SQL = f"(gain - {_EXPECTED_GAIN_SQL}) / sqrt({_EXPECTED_GAIN_SQL} + 1)"


def detect_suspicious_voting(
    documents: DataFrame, catalog: DataFrame, recent_days: int = 14
) -> DataFrame:
    """Rank the titles observed in the last ``recent_days`` by their most anomalous day.

    ``suspicion`` is that day's excess of votes for one ``score`` over the ``expected_gain``, scaled
    so that 99 percent of historical days fall below 1. Values several times that warrant review.
    """
    valid_catalog_df = catalog.where("mal_id IS NOT NULL AND title IS NOT NULL")
    titles_df = last_per_key(
        valid_catalog_df.select(
            "mal_id", "title", "status", "snapshot_date", "record_no"
        ),
        ["mal_id"],
        ["snapshot_date", "record_no"],
    ).select("mal_id", "title", "status")
    last_day = documents.agg(F.max("snapshot_date")).scalar()
    peer_group = when(col("status").isin(*STATUSES), col("status")).otherwise(FINISHED)
    gains_df = materialize(
        _compute_daily_gains(documents)
        .join(titles_df, "mal_id", "left")
        .withColumn("peers", peer_group)
        .withColumn("is_recent", datediff(last_day, "snapshot_date") < recent_days)
    )

    scored_df = (
        gains_df.where("is_recent")
        .join(
            broadcast(_compute_status_baselines(gains_df.where("NOT is_recent"))),
            "peers",
            "left",
        )
        .selectExpr(
            "mal_id",
            "title",
            "status",
            "snapshot_date",
            "score",
            "audience_gain",
            "gain",
            f"{_EXPECTED_GAIN_SQL} AS expected_gain",
            f"greatest({_RESIDUAL_SQL} / greatest(noise, 1), 0) AS suspicion",
        )
    )
    most_suspicious_df = last_per_key(
        scored_df, ["mal_id"], ["suspicion", "snapshot_date", "score"]
    )
    return rank_descending(most_suspicious_df, [], "suspicion", "rank")


def _compute_daily_gains(documents: DataFrame) -> DataFrame:
    """Compute each bucket's actual ``gain`` and the gain ``proportional`` to audience growth."""
    return (
        get_end_of_day_votes(
            documents, started="try_subtract(data.total, data.plan_to_watch)"
        )
        .where("votes >= 0 AND started > 0")
        .withColumn(
            "before", lag(struct("votes", "started")).over(daily_title_window("score"))
        )
        .where("before IS NOT NULL")
        .selectExpr(
            "mal_id",
            "snapshot_date",
            "score",
            "votes - before.votes AS gain",
            "started - before.started AS audience_gain",
            "(before.votes + 0.5D) * greatest(started / before.started - 1, 0) AS proportional",
        )
    )


def _compute_status_baselines(gains_df: DataFrame) -> DataFrame:
    """Compute the median vote-to-audience growth ratio (``pace``) and noise per known status."""
    ratio_sql = f"IF(proportional >= {_MIN_INFORMATIVE_VOTES}, greatest(gain, 0) / proportional, NULL)"
    median_ratios_df = gains_df.groupBy("peers").agg(
        expr(f"percentile_approx({ratio_sql}, 0.5) AS pace")
    )
    return (
        gains_df.join(broadcast(median_ratios_df), "peers")
        .groupBy("peers", "pace")
        .agg(expr(f"percentile_approx({_RESIDUAL_SQL}, 0.99) AS noise"))
    )
