"""Reporting views and completeness checks over the warehouse's sparse history tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct

from snapshotlake.analytics.latest import (
    COUNTER_ORDER_COLUMNS,
    get_latest_counters,
    get_latest_titles,
)
from snapshotlake.functions.dates import calendar_day
from snapshotlake.operators.as_of import as_of_join
from snapshotlake.operators.picks import first_per_key, last_per_key
from snapshotlake.plans.lake import flatten_counters, explode_scores
from snapshotlake.plans.report import (
    IS_EXPECTED_SCORE,
    Histories,
    pivot_latest_votes,
    votes_by_day,
)
from snapshotlake.schemas import COUNTERS, SCORES, TITLE_KEY, VOTE_COLUMNS

# Non-key fields of the title history. Promotion ignores later updates to them.
_MUTABLE_FIELDS = ("status", "rating", "score", "favorites")


def build_current_report(histories: Histories) -> DataFrame:
    """Return one row per known title with its latest name, counters and votes per bucket."""
    title_versions = histories.titles.select(*TITLE_KEY, "load_date")
    titles = get_latest_titles(title_versions, versions=count("*")).selectExpr(
        "id AS anime_id", "title AS anime_title", "airing", "versions"
    )
    counters = get_latest_counters(histories.counters).drop("load_date")
    votes = pivot_latest_votes(histories.scores, ["anime_id"])
    return titles.join(counters, "anime_id", "left").join(votes, "anime_id", "left")


def forward_fill_daily(counters: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one forward-filled row per title and ``day``, starting at its first counter state.

    Values are first filled across the days with changes. Only then is each row exploded up to the
    next change, so the dense series is never shuffled.
    """
    dated = counters.where("load_date IS NOT NULL").withColumn(
        "day", calendar_day("load_date")
    )
    last_day = dated.agg(F.max("day")).scalar()
    states = last_per_key(dated, ["anime_id", "day"], COUNTER_ORDER_COLUMNS).select(
        "anime_id", "day", struct("day", *COUNTERS).alias("state")
    )
    window_sql = "OVER (PARTITION BY anime_id ORDER BY day)"
    fill_exprs = [
        f"last({name}, true) {window_sql} AS {name}"
        for name in ("state", *VOTE_COLUMNS)
    ]
    return (
        states.join(votes_by_day(scores), ["anime_id", "day"], "full")
        .selectExpr(
            "anime_id",
            "day",
            f"date_sub(lead(day) {window_sql}, 1) AS until",
            *fill_exprs,
        )
        .withColumn("until", least("until", last_day))
        .where("state IS NOT NULL AND day <= until")
        .selectExpr("*", "explode(sequence(0, datediff(until, day))) AS step")
        .selectExpr(
            "anime_id",
            "date_add(day, step) AS day",
            *(f"state.{name}" for name in COUNTERS),
            "datediff(day, state.day) + step AS age_days",
            *VOTE_COLUMNS,
        )
    )


def join_titles_as_of(counters: DataFrame, titles: DataFrame) -> DataFrame:
    """Join ``title``, ``airing`` and ``title_since`` to each counter state as of its load time."""
    renamed = titles.selectExpr(
        "id AS anime_id", "title", "airing", "load_date AS title_since"
    )
    versions = first_per_key(renamed, ["anime_id", "title_since"], ["airing", "title"])
    return as_of_join(
        counters,
        versions.select(renamed.columns),
        ["anime_id"],
        "load_date",
        "title_since",
    )


def find_lost_updates(titles: DataFrame, staged: DataFrame) -> DataFrame:
    """Find stored title versions whose latest staged row is newer and differs, returning both."""
    widened = staged.withColumn("favorites", col("favorites").cast("bigint"))
    candidates = widened.select(*TITLE_KEY, *_MUTABLE_FIELDS, "load_date")
    latest_staged = last_per_key(
        candidates.dropna(subset=[*TITLE_KEY, "load_date"]),
        TITLE_KEY,
        ["load_date", "favorites", "score", "status", "rating"],
    )
    sides = ("stored", "staged")
    return (
        titles.alias("stored")
        .join(latest_staged.alias("staged"), list(TITLE_KEY))
        .where("stored.load_date IS NULL OR stored.load_date < staged.load_date")
        .where(
            " OR ".join(
                f"NOT stored.{name} <=> staged.{name}" for name in _MUTABLE_FIELDS
            )
        )
        .selectExpr(
            *TITLE_KEY,
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in _MUTABLE_FIELDS
                for side in sides
            ),
            "staged.load_date AS staged_at",
        )
    )


def find_missing_from_report(histories: Histories) -> DataFrame:
    """Find ids present in a history table but missing from the daily report, with a ``reason``."""
    titles, counters, scores = histories
    day_expr = "CAST(load_date AS DATE) AS day"
    records = (
        counters.selectExpr("anime_id", day_expr, "'counters' AS source")
        .union(
            scores.selectExpr(
                "anime_id", day_expr, f"IF({IS_EXPECTED_SCORE}, 'votes', 'other')"
            )
        )
        .union(titles.selectExpr("id", "NULL", "'title'"))
    )
    daily_presence = records.groupBy("anime_id", "day").agg(
        expr("count_if(source = 'title') AS versions"),
        expr("some(source = 'counters') AND day IS NOT NULL AS counted"),
        expr("some(source = 'votes') AND day IS NOT NULL AS scored"),
    )
    return (
        daily_presence.groupBy("anime_id")
        .agg(
            expr("sum(versions) AS versions"),
            expr("count_if(counted) AS counter_days"),
            expr("count_if(scored) AS score_days"),
            expr("some(counted AND scored) AS has_common_day"),
        )
        .where("versions = 0 OR NOT has_common_day")
        .selectExpr(
            "* EXCEPT (has_common_day)",
            """CASE WHEN versions = 0 THEN 'no_title' WHEN counter_days = 0 THEN 'no_counters'
                    WHEN score_days = 0 THEN 'no_scores' ELSE 'no_common_day' END AS reason""",
        )
    )


def summarize_score_buckets(scores: DataFrame) -> DataFrame:
    """Return counts and first and last load times for every observed or expected score."""
    expected = scores.sparkSession.range(SCORES[0], SCORES[-1] + 1, numPartitions=1)
    return (
        scores.unionByName(
            expected.selectExpr("int(id) AS score"), allowMissingColumns=True
        )
        .groupBy("score")
        .agg(
            expr(f"{IS_EXPECTED_SCORE} AS expected"),
            expr("count(anime_id) AS states"),
            expr("count(DISTINCT anime_id) AS titles"),
            expr("min(load_date) AS first_seen"),
            expr("max(load_date) AS last_seen"),
        )
    )


def count_new_states(documents: DataFrame) -> DataFrame:
    """Count the complete snapshot states per ``history`` and day, and how many are ``new``.

    Only new states are inserted, so this shows each table's growth and deduplication savings.
    """
    snapshots = documents.select("snapshot_date", "mal_id", "data")
    candidates = {
        "counters": flatten_counters(snapshots),
        "scores": explode_scores(snapshots),
    }

    def count_states(name: str, states: DataFrame) -> DataFrame:
        keys = [column for column in states.columns if column != "snapshot_date"]
        first_seen = states.groupBy(keys).agg(
            F.min("snapshot_date").alias("snapshot_date")
        )
        combined = first_seen.selectExpr("snapshot_date", "true AS is_first").union(
            states.selectExpr("snapshot_date", "false")
        )
        return combined.groupBy(lit(name).alias("history"), "snapshot_date").agg(
            expr("count_if(NOT is_first) AS offered"), expr("count_if(is_first) AS new")
        )

    return reduce(
        DataFrame.union,
        (count_states(name, df.dropna()) for name, df in candidates.items()),
    )
