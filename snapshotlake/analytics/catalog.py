"""Catalog version history, change feed, seasonal rankings and broadcast counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from snapshotlake.analytics.latest import (
    get_latest_per_day,
    get_latest_titles,
    daily_title_window,
)
from snapshotlake.operators.days import collect_distinct_days, with_adjacent_day
from snapshotlake.operators.picks import top_n_per_key
from snapshotlake.schemas import CATALOG_FIELDS

# A change in any of these fields starts a new version of a title.
VERSIONED_FIELDS = ("title", "status", "rating", "airing")


def build_version_intervals(catalog: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals per title. The sequence A, B, A gives three versions."""
    window = daily_title_window()
    state = struct(*VERSIONED_FIELDS)
    records = get_latest_per_day(catalog, *VERSIONED_FIELDS).withColumns(
        {
            "starts": ~state.eqNullSafe(lag(state).over(window)),
            "number": row_number().over(window),
            "records": expr("count(*) OVER (PARTITION BY mal_id)"),
        }
    )
    next_row_number = coalesce(lead("number").over(window), col("records") + 1)
    return records.where("starts").select(
        "mal_id",
        row_number().over(window).alias("version"),
        *VERSIONED_FIELDS,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
        (next_row_number - col("number")).alias("days_seen"),
    )


def build_change_feed(catalog: DataFrame) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    days = collect_distinct_days(catalog, "snapshot_date")
    window = daily_title_window()
    records = get_latest_per_day(catalog, *CATALOG_FIELDS).withColumns(
        {
            "before": lag(struct("snapshot_date", *CATALOG_FIELDS)).over(window),
            "seen_next": lead("snapshot_date").over(window),
        }
    )
    records = with_adjacent_day(records, "snapshot_date", days, "previous_date")
    records = with_adjacent_day(records, "snapshot_date", days, "next_date", later=True)

    diff_sql = ", ".join(
        f"IF({name} <=> before.{name}, NULL, '{name}')" for name in CATALOG_FIELDS
    )
    diffs = records.selectExpr(
        "*",
        f"IF(before.snapshot_date = previous_date, concat_ws(',', {diff_sql}), NULL) AS fields",
    )
    # A record can emit two events: an addition or change, and a removal from the next snapshot.
    events_expr = """stack(2,
        snapshot_date, previous_date,
        CASE WHEN fields IS NULL THEN 'added' WHEN fields <> '' THEN 'changed' END, fields,
        next_date, snapshot_date, IF(seen_next <=> next_date, NULL, 'removed'), NULL
    ) AS (snapshot_date, previous_date, change, changed_fields)"""
    return (
        diffs.selectExpr("mal_id", events_expr)
        .where("change IS NOT NULL AND previous_date IS NOT NULL")
        .select("snapshot_date", "mal_id", "previous_date", "change", "changed_fields")
    )


def get_top_titles_by_season(titles: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each premiere quarter's top-scoring titles, with its title count and mean score."""
    season_keys = ["year", "quarter"]
    premieres = (
        get_latest_titles(titles.drop("status", "rating", "aired_to"))
        .where("aired_from IS NOT NULL AND score IS NOT NULL")
        .selectExpr("*", "year(aired_from) AS year", "quarter(aired_from) AS quarter")
    )
    order = [desc("score"), desc_nulls_last("favorites"), "id"]
    top_titles = top_n_per_key(premieres, season_keys, order, top_n)
    totals = premieres.groupBy(season_keys).agg(
        expr("count(*) AS season_titles"), expr("avg(score) AS season_mean")
    )
    return top_titles.select(*season_keys, "place", "id", "title", "score").join(
        totals, season_keys
    )


def count_airing_by_month(titles: DataFrame, as_of: date) -> DataFrame:
    """Count broadcasts airing, starting and ending per month. Ongoing ones extend to ``as_of``.

    Broadcasts are pre-aggregated by start month and duration before being exploded into months.
    """
    end_date = coalesce("aired_to", when(col("airing"), lit(as_of)), "aired_from")
    span_expr = "12 * (year(ended) - year(aired_from)) + month(ended) - month(aired_from) AS span"
    return (
        get_latest_titles(titles.drop("status", "rating", "score", "favorites"))
        .withColumn("ended", end_date)
        .where("aired_from <= ended")
        .groupBy(trunc("aired_from", "month").alias("first_month"), expr(span_expr))
        .agg(expr("count(*) AS runs"), expr("count(aired_to) AS finished"))
        .selectExpr("*", "explode(sequence(0, span)) AS step")
        .groupBy(expr("add_months(first_month, step) AS month"))
        .agg(
            expr("sum(runs) AS on_air"),
            expr("sum(IF(step = 0, runs, 0)) AS premieres"),
            expr("sum(IF(step = span, finished, 0)) AS finales"),
        )
    )
