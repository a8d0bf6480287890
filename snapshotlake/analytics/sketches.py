"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from snapshotlake.analytics.latest import get_latest_per_day
from snapshotlake.functions.dates import calendar_day, week_start
from snapshotlake.operators.days import filter_by_day_range
from snapshotlake.schemas import COUNTERS

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 kB.
_LOG_REGISTERS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 4_000


def build_daily_state_sketches(documents: DataFrame) -> DataFrame:
    """Return one row per day with an exact bucket count and HLL sketches of titles and states."""
    states = documents.selectExpr(
        "snapshot_date", "mal_id", "inline(data.scores)"
    ).dropna()
    state_hash = xxhash64("mal_id", "score", "votes", "percentage")
    return states.groupBy("snapshot_date").agg(
        count("*").alias("buckets"),
        hll_sketch_agg("mal_id", _LOG_REGISTERS).alias("title_sketch"),
        hll_sketch_agg(state_hash, _LOG_REGISTERS).alias("state_sketch"),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles and states per ``day``, per ``week`` and for ``all`` days."""
    periods = "stack(3, 'day', snapshot_date, 'week', week, 'all', NULL) AS (level, period_start)"
    stacked = sketches.withColumn("week", week_start("snapshot_date")).selectExpr(
        "*", periods
    )
    return stacked.groupBy("level", "period_start").agg(*_merged_sketch_aggregates())


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct titles and states over an inclusive date range."""
    return filter_by_day_range(sketches, "snapshot_date", start_date, end_date).agg(
        *_merged_sketch_aggregates()
    )


def estimate_audience_quantiles(
    documents: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of each counter, using each title's last document of the day."""
    values = get_latest_per_day(
        documents, **{name: f"data.{name}" for name in COUNTERS}
    ).unpivot("snapshot_date", list(COUNTERS), "counter", "value")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        values.dropna()
        .groupBy("snapshot_date", "counter")
        .agg(
            count("*").alias("titles"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "value"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "snapshot_date",
            "counter",
            "titles",
            "inline(arrays_zip(percentile, value))",
        )
        .select("snapshot_date", "counter", "percentile", "titles", "value")
    )


def find_heavy_hitters(staged: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find ids with at least ``min_fraction`` of a load day's staged rows, with estimated counts.

    The count error is under 10% of that threshold. Filtering at 75% of the threshold therefore
    gives no false negatives, and no false positives below 50% of it.
    """
    top_k_expr = f"approx_top_k(anime_id, {round(2 / min_fraction)}, {round(40 / min_fraction)}) AS top"
    return (
        staged.where("anime_id IS NOT NULL AND load_date IS NOT NULL")
        .groupBy(calendar_day("load_date").alias("load_day"))
        .agg(expr("count(*) AS day_documents"), expr(top_k_expr))
        .selectExpr("load_day", "inline(top) AS (anime_id, documents)", "day_documents")
        .where(col("documents") >= 0.75 * min_fraction * col("day_documents"))
    )


def _merged_sketch_aggregates() -> list[Column]:
    return [
        F.sum("buckets").alias("buckets"),
        _estimate_cardinality(hll_union_agg("title_sketch")).alias("titles"),
        _estimate_cardinality(hll_union_agg("state_sketch")).alias("states"),
    ]


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count independently of insertion order.

    An unmerged sketch uses an order-dependent estimator. Unioning it with itself forces the
    register-based estimator that merged sketches use.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
