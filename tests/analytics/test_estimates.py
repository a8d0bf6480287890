"""Sketch estimates stay within their stated error bounds of the exact results."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from snapshotlake.analytics import sketches
from snapshotlake.queries import analytics, common_sql
from snapshotlake.schemas import COUNTERS
from snapshotlake.sources.inputs import load
from tests.support import collect_sorted, run_sql

STATES_SQL = """
SELECT * FROM (SELECT snapshot_date, mal_id, unnest(data.scores, recursive := true)
               FROM stats_snapshots)
WHERE COLUMNS(*) IS NOT NULL
"""


@pytest.fixture(params=["regular", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_estimates(states, bucket_count, approx_titles, approx_states):
    assert bucket_count == len(states)
    assert approx_titles == pytest.approx(
        len({state[0] for state in states}), rel=0.05, abs=2
    )
    assert approx_states == pytest.approx(len(set(states)), rel=0.05, abs=2)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    states_by_period = defaultdict(list)
    for day, *state in collect_sorted(run_sql(STATES_SQL, data_dir)):
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            states_by_period[period].append(tuple(state))
    for level, start, *counts in collect_sorted(
        analytics.approx_distinct_states(spark, data_dir)
    ):
        assert_estimates(states_by_period.pop((level, start)), *counts)
    assert not states_by_period


def test_estimates_date_range_from_daily_sketches(spark, regular_dir):
    start, end = date(2024, 1, 20), date(2024, 2, 2)
    sketches_df = sketches.build_daily_state_sketches(
        load(spark, regular_dir, "stats_snapshots")
    )
    states = [
        row[1:]
        for row in collect_sorted(run_sql(STATES_SQL, regular_dir))
        if start <= row[0] <= end
    ]
    assert_estimates(
        states, *sketches.estimate_distinct_between(sketches_df, start, end).first()
    )


def test_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    def collect_estimates(df):
        estimates_df = sketches.estimate_distinct_by_period(
            sketches.build_daily_state_sketches(df)
        )
        return collect_sorted(estimates_df.drop("buckets"))

    stats_df = load(spark, large_dir, "stats_snapshots")
    assert collect_estimates(stats_df) == collect_estimates(
        stats_df.union(stats_df).repartition(5)
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    daily_latest_sql = common_sql.last_row_per_day("stats_snapshots")
    sql = f"SELECT snapshot_date, {common_sql.repeat_per_counter('data.@')} FROM {daily_latest_sql}"
    values = defaultdict(list)
    for day, *counters in collect_sorted(run_sql(sql, data_dir)):
        for name, value in zip(COUNTERS, counters, strict=True):
            if value is not None:
                values[day, name].append(value)

    actual = collect_sorted(analytics.approx_audience_quantiles(spark, data_dir))
    expected_keys = sorted(
        (*group, percentile) for group in values for percentile in sketches.PERCENTILES
    )
    assert [row[:3] for row in actual] == expected_keys
    for day, name, percentile, title_count, value in actual:
        exact = np.array(values[day, name])
        assert title_count == len(exact) and value in exact
        assert (exact < value).sum() <= (percentile / 100 + 0.001) * title_count + 1
        assert (exact <= value).sum() >= (percentile / 100 - 0.001) * title_count - 1


def assert_heavy_hitters(actual, exact_counts):
    reported = {(day, mal_id): rest for day, mal_id, *rest in actual}
    for day, mal_id, count, day_count in exact_counts:
        if (day, mal_id) in reported:
            assert count >= 0.005 * day_count
            estimate = pytest.approx(count, abs=0.005 * day_count)
            assert reported.pop((day, mal_id)) == [estimate, day_count]
        else:
            assert count < 0.01 * day_count
    assert not reported


def test_finds_all_heavy_hitters(spark, data_dir):
    sql = """
    SELECT load_date::DATE AS day, anime_id, count(*), sum(count(*)) OVER (PARTITION BY day)::BIGINT
    FROM staged_stats WHERE anime_id IS NOT NULL AND day IS NOT NULL GROUP BY day, anime_id
    """
    actual = collect_sorted(analytics.approx_heavy_titles(spark, data_dir))
    assert_heavy_hitters(actual, collect_sorted(run_sql(sql, data_dir)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    staged_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS anime_id",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' AS load_date",
    )
    exact_counts = [
        (date(2024, 1, 1), -1, 2_000, 200_000),
        (date(2024, 1, 1), -2, 800, 200_000),
    ]
    assert_heavy_hitters(
        collect_sorted(sketches.find_heavy_hitters(staged_df)), exact_counts
    )
