"""Tests for the physical plan properties that queries need in order to scale to large inputs."""

import re

import pytest

from snapshotlake import queries
from snapshotlake.plans.lake import explode_scores, with_lake_metadata
from snapshotlake.plans.report import daily_report
from snapshotlake.queries.common import RUN_TIME, load_histories
from snapshotlake.sources.inputs import load
from snapshotlake.sources.service import ReplayService
from tests.samples import DAY_1
from tests.support import get_physical_plan

# Maximum number of shuffles allowed per query when automatic broadcast joins are disabled.
SHUFFLE_COUNTS = {
    "catalog_quality_audit": 0,
    "pivot_votes_by_day": 1,
    "vote_summary": 1,
    "approx_heavy_titles": 1,
    "audience_growth": 2,
    "catalog_change_feed": 2,
    "fit_growth_trends": 2,
    "lost_title_updates": 2,
    "report_gaps": 2,
    "reverted_counter_states": 2,
    "snapshot_coverage": 2,
    "title_version_intervals": 2,
    "vote_bursts": 2,
    "report_current": 3,
}


@pytest.fixture
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_query_runs_in_jvm_within_shuffle_limit(unbroadcast, regular_dir, name):
    plan = get_physical_plan(
        queries.get_queries_by_name()[name](unbroadcast, regular_dir)
    )
    assert parse_operators(plan).count("Exchange") <= SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_report_prunes_columns_and_pushes_down_score_filters(spark, regular_dir):
    plan = get_physical_plan(daily_report(load_histories(spark, regular_dir)))
    assert "ReadSchema: struct<id:bigint,title:string>" in plan
    assert "GreaterThanOrEqual(score,1), LessThanOrEqual(score,10)" in plan
    assert "percentage" not in plan


def test_daily_votes_are_pivoted_without_sorting(spark, regular_dir):
    operators = parse_operators(
        get_physical_plan(
            queries.get_queries_by_name()["pivot_votes_by_day"](spark, regular_dir)
        )
    )
    assert "HashAggregate" in operators
    assert not {"Sort", "SortAggregate"} & set(operators)


def test_audience_growth_prunes_unused_nested_fields(spark, regular_dir):
    plan = get_physical_plan(queries.analytics.audience_growth(spark, regular_dir))
    assert "data:struct<total:bigint>>" in plan


def test_explode_scores_avoids_shuffle_and_prunes_columns(spark, regular_dir):
    plan = get_physical_plan(
        explode_scores(
            with_lake_metadata(load(spark, regular_dir, "stats_snapshots"), RUN_TIME)
        )
    )
    assert "Exchange" not in parse_operators(plan) and "watching" not in plan


def test_sample_run_pushes_down_date_and_page_filters(spark, regular_dir):
    service = ReplayService(catalog_log=load(spark, regular_dir, "catalog_responses"))
    plan = get_physical_plan(service.pages([DAY_1], page_limit=4))
    assert "EqualTo(run_date,2024-02-01)" in plan and "LessThanOrEqual(page,4)" in plan
