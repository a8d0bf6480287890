"""Streams that are stopped in the middle of a batch resume without losing or repeating a row."""

import pytest

from snapshotlake.plans.lake import Lake
from snapshotlake.plans.lake_builds import UNREADABLE_OBJECTS
from snapshotlake.plans.report import daily_report
from snapshotlake.plans.stored_report import StoredReport
from snapshotlake.queries import common_sql, streams_sql, warehouse_sql
from snapshotlake.queries.common import HISTORY_INPUTS, copy_inputs
from snapshotlake.schemas import COUNTER_KEY, SCORE_KEY, TITLE_KEY
from snapshotlake.sources.catalog import CatalogTable
from snapshotlake.sources.inputs import INPUT_SCHEMAS, input_path
from snapshotlake.sources.layers import LayeredTable
from snapshotlake.sources.table import Table
from snapshotlake.streaming import lake_feeds, monitors, promotion
from snapshotlake.streaming.runner import run_available_now, replay
from tests.support import assert_matches_sql, collect_sorted, run_sql, stopped_at


@pytest.fixture
def stream(spark, odd_dir, folder):
    def open_stream(name):
        return replay(
            spark, input_path(odd_dir, name), INPUT_SCHEMAS[name], f"{folder}/{name}"
        )

    return open_stream


def stop_and_resume(spark, job, owner, step, call):
    """Run a job until just after the n-th call of a step, then build it anew and run it out."""
    with stopped_at(owner, step, call, after=True):
        run_available_now(spark, job())
    run_available_now(spark, job())


def assert_same_keys(history, key, sql, data_dir):
    assert collect_sorted(history.read(), *key) == collect_sorted(
        run_sql(sql, data_dir), *key
    )


def test_each_new_title_is_one_whole_staged_row(
    spark, stream, warehouse, odd_dir, folder
):
    stored = set(
        collect_sorted(copy_inputs(warehouse, odd_dir, "title_history").titles.read())
    )

    def job():
        return promotion.promote_titles_stream(
            stream("staged_titles"), warehouse, f"{folder}/state"
        )

    stop_and_resume(spark, job, CatalogTable, "append", call=2)
    assert_same_keys(warehouse.titles, TITLE_KEY, warehouse_sql.PROMOTE_TITLES, odd_dir)
    offered = collect_sorted(run_sql(f"FROM {common_sql.CANDIDATE_TITLES}", odd_dir))
    assert (
        stored < set(collect_sorted(warehouse.titles.read())) <= stored | set(offered)
    )
    refused = warehouse.quarantine.read("refused_titles").count()
    assert refused + len(offered) == len(run_sql("FROM staged_titles", odd_dir))


def test_a_stop_between_the_two_histories_does_no_harm(
    spark, stream, warehouse, odd_dir, folder
):
    copy_inputs(warehouse, odd_dir, *HISTORY_INPUTS)
    writer = promotion.promote_statistics_stream(
        stream("staged_stats"), warehouse, f"{folder}/state"
    )
    with stopped_at(CatalogTable, "append", call=4):
        run_available_now(spark, writer)
    run_available_now(spark, writer)
    assert_same_keys(
        warehouse.counters, COUNTER_KEY, warehouse_sql.PROMOTE_COUNTERS, odd_dir
    )
    assert_same_keys(warehouse.scores, SCORE_KEY, warehouse_sql.PROMOTE_SCORES, odd_dir)


def test_the_report_equals_a_rebuild_even_if_a_batch_was_promoted_but_not_reported(
    spark, stream, warehouse, odd_dir, folder
):
    rows_before = copy_inputs(warehouse, odd_dir, *HISTORY_INPUTS).refresh_report()
    staged = stream("staged_titles"), stream("staged_stats")
    writer = promotion.refresh_report_stream(*staged, warehouse, f"{folder}/state")
    with stopped_at(StoredReport, "catch_up"):
        run_available_now(spark, writer)
    run_available_now(spark, writer)
    assert_same_keys(warehouse.titles, TITLE_KEY, warehouse_sql.PROMOTE_TITLES, odd_dir)
    assert_same_keys(warehouse.scores, SCORE_KEY, warehouse_sql.PROMOTE_SCORES, odd_dir)
    report = collect_sorted(warehouse.report.read())
    assert report == collect_sorted(daily_report(warehouse.histories()))
    assert len(report) > rows_before


def test_each_object_reaches_the_lake_once(spark, stream, odd_dir, folder):
    lake = Lake(spark, f"{folder}/lake")

    def job():
        return lake_feeds.stream_objects_to_lake(
            stream("snapshot_files"), lake, f"{folder}/state"
        )

    stop_and_resume(spark, job, Table, "append_once", call=3)
    scores = lake.scores.read().where("update_time IS NOT NULL").drop("update_time")
    assert_matches_sql(scores, streams_sql.LANDED_VOTES, odd_dir)
    documents = run_sql(
        f"FROM {common_sql.OBJECT_RECORDS} WHERE dataset = 'anime_stats'", odd_dir
    )
    assert lake.counters.read().count() == len(documents)
    unreadable = collect_sorted(
        lake.quarantine.records(UNREADABLE_OBJECTS, "object_key string")
    )
    assert len(unreadable) == len(set(unreadable)) > 0


def test_each_pair_is_delivered_once(spark, stream, odd_dir, folder):
    pairs = lake_feeds.SnapshotJoiner(spark, f"{folder}/pairs")

    def job():
        return pairs.writer(stream("catalog_snapshots"), stream("stats_snapshots"))

    stop_and_resume(spark, job, Table, "append_once", call=6)
    delivered = pairs.result.read().drop("batch")
    assert_matches_sql(delivered, streams_sql.STREAM_JOIN_SNAPSHOTS, odd_dir)


@pytest.mark.parametrize(
    ("monitor", "source"),
    [
        (monitors.current_catalog, "catalog_snapshots"),
        (monitors.throttle_windows, "stats_responses"),
        (monitors.daily_audience, "staged_stats"),
        (monitors.retry_recovery, "stats_responses"),
    ],
)
def test_a_live_view_counts_a_repeated_batch_once(
    spark, stream, odd_dir, folder, monitor, source
):
    def view():
        return monitor(stream(source), f"{folder}/view")

    stop_and_resume(spark, lambda: view().writer, LayeredTable, "upsert", call=2)
    sql = getattr(streams_sql, f"STREAM_{monitor.__name__.upper()}")
    columns = run_sql(sql, odd_dir).column_names
    assert_matches_sql(view().result.read().select(columns), sql, odd_dir)
