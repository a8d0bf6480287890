"""Tests for the stored report: full refreshes, incremental updates and point lookups."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from snapshotlake.operators import skew
from snapshotlake.plans.report import daily_report
from snapshotlake.plans.stored_report import ReportLookup, StoredReport, query_by_id
from snapshotlake.queries.common import load_histories
from snapshotlake.queries.reports_sql import REPORT_DAILY
from snapshotlake.schemas import REPORT_REQUESTS
from snapshotlake.sources import lookup
from snapshotlake.sources.table import Table
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted,
    stopped_at,
)

IS_NEW = "(load_date >= TIMESTAMP_NTZ '2023-12-21 12:00:00') IS TRUE"


@pytest.fixture
def histories(spark, odd_dir):
    return load_histories(spark, odd_dir)


@pytest.fixture
def stale(spark, folder, histories):
    report = StoredReport(spark, f"{folder}/report")
    report.refresh(daily_report(histories.where(~expr(IS_NEW))))
    return report


def test_sharding_hot_keys_does_not_change_report(histories, odd_dir, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 5)
    report_df = daily_report(histories)
    assert skew.SHARD in get_physical_plan(report_df)
    assert_matches_sql(report_df, REPORT_DAILY, odd_dir)


def test_vote_columns_are_named_by_score_and_refresh_overwrites_table(
    spark, stale, histories
):
    assert set(map(str, range(1, 11))) < set(
        spark.read.parquet(stale.table.path).columns
    )
    stale.refresh(daily_report(histories).where("load_date = '2023-12-31'"))
    assert set(collect_sorted(stale.read(), "load_date")) == {(date(2023, 12, 31),)}


def test_incremental_update_matches_full_rebuild(stale, histories, odd_dir):
    stale.catch_up(histories, histories.where(expr(IS_NEW)))
    assert_matches_sql(stale.read(), REPORT_DAILY, odd_dir)


def test_published_changes_survive_restart_and_reproduce_updated_report(
    stale, histories, odd_dir, folder
):
    increment = histories.where(expr(IS_NEW))
    rows_before = Counter(collect_sorted(stale.read()))
    with stopped_at(Table, "upsert", after=True):
        stale.catch_up_and_publish(histories, increment, f"{folder}/first")
    changes_df = stale.catch_up_and_publish(histories, increment, f"{folder}/first")
    assert_matches_sql(stale.read(), REPORT_DAILY, odd_dir)

    changes = {row[:-1]: row[-1] for row in collect_sorted(changes_df)}
    assert min(changes.values()) < 0 < max(changes.values())
    assert rows_before + Counter(changes) == Counter(collect_sorted(stale.read()))

    files_before = list_data_files(stale.table.path)
    assert stale.catch_up_and_publish(
        histories, increment, f"{folder}/second"
    ).isEmpty()
    assert list_data_files(stale.table.path) == files_before


@pytest.mark.parametrize(("key", "value"), [("anime_id", 4), ("anime_title", "Alpha")])
def test_lookup_reads_one_partition_and_pushes_down_key_filter(
    spark, folder, stale, key, value
):
    with mock.patch.object(lookup, "folders_for", return_value=40):
        ReportLookup(spark, f"{folder}/lookup", key).refresh(stale.read())
    result_df = ReportLookup(spark, f"{folder}/lookup", key).get(value)
    assert (
        collect_sorted(result_df)
        == collect_sorted(stale.read().where(col(key) == value))
        != []
    )
    assert len(result_df.inputFiles()) == 1 < len(list_data_files(f"{folder}/lookup"))
    assert f"EqualTo({key},{value})" in get_physical_plan(result_df)


def test_partition_count_scales_with_report_and_small_batch_prunes_partitions(
    spark, folder, stale
):
    id_lookup = ReportLookup(spark, f"{folder}/lookup", "anime_id")
    partition_counts = []
    for num_rows in (100, 100_000):
        ids = explode(sequence(lit(1), lit(num_rows).cast("bigint")))
        id_lookup.refresh(
            stale.read().orderBy("anime_id").limit(1).withColumn("anime_id", ids)
        )
        partition_counts += [layer["folders"] for layer in id_lookup.table.layers()]
    assert partition_counts == [1, 10]

    requests_df = make_df(
        spark, REPORT_REQUESTS, [{"request_id": n, "anime_id": n} for n in (4, 5)]
    )
    result_df = query_by_id(id_lookup, requests_df)
    assert collect_sorted(result_df, "request_id", "anime_id") == [(4, 4), (5, 5)]
    assert "In(anime_id, [4,5])" in get_physical_plan(result_df)
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) <= 2
