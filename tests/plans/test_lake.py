"""Tests for building the lake from snapshots, stored JSON arrays and API responses."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from snapshotlake import schemas
from snapshotlake.functions.keys import snapshot_prefix
from snapshotlake.operators.flatten import conform_to_schema
from snapshotlake.plans.lake import RECORDS_WITHOUT_ID, Lake
from snapshotlake.plans.lake_builds import (
    UNREADABLE_OBJECTS,
    build_from_objects,
    run_daily_pipeline,
    build_with_schema_evolution,
    flatten_statistics,
)
from snapshotlake.sources.inputs import load
from snapshotlake.sources.objects import filter_objects, scan_objects
from snapshotlake.sources.raw_zone import RawZone
from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_10,
    make_catalog_records,
    make_logged_service,
    statistics,
    make_stats_documents,
)
from tests.support import (
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted,
    stopped_at,
)

RUN_TIME = datetime(1970, 1, 1, 0, 0, 5)


@pytest.fixture
def catalog(spark):
    records = [
        (DAY_1, 1, "first"),
        (DAY_1, 1, None),
        (DAY_1, None, "no id"),
        (DAY_10, 1, "later"),
    ]
    return make_df(spark, schemas.CATALOG_SNAPSHOTS, make_catalog_records(*records))


@pytest.fixture
def documents(spark):
    duplicates = [(DAY_1, 1, statistics(10, {9: 1, 10: 3}))] * 2
    return make_df(
        spark,
        schemas.STATS_SNAPSHOTS,
        make_stats_documents(*duplicates, (DAY_10, 1, None)),
    )


def test_build_populates_registered_tables_and_is_idempotent(
    spark, lake, prefix, catalog, documents
):
    lake.register(f"{prefix}lake")
    for _ in range(2):
        reports = lake.build(catalog, documents, RUN_TIME)
        counts = {
            name: (report.rows_in, report.rows_written)
            for name, report in reports.items()
        }
        assert counts == {
            "all_anime": (4, 2),
            "anime_stats": (3, 3),
            "anime_scores": (4, 4),
        }

    titles_df = spark.table(f"{prefix}lake.all_anime")
    assert collect_sorted(titles_df, "partition_path", "title", "update_time") == [
        ("2024/2/1", None, 5_000),
        ("2024/2/10", "later", 5_000),
    ]
    assert spark.table(f"{prefix}lake.anime_scores").count() == 4
    rejected_df = lake.quarantine.records(RECORDS_WITHOUT_ID, "record_no bigint")
    assert collect_sorted(rejected_df) == [(2, "no id")]


@pytest.mark.parametrize(
    ("mode", "sizes"),
    [
        ("overwrite", [1, 2, 4]),
        ("overwrite_partitions", [2, 3, 4]),
        ("append", [2, 5, 8]),
    ],
)
def test_single_day_rebuild_respects_write_mode(
    spark, lake, catalog, documents, mode, sizes
):
    lake.build(catalog, documents, RUN_TIME)
    single_day_dfs = (
        df.where(df.snapshot_date == DAY_1) for df in (catalog, documents)
    )
    Lake(spark, lake.root, mode).build(*single_day_dfs, RUN_TIME)
    assert [table.read().count() for table in lake.tables.values()] == sizes


def test_build_propagates_write_failure(lake, catalog, documents):
    with stopped_at(Lake, "write_scores"):
        lake.build(catalog, documents, RUN_TIME)


def test_build_from_objects_overwrites_only_requested_day(spark, lake, folder):
    def write_object(dataset, day, name, content):
        path = Path(folder, snapshot_prefix(dataset, day), name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)

    def build(days=None):
        catalog_df = scan_objects(spark, folder, "all_anime", days)
        objects_df = catalog_df.union(scan_objects(spark, folder, "anime_stats", days))
        return collect_sorted(build_from_objects(objects_df, lake, RUN_TIME, days))

    document = json.dumps([{"mal_id": 1, "data": statistics(5, {10: 1})}], indent=2)
    for day in (DAY_1, DAY_10):
        write_object(
            "all_anime",
            day,
            "all_anime.json",
            '[{"mal_id": 1}, {"mal_id": 1}, {"mal_id": "2"}]',
        )
        write_object("anime_stats", day, "anime_stats.json", document)
    assert len(build()) == 6
    other_day_files = list_data_files(lake.scores.folder(("2024/2/10",)))

    # The JSON is intentionally truncated.
    write_object("anime_stats", DAY_1, "anime_stats.json", document[:-2])
    assert build([DAY_1]) == [("all_anime", "2024/2/1", 3, 1, 1)]
    assert collect_sorted(lake.scores.read(), "partition_path") == [("2024/2/10",)]
    assert list_data_files(lake.scores.folder(("2024/2/10",))) == other_day_files
    assert collect_sorted(lake.quarantine.read(UNREADABLE_OBJECTS), "batch") == [
        ("2024-02-01",)
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build([DAY_2])


def test_wide_table_distinguishes_integers_from_floats(spark, lake):
    totals = [7, 7.0, 2.5, 8]
    content = json.dumps([{"data": {"total": total}} for total in totals])
    key = f"{snapshot_prefix('anime_stats', DAY_1)}/anime_stats.json"
    objects_df = make_df(spark, schemas.SNAPSHOT_FILES, [(key, content)])
    wide_df = flatten_statistics(objects_df, lake, RUN_TIME).read()
    for data_type, expected in (
        (schemas.BIGINT, [7, None, None, 8]),
        (schemas.DOUBLE, totals),
    ):
        typed_df = conform_to_schema(
            wide_df, schemas.struct(pos=schemas.INT, total=data_type)
        )
        assert collect_sorted(typed_df) == list(enumerate(expected))


@pytest.mark.parametrize(
    ("owner", "step"), [(RawZone, "write_catalog"), (Lake, "_store_titles")]
)
def test_daily_pipeline_produces_same_output_after_restart(
    spark, zone, lake, owner, step
):
    with stopped_at(owner, step, after=True):
        run_daily_pipeline(make_logged_service(spark), zone, lake, [DAY_1], "run")
    _, row_counts = run_daily_pipeline(
        make_logged_service(spark), zone, lake, [DAY_2], "run"
    )
    assert row_counts == {"all_anime": 3, "anime_stats": 2, "anime_scores": 4}
    assert {
        name: table.read().count() for name, table in lake.tables.items()
    } == row_counts
    assert collect_sorted(lake.titles.read(), "mal_id", "title", "partition_path")[
        0
    ] == (
        1,
        "Alpha II",
        "2024/2/1",
    )


def test_schema_evolution_adds_column_without_rewriting_other_partitions(
    spark, zone, lake, prefix
):
    run_daily_pipeline(
        make_logged_service(spark),
        zone,
        lake.register(f"{prefix}lake"),
        [DAY_10],
        "first",
    )
    files_before = list_data_files(lake.counters.path)
    run_daily_pipeline(make_logged_service(spark), zone, lake, [DAY_1], "second")
    expected = [("2024/2/1", 2), ("2024/2/1", 2), ("2024/2/10", None)]
    for counters_df in (
        Lake(spark, lake.root).counters.read(),
        spark.table(lake.counters.name),
    ):
        assert (
            collect_sorted(counters_df, "partition_path", "rewatch_total") == expected
        )
    assert files_before < list_data_files(lake.counters.path)


def test_fixed_schema_build_succeeds_after_schema_evolution(spark, lake):
    def make_objects_df(day):
        content = json.dumps([{"mal_id": 1, "data": {"total": 5, "flags": [1]}}])
        key = f"{snapshot_prefix('anime_stats', day)}/a.json"
        return make_df(spark, schemas.SNAPSHOT_FILES, [(key, content)])

    build_with_schema_evolution(make_objects_df(DAY_1), lake, RUN_TIME)
    build_from_objects(make_objects_df(DAY_2), lake, RUN_TIME)
    assert collect_sorted(lake.counters.read(), "total", "flags") == [
        (5, None),
        (5, (1,)),
    ]


def test_date_filter_is_pushed_down_to_scan(spark, regular_dir):
    filtered_df = filter_objects(
        load(spark, regular_dir, "snapshot_files"), ["all_anime"], [DAY_10]
    )
    assert (
        f"StringStartsWith(object_key,{snapshot_prefix('all_anime', DAY_10)}/)"
        in get_physical_plan(filtered_df)
    )
