"""Tests for raw zone ingestion: date partitions, quarantined records and resuming a run."""

import json
from pathlib import Path

import pytest

from snapshotlake import schemas
from snapshotlake.functions.keys import snapshot_prefix
from snapshotlake.plans import landing
from snapshotlake.plans.sampling import parse_sample_size
from snapshotlake.sources.raw_zone import (
    RawZone,
    SnapshotNotFound,
    select_catalog_snapshots,
)
from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_10,
    make_catalog_records,
    make_logged_service,
    statistics,
)
from tests.support import list_data_files, make_df, collect_sorted, stopped_at


@pytest.fixture
def service(spark):
    return make_logged_service(spark)


def list_landed_files(zone, dataset, day):
    return list_data_files(Path(zone.root, snapshot_prefix(dataset, day)))


def read_landed_records(zone, dataset, day):
    texts = (path.read_text() for path in list_landed_files(zone, dataset, day))
    records = [json.loads(line) for text in texts for line in text.splitlines()]
    return sorted(records, key=lambda record: record["record_no"])


def test_ingest_lands_complete_documents_and_quarantines_failures(service, zone):
    report = landing.ingest(service, zone, [DAY_1], "run")
    assert (report.records, report.documents) == (5, 2)

    records = read_landed_records(zone, "all_anime", DAY_1)
    assert [record["mal_id"] for record in records] == [1, 2, None, 3, 1]
    assert records[0]["aired_from"] == "2020-04-03T00:00:00+09:00"
    assert records[0]["aired_to"] is None and not records[0].keys() & {
        "aired",
        "episodes",
    }

    expected_data = statistics(10, {9: 1, 10: 3}, rewatch={"total": 2})
    documents = read_landed_records(zone, "anime_stats", DAY_1)
    assert [(doc["mal_id"], doc["data"]) for doc in documents] == [
        (1, expected_data)
    ] * 2

    read_quarantined = zone.quarantine.records
    assert collect_sorted(read_quarantined(landing.FAILED_PAGES, "page int")) == [
        (3, "error status"),
        (4, "throttled"),
        (5, "unusable body"),
    ]
    assert collect_sorted(
        read_quarantined(landing.FAILED_STATISTICS, "mal_id bigint")
    ) == [
        (2, "error status"),
        (3, "no response"),
    ]
    assert collect_sorted(read_quarantined(landing.UNDATED_ENTRIES, "pos int")) == [
        (1, "no aired object")
    ]


def test_catalog_fields_are_configurable(service, zone):
    landing.land_catalog(service, zone, [DAY_1], fields=["mal_id", "episodes"])
    first, second, *_ = read_landed_records(zone, "all_anime", DAY_1)
    assert first.keys() == {"record_no", "page", "pos", "mal_id", "episodes"}
    assert (first["episodes"], second["episodes"]) == (12, None)


def test_rerun_with_empty_input_overwrites_only_its_partition(spark, service, zone):
    landing.ingest(service, zone, [DAY_1, DAY_10], "first")
    other_day_files = list_landed_files(zone, "all_anime", DAY_10)
    landing.ingest(make_logged_service(spark, catalog_log=[]), zone, [DAY_1], "second")
    assert (
        collect_sorted(zone.read_catalog([DAY_1]))
        == collect_sorted(zone.read_statistics([DAY_1]))
        == []
    )
    assert list_landed_files(zone, "all_anime", DAY_10) == other_day_files
    assert zone.read_statistics([DAY_10]).count() == 1
    assert zone.days("anime_stats") == [DAY_1, DAY_10]


def test_read_catalog_prunes_partitions_and_raises_for_missing_day(spark, zone):
    records = make_catalog_records((DAY_1, 1, ""), (DAY_10, 2, "Beta"))
    snapshots_df = make_df(spark, schemas.CATALOG_SNAPSHOTS, records)
    zone.write_catalog(snapshots_df)
    assert all("/day=1/" in path for path in zone.read_catalog([DAY_1]).inputFiles())
    assert collect_sorted(zone.read_catalog([DAY_1]), "mal_id", "title", "status") == [
        (1, "", None)
    ]
    with pytest.raises(SnapshotNotFound, match="2024-02-02"):
        zone.read_catalog([DAY_1, DAY_2])
    with pytest.raises(SnapshotNotFound, match="2024-02-02"):
        select_catalog_snapshots(snapshots_df, [DAY_2])


def test_catalog_failure_aborts_run_before_statistics(service, zone):
    with stopped_at(RawZone, "write_catalog"):
        landing.ingest(service, zone, [DAY_1], "run")
    assert zone.days("all_anime") == zone.days("anime_stats") == []


def test_next_day_restart_reuses_catalog_and_does_not_duplicate_statistics(
    service, zone
):
    with stopped_at(RawZone, "write_statistics", after=True):
        landing.ingest(service, zone, [DAY_1], "run")
    catalog_files = list_landed_files(zone, "all_anime", DAY_1)
    assert landing.ingest(service, zone, [DAY_2], "run") == landing.IngestReport(
        [DAY_1], 5, 2
    )
    assert list_landed_files(zone, "all_anime", DAY_1) == catalog_files
    assert len(read_landed_records(zone, "anime_stats", DAY_1)) == 2


@pytest.mark.parametrize(
    ("arguments", "size"),
    [
        ("sample -n 4", 4),
        ("sample -n 0", None),
        ("", None),
        ("sample -n -1", None),
        ("-n 4", None),
    ],
)
def test_parse_sample_size_accepts_only_valid_arguments(arguments, size):
    assert parse_sample_size(arguments.split()) == size
