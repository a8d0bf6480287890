"""Tests that stream results are independent of batching and batch cost scales with batch size."""

import os
from datetime import date, timedelta
from functools import partial
from unittest import mock

import pyarrow.parquet as pq

from snapshotlake import schemas
from snapshotlake.plans.report import daily_report, daily_report_for_keys
from snapshotlake.plans.warehouse import Warehouse
from snapshotlake.queries.common import HISTORY_INPUTS, copy_inputs
from snapshotlake.queries.streams import stream_daily_report
from snapshotlake.session import run_concurrently
from snapshotlake.sources.inputs import INPUT_SCHEMAS
from snapshotlake.streaming import promotion
from snapshotlake.streaming.runner import run_available_now, foreach_batch, replay
from tests.samples import DAY_1, make_staged_document, make_staged_title
from tests.support import (
    make_arrow_table,
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted,
)


def write_in_files(output_dir, schema, rows, files):
    """Split rows across Parquet files, written in reverse so mtime order is opposite to name order."""
    output_dir.mkdir(parents=True)
    for index in reversed(range(files)):
        chunk = rows[index * len(rows) // files : (index + 1) * len(rows) // files]
        pq.write_table(
            make_arrow_table(schema, chunk), output_dir / f"part-{index:02}.parquet"
        )


def test_report_is_independent_of_input_file_count(spark, tmp_path):
    # Each state arrives twice in a row, the second time with an earlier load time.
    days = [DAY_1 + timedelta(20 - offset) for offset in range(14)]
    tables = {
        "staged_titles": [make_staged_title(DAY_1, 1, "Alpha")],
        "staged_stats": [
            make_staged_document(d, 1, n // 2, {1: n // 2}) for n, d in enumerate(days)
        ],
    }

    def build_report(num_files):
        for name, schema in INPUT_SCHEMAS.items():
            table_dir = tmp_path / str(num_files) / f"{name}.parquet"
            write_in_files(
                table_dir,
                schema,
                tables.get(name, []),
                num_files if name in tables else 1,
            )
        report_df = stream_daily_report(
            spark.newSession(), str(tmp_path / str(num_files))
        )
        return collect_sorted(report_df, "total", "votes_1", "load_date")

    reports = run_concurrently(
        spark, *(partial(build_report, num_files) for num_files in (1, 4, 7))
    )
    assert reports == [[(state, state, days[2 * state]) for state in range(7)]] * 3


def test_batches_are_bounded_by_bytes(spark, tmp_path):
    schema = schemas.struct(number=schemas.BIGINT)
    batches = []
    write_in_files(
        tmp_path / "table", schema, [(number,) for number in range(8_000)], files=1
    )
    stream_df = replay(
        spark, f"{tmp_path}/table", schema, f"{tmp_path}/copy", batch_bytes=7_000
    )
    run_available_now(
        spark,
        foreach_batch(
            stream_df,
            f"{tmp_path}/state",
            lambda df, _: batches.append(collect_sorted(df)),
        ),
    )
    assert [row for batch in batches for row in batch] == [
        (number,) for number in range(8_000)
    ]
    assert len(batches) > 5


def test_small_batch_reads_and_rewrites_only_affected_date_partition(
    spark, odd_dir, folder, prefix
):
    warehouse = Warehouse(spark, folder, prefix, buckets=2, by_day=True).create()
    copy_inputs(warehouse, odd_dir, *HISTORY_INPUTS).refresh_report()
    warehouse.report.build_lookups()
    files_before = list_data_files(folder)
    day = date(2023, 12, 31)

    new_documents = [make_staged_document(day, 4, 123_456, {1: 654_321})]
    warehouse.staged_stats.append(make_df(spark, schemas.STAGED_STATS, new_documents))
    streams = (table.read_stream(2**20) for table in warehouse.staging_tables)
    run_available_now(
        spark, promotion.refresh_report_stream(*streams, warehouse, f"{folder}/state")
    )

    report_df = warehouse.report.read()
    assert {path.parent.name for path in files_before - list_data_files(folder)} == {
        f"load_date={day}"
    }
    assert collect_sorted(report_df) == collect_sorted(
        daily_report(warehouse.histories())
    )
    assert collect_sorted(warehouse.by_id.get(4)) == collect_sorted(
        report_df.where("anime_id = 4")
    )
    assert (123_456,) in collect_sorted(warehouse.by_id.get(4), "total")

    affected_keys_df = make_df(spark, "anime_id bigint, day date", [(4, day)])
    plan = get_physical_plan(
        daily_report_for_keys(warehouse.histories(), affected_keys_df)
    )
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert len(partition_filters) == 2 and all(
        str(day) in line for line in partition_filters
    )
    assert plan.count("EqualTo(anime_id,4)") == 2 and "EqualTo(id,4)" in plan


def test_batch_deduplication_keeps_first_arrival_without_sort_aggregate(
    spark, warehouse, tmp_path
):
    # File modification times are in reverse name order, so the last row arrives first.
    days = [DAY_1 + timedelta(offset) for offset in range(3)]
    documents = [make_staged_document(day, 1, 5, {1: 5}) for day in days]
    write_in_files(tmp_path / "staged", schemas.STAGED_STATS, documents, files=3)
    for index, path in enumerate(sorted(list_data_files(tmp_path / "staged"))):
        os.utime(path, (1_700_000_000 - index,) * 2)
    staged_df = spark.readStream.schema(schemas.STAGED_STATS).parquet(
        f"{tmp_path}/staged"
    )
    original_append = warehouse.scores.append
    plans = []

    def capture_plan_and_append(df):
        plans.append(get_physical_plan(df))
        return original_append(df)

    with mock.patch.object(warehouse.scores, "append", capture_plan_and_append):
        run_available_now(
            spark,
            promotion.promote_statistics_stream(
                staged_df, warehouse, f"{tmp_path}/state"
            ),
        )
    assert collect_sorted(
        warehouse.scores.read().selectExpr("votes", "date(load_date)")
    ) == [(5, days[2])]
    assert (
        len(plans) == 1
        and "HashAggregate" in plans[0]
        and "SortAggregate" not in plans[0]
    )
