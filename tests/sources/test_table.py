"""Tests for save modes, upserts and idempotent appends, including interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from snapshotlake.schemas import INT, STRING, struct
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.storage import Storage
from snapshotlake.sources.table import Table
from tests.support import (
    list_data_files,
    make_df,
    simulate_uncommitted_append,
    collect_sorted,
    stopped_at,
)

SCHEMA = struct(key=INT, value=STRING, day=STRING)
STORED = [(1, "old", "2024/1/1"), (1, "old", "2024/1/10"), (2, "old", "2024/1/1")]
INCOMING = [(1, None, "2024/1/1"), (3, "new", "odd: =%#")]


@pytest.fixture
def table(spark, folder):
    table = Table(spark, f"{folder}/table", SCHEMA, ["day"])
    table.write(make_df(spark, SCHEMA, STORED))
    return table


@pytest.fixture
def incoming(spark):
    return make_df(spark, SCHEMA, INCOMING)


@pytest.mark.parametrize(
    ("mode", "survivors"),
    [("append", STORED), ("overwrite", []), ("overwrite_partitions", STORED[1:2])],
)
def test_save_mode_retains_expected_rows(table, incoming, mode, survivors):
    report = table.write(incoming, mode)
    assert set(collect_sorted(table.read())) == {*survivors, *INCOMING}
    assert (report.rows_in, report.rows_written) == (2, 2)
    assert (
        report.partitions == {("2024/1/1",), ("odd: =%#",)} <= set(table.partitions())
    )


def test_empty_write_clears_target_partitions(spark, table):
    table.write(make_df(spark, SCHEMA, []), covering=[("2024/1/1",), ("never",)])
    assert collect_sorted(table.read()) == STORED[1:2]
    assert collect_sorted(table.read([("2024/1/1",), ("never",)])) == []


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "string(raise_error('no')) AS value", "'x' day"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.write(failing_df, "overwrite", regroup=False)
    assert collect_sorted(table.read()) == STORED


def test_retrying_uncommitted_append_writes_no_duplicates(table, incoming):
    simulate_uncommitted_append(incoming, table.path, "day")
    table.write(incoming, "append")
    assert table.read().count() == len(STORED) + len(INCOMING)


def test_rejects_unknown_save_mode(table, incoming):
    with pytest.raises(ValueError, match="mode must be"):
        table.write(incoming, "merge")


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(
    table, incoming
):
    unaffected_files = list_data_files(table.folder(("2024/1/10",)))
    for _ in range(2):
        table.upsert(incoming, ["key"])
        assert set(collect_sorted(table.read())) == {*STORED[1:], *INCOMING}
    assert list_data_files(table.folder(("2024/1/10",))) == unaffected_files


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Storage, "move"), (Storage, "write_marker"), (Table, "_swap_in")],
)
def test_interrupted_upsert_loses_no_rows_and_completes_on_retry(
    table, incoming, owner, step
):
    with stopped_at(owner, step):
        table.upsert(incoming, ["key"])
    assert set(collect_sorted(table.read())) >= set(STORED)
    table.upsert(incoming, ["key"])
    assert set(collect_sorted(table.read())) == {*STORED[1:], *INCOMING}


def test_upsert_recovers_rows_after_crash_during_partition_swap(table, incoming):
    with stopped_at(Table, "_swap_in"):
        table.upsert(incoming, ["key"])
    table.write_empty([("2024/1/1",)])
    table.upsert(incoming.limit(0), ["key"])
    assert set(collect_sorted(table.read())) == {*STORED[1:], *INCOMING}


@pytest.mark.parametrize("stored_before_the_stop", [0, 1, 4])
def test_append_once_is_idempotent_per_batch_id(spark, table, stored_before_the_stop):
    rows = [(key, "first", day) for key, _, day in INCOMING * 2]
    batch_df = make_df(spark, SCHEMA, rows).drop("value")
    with stopped_at(Table, "write"):
        table.append_once(batch_df, "value", "first")
    table.write(make_df(spark, SCHEMA, rows[:stored_before_the_stop]), "append")
    for _ in range(2):
        assert sorted(table.append_once(batch_df, "value", "first")) == [
            ("2024/1/1",),
            ("odd: =%#",),
        ]
    assert collect_sorted(table.read()) == sorted(STORED + rows)
    table.append_once(batch_df, "value", "second")
    assert table.read().count() == len(STORED) + 2 * len(rows)


def test_compaction_merges_partition_files_and_preserves_rows(table, incoming):
    table.write(incoming, "append")
    rows_before = collect_sorted(table.read())
    table.compact([("2024/1/1",), ("never",)])
    assert len(list_data_files(table.folder(("2024/1/1",)))) == 1
    assert collect_sorted(table.read()) == rows_before


def test_registered_table_exposes_existing_and_new_partitions_in_sql(
    spark, table, incoming, prefix
):
    table.register(f"{prefix}table", "It's commented")
    table.write(incoming, "append")
    assert collect_sorted(spark.table(table.name)) == collect_sorted(table.read())
    assert spark.table(table.name).where(col("day") == "2024/1/1").count() == 3
    assert spark.catalog.getTable(table.name).description == "It's commented"


def test_journal_reruns_failed_step_and_skips_completed_step(spark, folder):
    with pytest.raises(ZeroDivisionError):
        StepJournal(spark, folder).once("step", lambda: 1 / 0)
    assert StepJournal(spark, folder).once("step", lambda: {"rows": "é"}) == {
        "rows": "é"
    }
    assert StepJournal(spark, folder).once("step", lambda: 1 / 0) == {"rows": "é"}


def test_work_folder_cleanup_preserves_sibling_files(spark, folder):
    sibling_file = Path(folder, "neighbor.txt")
    sibling_file.touch()
    with Storage(spark).work_folder(folder) as work_dir:
        spark.range(1).write.parquet(work_dir)
    with pytest.raises(KeyError), Storage(spark).work_folder(folder) as work_dir:
        Path(work_dir).mkdir()
        raise KeyError
    assert list(Path(folder).iterdir()) == [sibling_file]
