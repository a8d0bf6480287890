"""Tests that task retries do not lose, duplicate or miscount rows."""

from pyspark import TaskContext

from snapshotlake.queries import lake_sql, warehouse_sql
from snapshotlake.queries.common import HISTORY_INPUTS, RUN_TIME, copy_inputs
from snapshotlake.sources.inputs import load
from tests.support import assert_matches_sql


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.repartition(3).mapInArrow(yield_then_fail_once, df.schema)


def test_lake_build_recovers_from_task_failures(spark, lake, odd_dir):
    catalog_df = fail_first_attempt(load(spark, odd_dir, "catalog_snapshots"))
    reports = lake.build(
        catalog_df,
        fail_first_attempt(load(spark, odd_dir, "stats_snapshots")),
        RUN_TIME,
    )
    assert_matches_sql(lake.titles.read(), lake_sql.LAKE_CATALOG_TABLE, odd_dir)
    assert_matches_sql(lake.scores.read(), lake_sql.LAKE_SCORES_TABLE, odd_dir)
    for name, table in lake.tables.items():
        assert reports[name].rows_written == table.read().count()


def test_warehouse_load_recovers_from_task_failures(spark, warehouse, odd_dir):
    copy_inputs(warehouse, odd_dir, *HISTORY_INPUTS)
    warehouse.promote_titles(
        fail_first_attempt(load(spark, odd_dir, "staged_titles")), "batch"
    )
    warehouse.promote_statistics(
        fail_first_attempt(load(spark, odd_dir, "staged_stats")), "batch"
    )
    assert warehouse.refresh_report() == warehouse.report.read().count()
    assert_matches_sql(warehouse.report.read(), warehouse_sql.LOAD_WAREHOUSE, odd_dir)
