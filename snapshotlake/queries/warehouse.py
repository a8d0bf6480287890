"""Queries for warehouse initialization, staging and promotion."""

from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from snapshotlake.analytics.audits import (
    parse_staged_documents,
    find_staging_errors,
    summarize_staging_errors,
)
from snapshotlake.analytics.histories import count_new_states
from snapshotlake.plans import promotion, staging
from snapshotlake.plans.atomic_loads import apply_loads
from snapshotlake.queries.common import (
    HISTORY_INPUTS,
    STAGING_INPUTS,
    copy_inputs,
    create_warehouse,
    create_warehouse_from_inputs,
)
from snapshotlake.session import run_concurrently
from snapshotlake.sources.database import Database, embedded_database
from snapshotlake.sources.inputs import load, load_spread
from snapshotlake.sources.quarantine import Quarantine
from snapshotlake.sources.scratch import materialize, output_folder

JDBC_URL_SETTING = "spark.snapshotlake.jdbc.url"


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the warehouse, load the existing rows, and profile every column."""
    warehouse = create_warehouse(spark).reset()
    copy_inputs(warehouse, data_dir, *STAGING_INPUTS, *HISTORY_INPUTS)
    run_concurrently(spark, warehouse.check_keys, warehouse.refresh_report)
    return reduce(DataFrame.union, (table.profile() for table in warehouse.tables))


def stage_catalog_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and promote each day's catalog atomically, and return a summary of each load."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "title_history")
    return staging.stage_catalog_loads(
        warehouse, load(spark, data_dir, "catalog_snapshots")
    )


def apply_loads_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each staged load atomically, and count the rows it inserted into each history table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, *HISTORY_INPUTS)
    titles_df = load(spark, data_dir, "staged_titles")
    return apply_loads(warehouse, titles_df, _documents(spark, data_dir), "staged")


def promote_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staged catalog rows, and return the title history with new rows flagged."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "title_history")
    initial_snapshot = warehouse.titles.snapshot()
    warehouse.promote_titles(load(spark, data_dir, "staged_titles"), "staged")
    return warehouse.titles.read_since(initial_snapshot)


def promote_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staged counters, and return the counter history with new rows flagged."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "counter_history")
    initial_snapshot = warehouse.counters.snapshot()
    warehouse.promote_statistics(
        _documents(spark, data_dir), "staged", [promotion.COUNTER_PART]
    )
    return warehouse.counters.read_since(initial_snapshot)


def promote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staged vote buckets, and return the score history with new rows flagged."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "score_history")
    initial_snapshot = warehouse.scores.snapshot()
    warehouse.promote_statistics(
        _documents(spark, data_dir), "staged", [promotion.HISTOGRAM_PART]
    )
    return warehouse.scores.read_since(initial_snapshot)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote all staged data, refresh the report, clear staging, and return the report."""
    warehouse = create_warehouse_from_inputs(
        spark, data_dir, *STAGING_INPUTS, *HISTORY_INPUTS
    )
    warehouse.load()
    return warehouse.report.read()


def snapshots_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all archived snapshots, and return its report."""
    warehouse = create_warehouse_from_inputs(spark, data_dir)
    catalog_df = load_spread(spark, data_dir, "catalog_snapshots")
    stats_df = load_spread(spark, data_dir, "stats_snapshots")
    staging.backfill(warehouse, catalog_df, stats_df, "backfill")
    return warehouse.report.read()


def validate_staged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged documents, quarantine the errors, and return a summary per load day."""
    parsed_df = materialize(parse_staged_documents(_documents(spark, data_dir)))
    quarantine = Quarantine(spark, output_folder(spark, "validation"))
    quarantine.put("staging_faults", find_staging_errors(parsed_df), "staged")
    return summarize_staging_errors(parsed_df)


def staged_stats_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid field in the staged documents, with its value and error reason."""
    return find_staging_errors(parse_staged_documents(_documents(spark, data_dir)))


def refused_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged catalog rows that promotion would reject, with the reason for each."""
    return promotion.refused_titles(load(spark, data_dir, "staged_titles"))


def history_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate and new states per snapshot date and history table."""
    return count_new_states(load(spark, data_dir, "stats_snapshots"))


def unfold_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the candidate counter states in the staged documents, including duplicates."""
    parsed_df = promotion.unfold(_documents(spark, data_dir), [promotion.COUNTER_PART])
    return promotion.counter_states(parsed_df)


def unfold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the candidate bucket states in the staged documents, including duplicates."""
    parsed_df = promotion.unfold(
        _documents(spark, data_dir), [promotion.HISTOGRAM_PART]
    )
    return promotion.bucket_states(parsed_df)


def stage_to_external_database(
    spark: SparkSession, data_dir: str, table: str = staging.OUTSIDE_TABLE
) -> DataFrame:
    """Append each catalog load to an external staging table, and count its rows per load.

    The JDBC URL comes from ``spark.snapshotlake.jdbc.url``. If it is unset, a local session runs
    the job against a temporary embedded database.
    """
    catalog_df = load_spread(spark, data_dir, "catalog_snapshots")
    url = spark.conf.get(JDBC_URL_SETTING, None)
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        staging.stage_to_database(database, table, catalog_df)
        return materialize(database.load_sizes(table, "load_date"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_spread(spark, data_dir, "staged_stats")
