"""Shared constants and setup helpers for queries."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from snapshotlake.plans.report import Histories
from snapshotlake.plans.warehouse import Warehouse
from snapshotlake.session import run_concurrently
from snapshotlake.sources.inputs import load, load_spread
from snapshotlake.sources.scratch import output_folder

# Run timestamp written to lake rows. Fixed so that query results are reproducible.
RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)

STAGING_INPUTS = ("staged_titles", "staged_stats")
HISTORY_INPUTS = ("title_history", "counter_history", "score_history")

BUCKETS_SETTING = "spark.snapshotlake.history.buckets"


def load_histories(spark: SparkSession, data_dir: str) -> Histories:
    """Load the title, counter and score history input tables."""
    return Histories(*(load(spark, data_dir, name) for name in HISTORY_INPUTS))


def unique_sql_name(output_dir: str) -> str:
    """Derive a SQL identifier from an output directory so runs in a session never share tables."""
    return output_dir.rpartition("/")[2]


def create_warehouse(spark: SparkSession, by_day: bool = False) -> Warehouse:
    """Return a warehouse in a new directory, with the bucket count from ``BUCKETS_SETTING``."""
    root = output_folder(spark, "warehouse")
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, "0"))
    return Warehouse(
        spark, root, f"{unique_sql_name(root)}_", num_buckets, by_day=by_day
    )


def copy_inputs(warehouse: Warehouse, data_dir: str, *input_names: str) -> Warehouse:
    """Append the named input tables, unchanged, to the corresponding warehouse tables."""
    tables = dict(
        zip((*STAGING_INPUTS, *HISTORY_INPUTS), warehouse.tables, strict=True)
    )

    def copy_table(name: str) -> None:
        # Write documents to multiple files so that they can be parsed on all cores later.
        loader = load_spread if name == "staged_stats" else load
        tables[name].append(loader(warehouse.spark, data_dir, name))

    run_concurrently(
        warehouse.spark, *(partial(copy_table, name) for name in input_names)
    )
    return warehouse


def create_warehouse_from_inputs(
    spark: SparkSession, data_dir: str, *input_names: str, by_day: bool = False
) -> Warehouse:
    """Create a warehouse and populate it from the named input tables."""
    return copy_inputs(create_warehouse(spark, by_day).create(), data_dir, *input_names)
