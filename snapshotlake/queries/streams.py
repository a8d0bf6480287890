"""Streaming queries that process their input tables in micro-batches until no input remains."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapshotlake.plans.lake import Lake
from snapshotlake.queries.common import HISTORY_INPUTS, create_warehouse_from_inputs
from snapshotlake.session import get_shuffle_partitions
from snapshotlake.sources.inputs import (
    INPUT_SCHEMAS,
    input_path,
    repartition_small_scan,
)
from snapshotlake.sources.scratch import output_folder
from snapshotlake.sources.storage import Storage
from snapshotlake.streaming import lake_feeds, monitors, promotion
from snapshotlake.streaming.runner import BATCH_BYTES, run_available_now, replay

BATCH_BYTES_SETTING = "spark.snapshotlake.stream.batchBytes"


def stream_promote_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a stream of staged catalog rows, and return the history with new rows flagged."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "title_history")
    initial_snapshot = warehouse.titles.snapshot()
    titles_stream = _replay_input_stream(
        spark, data_dir, "staged_titles", warehouse.root, in_order=True
    )
    run_available_now(
        spark,
        promotion.promote_titles_stream(
            titles_stream, warehouse, f"{warehouse.root}/checkpoint"
        ),
    )
    return warehouse.titles.read_since(initial_snapshot)


def stream_promote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a stream of staged documents, and count the total and new states per id."""
    warehouse = create_warehouse_from_inputs(
        spark, data_dir, "counter_history", "score_history"
    )
    tables = {"counter": warehouse.counters, "score": warehouse.scores}
    initial_snapshots = {name: table.snapshot() for name, table in tables.items()}
    stats_stream = _documents(
        spark, data_dir, "staged_stats", warehouse.root, in_order=True
    )
    run_available_now(
        spark,
        promotion.promote_statistics_stream(
            stats_stream, warehouse, f"{warehouse.root}/checkpoint"
        ),
    )

    counters_df, scores_df = (
        table.read_since(initial_snapshots[name])
        .groupBy("anime_id")
        .agg(
            expr(f"count(*) AS {name}_states"),
            expr(f"count_if(is_new) AS new_{name}_states"),
        )
        for name, table in tables.items()
    )
    return counters_df.join(scores_df, "anime_id", "full").fillna(0)


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily report from streams of both staging tables, and read it back.

    Each state takes its load date from the first staged row that contains it, in storage order.
    The result does not depend on file or micro-batch boundaries.
    """
    warehouse = create_warehouse_from_inputs(
        spark, data_dir, *HISTORY_INPUTS, by_day=True
    )
    warehouse.refresh_report()
    titles_stream = _replay_input_stream(
        spark, data_dir, "staged_titles", warehouse.root, in_order=True
    )
    stats_stream = _documents(
        spark, data_dir, "staged_stats", warehouse.root, in_order=True
    )
    checkpoint_path = f"{warehouse.root}/checkpoint"
    run_available_now(
        spark,
        promotion.refresh_report_stream(
            titles_stream, stats_stream, warehouse, checkpoint_path
        ),
    )
    return warehouse.report.read()


def stream_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of statistics objects to the lake, and return the scores table."""
    lake = Lake(spark, output_folder(spark, "lake"))
    objects_stream = _documents(spark, data_dir, "snapshot_files", lake.root)
    run_available_now(
        spark,
        lake_feeds.stream_objects_to_lake(
            objects_stream, lake, f"{lake.root}/checkpoint"
        ),
    )
    return lake.scores.read()


def stream_join_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the statistics and catalog streams on id and snapshot date, and return the result."""
    root = output_folder(spark, "snapshot_pairs")
    joiner = lake_feeds.SnapshotJoiner(spark, root)
    catalog_stream = _replay_input_stream(spark, data_dir, "catalog_snapshots", root)
    run_available_now(
        spark,
        joiner.writer(
            catalog_stream,
            _replay_input_stream(spark, data_dir, "stats_snapshots", root),
        ),
    )
    return joiner.result.read().drop("batch")


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog snapshots and return the latest record for each title."""
    root = output_folder(spark, "current_catalog")
    view = monitors.current_catalog(
        _replay_input_stream(spark, data_dir, "catalog_snapshots", root), root
    )
    run_available_now(
        spark,
        view.writer,
        _estimate_state_partitions(spark, data_dir, "catalog_snapshots", megabytes=4),
    )
    return view.result.read()


def stream_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged statistics and return the first, last and peak audience per title and day."""
    root = output_folder(spark, "daily_audience")
    view = monitors.daily_audience(
        _documents(spark, data_dir, "staged_stats", root), root
    )
    run_available_now(spark, view.writer)
    return view.result.read()


def stream_throttle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crawler responses and return volume and throttling metrics per sliding window."""
    root = output_folder(spark, "throttle_windows")
    view = monitors.throttle_windows(
        _replay_input_stream(spark, data_dir, "stats_responses", root), root
    )
    run_available_now(
        spark,
        view.writer,
        _estimate_state_partitions(spark, data_dir, "stats_responses", megabytes=512),
    )
    return view.result.read()


def stream_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each throttled request until a retry succeeds, and return the wait times."""
    root = output_folder(spark, "retry_recovery")
    view = monitors.retry_recovery(
        _replay_input_stream(spark, data_dir, "stats_responses", root), root
    )
    run_available_now(spark, view.writer)
    return view.result.read()


def _replay_input_stream(
    spark: SparkSession, data_dir: str, name: str, root: str, in_order: bool = False
) -> DataFrame:
    source_path = input_path(data_dir, name)
    landing_dir = f"{root}/arrivals/{name}"
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return replay(
        spark, source_path, INPUT_SCHEMAS[name], landing_dir, batch_bytes, in_order
    )


def _documents(
    spark: SparkSession, data_dir: str, name: str, root: str, in_order: bool = False
) -> DataFrame:
    return repartition_small_scan(
        _replay_input_stream(spark, data_dir, name, root, in_order),
        input_path(data_dir, name),
    )


def _estimate_state_partitions(
    spark: SparkSession, data_dir: str, name: str, megabytes: int
) -> int:
    """Estimate the number of state partitions, at one per ``megabytes`` of input.

    Each partition costs a commit per micro-batch, so fewer are better.
    """
    num_partitions = math.ceil(
        Storage(spark).size(input_path(data_dir, name)) / (megabytes * 2**20)
    )
    return min(max(num_partitions, 2), get_shuffle_partitions(spark))
