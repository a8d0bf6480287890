"""Sources, sinks and triggers shared by the streaming jobs."""

import math
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from snapshotlake.operators.arrival import ARRIVAL_FIELDS
from snapshotlake.session import overridden
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.scratch import create_local_dataframe
from snapshotlake.sources.storage import Storage

# Default maximum input size per batch, which bounds its duration and the work lost on failure.
BATCH_BYTES = 8 * 2**30

_MIN_BATCHES = 3
_FILE_BYTES = 128 * 2**20

# RocksDB keeps state off-heap, and changelog checkpointing saves only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    batch_bytes: int = BATCH_BYTES,
    preserve_order: bool = True,
) -> DataFrame:
    """Stream a Parquet table in several batches, each at most ``batch_bytes`` or a single file.

    With ``preserve_order``, rows arrive ordered by file name and row index, however the table is
    split into files. The file source reads whole files, oldest first, so a table with too few files
    or out-of-order modification times is first copied to ``staging_dir``. Other tables are read in
    place.
    """
    storage = Storage(spark)
    mtimes = list(storage.modification_times(path).values())
    if len(mtimes) < _MIN_BATCHES or (preserve_order and mtimes != sorted(set(mtimes))):
        min_files = max(
            math.ceil(storage.size(path) / min(batch_bytes, _FILE_BYTES)), _MIN_BATCHES
        )
        df, path = spark.read.schema(schema).parquet(path), f"{staging_dir}/files"
        StepJournal(spark, staging_dir).once(
            "copy", lambda: _copy_in_order(df, len(mtimes), path, min_files)
        )
    max_bytes = min(batch_bytes, math.ceil(storage.size(path) / _MIN_BATCHES))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def with_arrival_order(stream: DataFrame, column: str) -> DataFrame:
    """Add a column to a Parquet file stream that sorts its rows in arrival order."""
    return stream.withColumn(
        column, struct(*(f"_metadata.{field}" for field in ARRIVAL_FIELDS))
    )


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas so that they share one checkpoint."""
    wrapped = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), wrapped
    )


def select_stream_rows(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Select one input stream's rows from a batch produced by ``union_streams``."""
    return batch_df.where(f"{stream_name} IS NOT NULL").select(f"{stream_name}.*")


def foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a stream writer that calls ``process_batch(batch_df, batch_id)`` for every batch.

    The last batch may be retried after a restart. Batch IDs are stable across retries and unique
    across checkpoints.
    """
    spark = stream.sparkSession
    stream_id = StepJournal(spark, checkpoint).once(
        "name", lambda: uuid.uuid4().hex[:12]
    )
    # Adaptive query execution is disabled in a stateful stream's own session. A union with an empty
    # DataFrame from the caller's session makes the batch's writes run in that session instead.
    empty_df = create_local_dataframe(spark, [], stream.schema)

    def on_batch(batch_df: DataFrame, epoch_id: int) -> None:
        process_batch(empty_df.union(batch_df), f"{stream_id}-{epoch_id}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(on_batch)


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query. ``state_partitions`` cannot change after a checkpoint's first run."""
    settings = dict(_STATE_SETTINGS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # The query copies the session's settings on start, so they can be restored immediately.
    with overridden(spark, settings):
        return writer.start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Process all data that has arrived since the job's checkpoint, then stop."""
    start(spark, writer.trigger(availableNow=True), state_partitions).awaitTermination()


def run(
    spark: SparkSession, writer: DataStreamWriter, interval: str | None = None
) -> None:
    """Trigger a batch every ``interval`` until stopped, or use ``run_available_now`` if unset."""
    if interval is None:
        run_available_now(spark, writer)
    else:
        start(spark, writer.trigger(processingTime=interval)).awaitTermination()


def _copy_in_order(
    df: DataFrame, num_source_files: int, path: str, min_files: int
) -> None:
    """Copy a table to at least ``min_files`` files whose names and mtimes follow its row order."""
    rows_per_file = math.ceil(df.count() / min_files)
    ordered_df = (
        df.orderBy("_metadata.file_name", "_metadata.row_index")
        if num_source_files > 1
        else df
    )
    ordered_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, "overwrite"
    )
    storage = Storage(df.sparkSession)
    mtimes = storage.modification_times(path)
    for mtime_ms, file_name in enumerate(mtimes, start=min(mtimes.values())):
        storage.set_modification_time(f"{path}/{file_name}", mtime_ms)
