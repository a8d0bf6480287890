"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from snapshotlake import schemas
from snapshotlake.sources.storage import Storage

INPUT_SCHEMAS = {
    "catalog_responses": schemas.CATALOG_RESPONSES,
    "stats_responses": schemas.STATS_RESPONSES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "catalog_snapshots": schemas.CATALOG_SNAPSHOTS,
    "stats_snapshots": schemas.STATS_SNAPSHOTS,
    "lake_titles": schemas.LAKE_TITLES,
    "staged_titles": schemas.STAGED_TITLES,
    "staged_stats": schemas.STAGED_STATS,
    "title_history": schemas.TITLE_HISTORY,
    "counter_history": schemas.COUNTER_HISTORY,
    "score_history": schemas.SCORE_HISTORY,
    "report_requests": schemas.REPORT_REQUESTS,
}

ROW_GROUP_BYTES = 128 * 2**20


def input_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's file or directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def load_spread(
    spark: SparkSession, data_dir: str, name: str, by: str | None = None
) -> DataFrame:
    """Read an input table, repartitioned if needed for costly per-row work such as JSON parsing."""
    return repartition_small_scan(
        load(spark, data_dir, name), input_path(data_dir, name), by
    )


def repartition_small_scan(
    df: DataFrame, path: str, by: str | None = None
) -> DataFrame:
    """Repartition a DataFrame read from ``path`` if its scan would leave cores idle.

    Parquet row groups are not splittable, so a few small files yield only a few tasks. A table
    with many files or row groups is returned unchanged, without a shuffle. Rows with the same
    value in column ``by`` are colocated where possible.
    """
    storage = Storage(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(storage.names(path)) < num_cores
        and storage.size(path) < num_cores * ROW_GROUP_BYTES
    ):
        return df.hint("rebalance", by) if by else df.repartition(num_cores)
    return df
