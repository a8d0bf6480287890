"""Read landed objects, each containing one JSON array, as ``object_key`` and ``content`` rows."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import ArrayType, DataType

from snapshotlake import schemas
from snapshotlake.functions.columns import any_of
from snapshotlake.functions.keys import (
    snapshot_prefix,
    snapshot_prefix_variants,
    extract_key_dataset,
    extract_key_date,
)
from snapshotlake.operators.documents import with_parsed_json

STATS_RECORD = schemas.struct(mal_id=schemas.BIGINT, data=schemas.STATS_DATA)
UNTYPED_STATS_RECORD = schemas.struct(mal_id=schemas.BIGINT, data=schemas.VARIANT)

# The object key is the last six segments of the file path.
_OBJECT_SELECT_EXPRS = (
    "substring_index(_metadata.file_path, '/', -6) AS object_key",
    "value AS content",
)


def scan_objects(
    spark: SparkSession, root: str, dataset: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read a dataset's objects for the given dates (default: all). Raise if a date is missing."""
    keys = (
        [f"{dataset}/raw"]
        if days is None
        else [snapshot_prefix(dataset, day) for day in days]
    )
    return read_objects(spark, [f"{root}/{key}" for key in keys])


def read_objects(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively read the objects at the given paths."""
    files_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr(*_OBJECT_SELECT_EXPRS)


def stream_objects(
    spark: SparkSession, root: str, dataset: str, batch_bytes: int
) -> DataFrame:
    """Stream a dataset's objects as they land, in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    files_df = reader.text(
        f"{root}/{dataset}/raw", wholetext=True, recursiveFileLookup=True
    )
    return files_df.selectExpr(*_OBJECT_SELECT_EXPRS)


def with_key_parts(df: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``snapshot_date`` from the key. The date is null for a malformed key."""
    cols = {
        "dataset": extract_key_dataset("object_key"),
        "snapshot_date": extract_key_date("object_key"),
    }
    return df.withColumns(cols)


def dated_objects(df: DataFrame, dataset: str | None = None) -> DataFrame:
    """Filter to objects with a valid key and add ``dataset`` and ``snapshot_date`` columns."""
    if dataset:
        df = df.where(col("object_key").startswith(f"{dataset}/raw/"))
    return with_key_parts(df).where("snapshot_date IS NOT NULL")


def filter_objects(
    df: DataFrame, datasets: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Filter objects by dataset and date, using key prefixes to allow predicate pushdown."""
    prefixes = (
        prefix
        for pair in product(datasets, days)
        for prefix in snapshot_prefix_variants(*pair)
    )
    return df.where(any_of([lit(False), *map(col("object_key").startswith, prefixes)]))


def explode_objects(df: DataFrame, dataset: str, schema: DataType) -> DataFrame:
    """Explode a dataset's objects into one row per array element, or one row if there are none.

    Split the result with ``records`` and ``get_unreadable_objects`` so both can share one parse.
    """
    parsed_df = with_parsed_json(
        dated_objects(df, dataset), "array", "content", ArrayType(schema)
    )
    return parsed_df.withColumn("readable", isnotnull("array")).selectExpr(
        "object_key",
        "snapshot_date",
        "readable",
        "posexplode_outer(array) AS (pos, record)",
    )


def records(exploded_df: DataFrame) -> DataFrame:
    """Return the elements that are JSON objects, with their object key, position and date."""
    return exploded_df.where("record IS NOT NULL").select(
        "object_key", "pos", "snapshot_date", "record.*"
    )


def get_unreadable_objects(exploded_df: DataFrame) -> DataFrame:
    """Return the objects whose content cannot be parsed as a JSON array."""
    return exploded_df.where("NOT readable").selectExpr(
        "object_key", "snapshot_date", "'content is not a JSON array' AS reason"
    )
