"""Intermediate tables and bounded training samples."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, struct

from snapshotlake.session import overridden
from snapshotlake.sources.scratch import get_checkpoint_root, store
from snapshotlake.sources.storage import Storage

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files can be cleaned up as soon as a step has written its table.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 * 2**20),
}


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared checkpoint directory until exit.

    Besides truncating lineage, this lets Spark split a skewed key in a join with an aggregate:
    skew join optimization applies only if both sides are shuffled for the join itself.
    """
    table_ids = count()
    with Storage(spark).work_folder(
        f"{get_checkpoint_root(spark)}/scratch"
    ) as scratch_dir:
        with overridden(spark, _STEP_SETTINGS):
            yield lambda df: store(df, f"{scratch_dir}/{next(table_ids)}")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    return unpack_rows(df.select(pack_row(), struct_col.alias("added")))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs in order, preferring ``added`` on name conflict."""
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), "added.*")


def uniform_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by ``hash_col``, so partitioning does not affect the result."""
    total = df.count()
    return (
        df
        if total <= limit
        else _sample_by_hash(df, hash_col, lit(limit / total), limit)
    )


def stratified_sample(
    df: DataFrame, label_col: str, hash_col: Column, limit: int
) -> DataFrame:
    """Like ``uniform_sample``, but balanced across labels, which must be few and non-null."""
    label_counts = dict(df.groupBy(label_col).count().limit(limit + 1).collect())
    if len(label_counts) > limit:
        raise ValueError(
            f"{label_col} has more values than a sample of {limit} rows can hold"
        )
    if sum(label_counts.values()) <= limit:
        return df
    fractions = [limit / len(label_counts) / size for size in label_counts.values()]
    fraction = map_from_arrays(lit(list(label_counts)), lit(fractions))[col(label_col)]
    return _sample_by_hash(df, hash_col, fraction, limit)


def _sample_by_hash(
    df: DataFrame, hash_col: Column, fraction: Column, limit: int
) -> DataFrame:
    """Sample by hash, filtering to ``fraction`` first so only about ``limit`` rows are sorted."""
    priority = pmod(hash_col, lit(2**52)) / 2**52 / fraction
    return df.where(priority < 1).orderBy(priority).limit(limit)
