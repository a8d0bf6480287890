"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts the lineage, outlives any executor, and gives the optimizer a true size.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapshotlake.sources.storage import Storage

OUTPUT_SETTING = "spark.snapshotlake.output.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapshotlake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for the persistent output of one job run.

    The path is under ``spark.snapshotlake.output.dir``, falling back to the checkpoint directory.
    """
    root = spark.conf.get(OUTPUT_SETTING, None) or get_checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job_name}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the application exits."""
    return (
        Storage(spark).session_folder(f"{get_checkpoint_root(spark)}/scratch") + "/rows"
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as temporary Parquet files that last until the application exits."""
    return store(rows, scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows as temporary Parquet files for the duration of a ``with`` block."""
    spark = rows.sparkSession
    with Storage(spark).work_folder(
        f"{get_checkpoint_root(spark)}/scratch"
    ) as temp_dir:
        yield store(rows, temp_dir)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame of known size that needs no Python workers to scan."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
