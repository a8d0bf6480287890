"""Typed, commented tables in the Spark catalog."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from snapshotlake.functions.dates import calendar_day
from snapshotlake.operators.counting import observe_count
from snapshotlake.schemas import LOAD_DAY
from snapshotlake.session import overridden
from snapshotlake.sources.storage import Storage

log = logging.getLogger(__name__)

_OWNERSHIP_PROPERTY = "snapshotlake.owned"


def create_namespace(spark: SparkSession, name: str, root: str, comment: str) -> None:
    """Create a namespace if it does not exist.

    Dropping a namespace also deletes its directory, so the location is set to a new, empty
    directory. This library's tables store their files elsewhere.
    """
    location = Storage(spark).absolute(f"{root}/_namespaces/{uuid.uuid4().hex}")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} COMMENT :comment LOCATION :folder"
        f" WITH PROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')",
        args={"comment": comment, "folder": location},
    )


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace and its tables. Raise if it was not created by this library."""
    if not spark.catalog.databaseExists(name):
        return
    details = dict(spark.sql(f"DESCRIBE NAMESPACE EXTENDED {name}").collect())
    if _OWNERSHIP_PROPERTY not in details.get("Properties", ""):
        raise PermissionError(f"namespace {name} was not created by this library")
    spark.sql(f"DROP NAMESPACE {name} CASCADE")


@dataclass(frozen=True)
class TableSpec:
    """The definition of a catalog table.

    ``bucket_by`` applies only when bucketing is enabled. ``dated_by`` names the timestamp column
    used when daily partitioning is enabled.
    """

    name: str
    schema: StructType
    comment: str
    column_comments: Mapping[str, str]
    key: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    dated_by: str | None = None


class CatalogTable:
    """An append-only Parquet table that is read and written through the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        prefix: str,
        buckets: int = 0,
        by_day: bool = False,
    ):
        self.spark = spark
        self.spec = spec
        self.name = prefix + spec.name
        self.path = f"{root}/{spec.name.replace('.', '/')}"
        self.buckets = buckets if spec.bucket_by else 0
        self.by_day = by_day and spec.dated_by is not None
        self._storage = Storage(spark)

    def create(self) -> None:
        """Create the table if it does not exist, picking up any files already at its path."""
        comments = self.spec.column_comments
        schema = StructType(
            [
                StructField(
                    field.name,
                    field.dataType,
                    metadata={"comment": comments[field.name]},
                )
                for field in self.spec.schema
            ]
        )
        layout = (
            f"PARTITIONED BY ({LOAD_DAY} DATE COMMENT 'Day of loading')"
            if self.by_day
            else ""
        )
        if self.buckets:
            cols = ", ".join(self.spec.bucket_by)
            layout += (
                f" CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {self.buckets} BUCKETS"
            )
        self._storage.make_folder(self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet {layout}"
            " COMMENT :comment LOCATION :path",
            args={
                "comment": self.spec.comment,
                "path": self._storage.absolute(self.path),
            },
        )
        if self.by_day and self._storage.names(self.path):
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table's declared columns."""
        return self.read_dated().drop(LOAD_DAY)

    def read_dated(self) -> DataFrame:
        """Read the table, including its ``LOAD_DAY`` partition column if it has one."""
        return self.spark.table(self.name)

    def read_settled(self) -> DataFrame:
        """Commit any leftover task output, then read the table. The caller must be the only writer.

        An interrupted append leaves files from its completed tasks, which the next append would
        commit along with its own. An empty append commits them first, so they are visible when
        the caller computes which rows are missing.
        """
        if self._storage.exists(f"{self.path}/_temporary"):
            self.append(self._nothing())
            self.create()
        return self.read()

    def read_stream(self, batch_bytes: int) -> DataFrame:
        """Stream appended rows in micro-batches of about ``batch_bytes``."""
        reader = self.spark.readStream.schema(self.spec.schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(self.path)

    def snapshot(self) -> DataFrame:
        """Return a point-in-time snapshot of the table that excludes later appends."""
        reader = self.spark.read.schema(self.spec.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_since(self, snapshot_df: DataFrame) -> DataFrame:
        """Read the table, flagging rows from files added after ``snapshot_df`` as ``is_new``."""
        file_col = col("_metadata.file_name").alias("file")
        old_files_df = snapshot_df.select(
            file_col, lit(False).alias("is_new")
        ).distinct()
        flagged_df = (
            self.snapshot().select("*", file_col).join(old_files_df, "file", "left")
        )
        return flagged_df.drop("file").fillna({"is_new": True})

    def size(self) -> int:
        """Return the table size in bytes, which increases with every append."""
        return self._storage.size(self.path)

    def profile(self) -> DataFrame:
        """Return one row per column with its position, key membership, row count and null count."""
        df = self.read()
        column_stats = [
            struct(
                lit(self.spec.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit(name in self.spec.key).alias("in_key"),
                expr("count(*) AS row_count"),
                expr(f"count(*) - count({name}) AS null_count"),
            )
            for position, name in enumerate(df.columns, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name, and return the number of rows written."""
        df = self._as_stored(df)
        if self.buckets:
            df = df.repartition(self.buckets, *self.spec.bucket_by)
        elif self.by_day:
            df = df.hint("rebalance", LOAD_DAY)
        observed = observe_count(df)
        sort_cols = (
            (LOAD_DAY, self.spec.key[0]) if self.by_day and not self.buckets else ()
        )
        output_df = (
            observed.rows.sortWithinPartitions(*sort_cols)
            if sort_cols
            else observed.rows
        )
        output_df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        log.info("appended %d rows to %s", observed.count, self.name)
        return observed.count

    def append_missing(self, df: DataFrame) -> int:
        """Append only the rows not already in the table. This also completes a partial load."""
        existing_df = self.read_settled()
        df = df.select(*existing_df.columns)
        return self.append(df if existing_df.isEmpty() else df.exceptAll(existing_df))

    def clear(self) -> None:
        """Delete all rows with an overwrite, as ``TRUNCATE`` is not allowed on external tables."""
        with overridden(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self._as_stored(self._nothing()).write.insertInto(self.name, overwrite=True)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.spec.schema.names)
        return (
            df.withColumn(LOAD_DAY, calendar_day(self.spec.dated_by))
            if self.by_day
            else df
        )

    def _nothing(self) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet()
