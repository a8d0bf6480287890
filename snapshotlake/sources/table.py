"""A partitioned, file-based table with retry-safe writes. Concurrent writers are not supported."""

import logging
import re
import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from snapshotlake.functions.columns import quote_identifier
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.storage import Storage

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "overwrite_partitions")

MERGED_ROWS = "_merged_rows"
"""Optional column in a DataFrame being written: the number of input rows merged into each row."""

Partition = tuple
"""The values of a table's partition columns, in order."""

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class WriteReport:
    """Row counts and partitions of a successful write. A failed write raises instead."""

    rows_in: int
    rows_written: int
    partitions: frozenset[Partition]


class Table:
    """A table stored under ``path`` with a single schema and Hive-style partition directories.

    Rows are rebalanced by the partition columns before writing, which splits large partitions
    across tasks and coalesces small ones into fewer files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.file_format = file_format
        self.name: str | None = None
        self._storage = Storage(spark)

    def folder(self, partition: Partition) -> str:
        """Return a partition's directory path."""
        return f"{self.path}/{self._subfolder(partition)}"

    def holds(self, partition: Partition) -> bool:
        """Return whether a partition exists, even if it is empty."""
        return self._storage.exists(self.folder(partition))

    def size(self) -> int:
        """Return the table's size in bytes."""
        return self._storage.size(self.path) if self._storage.exists(self.path) else 0

    def partitions(self) -> list[Partition]:
        """List the existing partitions, with their values as strings."""
        return [
            tuple(unquote(segment.partition("=")[2]) for segment in subdir.split("/"))
            for subdir in self._subfolders()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        Missing partitions are treated as empty.
        """
        paths = [self.path] if partitions is None else map(self.folder, set(partitions))
        return self._scan(self.path, paths)

    def write(
        self,
        df: DataFrame,
        mode: str = "overwrite_partitions",
        covering: Iterable[Partition] = (),
        regroup: bool = True,
    ) -> WriteReport:
        """Write a DataFrame without deduplicating or merging by key.

        ``append`` keeps all existing rows. ``overwrite_partitions`` replaces the partitions that
        receive rows, and truncates those in ``covering`` that receive none. ``overwrite`` replaces
        the whole table. Existing rows stay readable until all new rows have been computed.

        Set ``regroup=False`` to skip the shuffle when rows come directly from a scan by date.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
        self._finish_stopped_upserts()
        report = self._save(df, self.path, regroup, append=mode == "append")
        if mode != "append":
            to_replace = (
                self.partitions()
                if mode == "overwrite"
                else filter(self.holds, covering)
            )
            written_dirs = set(map(self._subfolder, report.partitions))
            self.write_empty(
                p for p in to_replace if self._subfolder(p) not in written_dirs
            )
        self._announce(report.partitions)
        log.info(
            "wrote %s: %d rows in, %d written",
            self.path,
            report.rows_in,
            report.rows_written,
        )
        return report

    def write_empty(self, partitions: Iterable[Partition]) -> None:
        """Write the given partitions as empty, replacing any existing rows."""
        for partition in partitions:
            empty_df = self.read([]).drop(*self.partition_by)
            empty_df.write.save(self.folder(partition), self.file_format, "overwrite")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> WriteReport:
        """Insert rows, replacing existing rows with the same keys in the same partition.

        Incoming rows are staged first, and new partitions are moved directly into the table. For
        existing partitions, the retained rows are also staged before anything is overwritten, so
        an interruption loses no data: the next write completes the swap. Partitions that receive
        no rows are left unchanged.
        """
        self._finish_stopped_upserts()
        with self._storage.work_folder(
            f"{self.path}/_upserts", keep_on_error=True
        ) as staging_dir:
            incoming_dir = f"{staging_dir}/incoming"
            report = self._save(df, incoming_dir)
            existing = set(filter(self.holds, report.partitions))
            for subdir in map(self._subfolder, report.partitions - existing):
                self._storage.move(f"{incoming_dir}/{subdir}", f"{self.path}/{subdir}")
            if existing:
                join_keys = list(dict.fromkeys([*keys, *self.partition_by]))
                self._rewrite(
                    self.read(existing).join(
                        self._scan(incoming_dir), join_keys, "left_anti"
                    ),
                    staging_dir,
                )
        self._announce(report.partitions)
        log.info("upserted %d rows into %s", report.rows_written, self.path)
        return report

    def compact(self, partitions: Iterable[Partition]) -> None:
        """Compact the small files left by appends, with the same recovery guarantee as ``upsert``."""
        self._finish_stopped_upserts()
        with self._storage.work_folder(
            f"{self.path}/_upserts", keep_on_error=True
        ) as staging_dir:
            self._rewrite(self.read(partitions), staging_dir)
        self._announce([])

    def append_once(
        self, df: DataFrame, batch_col: str, batch_id: str | int
    ) -> list[Partition]:
        """Append a batch exactly once, even if the call is interrupted and retried.

        Every row is tagged in ``batch_col`` with ``batch_id``, which must be unique to the batch.
        A retry uses it to find the rows already written. Returns the batch's partitions, with
        their values as strings.
        """
        journal = StepJournal(self.spark, f"{self.path}/_appends")
        batch_df = df.withColumn(
            batch_col, lit(batch_id).cast(self.schema[batch_col].dataType)
        )
        columns = [
            quote_identifier(name)
            for name in self.schema.names
            if name in batch_df.columns
        ]

        def append_batch() -> list[list[str]]:
            if journal.resumes(str(batch_id)):
                partitions = batch_df.select(*self.partition_by).distinct().collect()
                existing_df = self.read(partitions).where(col(batch_col) == batch_id)
                self.write(
                    batch_df.select(columns).exceptAll(existing_df.select(columns)),
                    "append",
                )
                self._announce(partitions)
            else:
                partitions = self.write(batch_df, "append").partitions
            return [list(map(str, values)) for values in partitions]

        return list(map(tuple, journal.once(str(batch_id), append_batch)))

    def register(self, name: str, comment: str) -> None:
        """Register the table in the Spark catalog, including existing and future partitions."""
        self._storage.make_folder(self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING {self.file_format}"
            f" PARTITIONED BY ({', '.join(self.partition_by)}) COMMENT :comment LOCATION :path",
            args={"comment": comment, "path": self._storage.absolute(self.path)},
        )
        self.name = name
        if self._subfolders():
            self.spark.catalog.recoverPartitions(name)

    @property
    def _columns(self) -> list[str]:
        return [quote_identifier(name) for name in self.schema.names]

    def _scan(self, root: str, paths: Iterable[str] | None = None) -> DataFrame:
        existing_paths = sorted(
            filter(self._storage.exists, [root] if paths is None else paths)
        )
        reader = self.spark.read.schema(self.schema)
        if not existing_paths:
            return reader.parquet()
        return reader.load(existing_paths, self.file_format, basePath=root).selectExpr(
            *self._columns
        )

    def _save(
        self, df: DataFrame, path: str, regroup: bool = True, append: bool = False
    ) -> WriteReport:
        """Write a DataFrame and collect its write metrics in a single Spark action."""
        observation = Observation()
        output_df = df.hint("rebalance", *self.partition_by) if regroup else df
        output_df = output_df.observe(observation, *self._metrics(df)).selectExpr(
            *self._columns
        )
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        writer = output_df.write.partitionBy(*self.partition_by).format(
            self.file_format
        )
        writer = writer.options(
            partitionOverwriteMode="dynamic", ignoreNullFields="false"
        )
        if append:
            # Use a unique attempt ID to avoid committing files left behind by a killed append.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
        writer.mode("append" if append else "overwrite").save(path)
        metrics = observation.get
        partitions = frozenset(map(tuple, metrics["partitions"]))
        return WriteReport(metrics["rows_in"], metrics["rows_written"], partitions)

    def _metrics(self, df: DataFrame) -> list[Column]:
        weight = MERGED_ROWS if MERGED_ROWS in df.columns else "1"
        return [
            expr(f"coalesce(sum({weight}), 0) AS rows_in"),
            expr("count(*) AS rows_written"),
            collect_set(struct(*self.partition_by)).alias("partitions"),
        ]

    def _rewrite(self, retained_df: DataFrame, staging_dir: str) -> None:
        """Overwrite partitions with ``retained_df`` plus any incoming rows in ``staging_dir``."""
        retained_df.write.parquet(f"{staging_dir}/kept")
        self._storage.write_marker(f"{staging_dir}/_complete")
        self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: str) -> None:
        retained_df = self.spark.read.schema(self.schema).parquet(f"{staging_dir}/kept")
        self._save(self._scan(f"{staging_dir}/incoming").union(retained_df), self.path)
        self._storage.write_marker(f"{staging_dir}/_applied")

    def _finish_stopped_upserts(self) -> None:
        for name in self._storage.names(f"{self.path}/_upserts"):
            staging_dir = f"{self.path}/_upserts/{name}"
            markers = self._storage.names(staging_dir)
            if "_complete" in markers and "_applied" not in markers:
                log.warning("finishing a stopped upsert into %s", self.path)
                self._swap_in(staging_dir)

    def _announce(self, partitions: Collection[Partition]) -> None:
        if not self.name:
            return
        if partitions:
            spec = (
                "PARTITION ("
                + ", ".join(f"{column} = ?" for column in self.partition_by)
                + ")"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join([spec] * len(partitions))}",
                args=[str(value) for partition in partitions for value in partition],
            )
        self.spark.catalog.refreshTable(self.name)

    def _subfolder(self, partition: Partition) -> str:
        escape = partial(
            _PARTITION_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}"
        )
        pairs = zip(self.partition_by, partition, strict=True)
        return "/".join(f"{column}={escape(str(value))}" for column, value in pairs)

    def _subfolders(self) -> list[str]:
        subdirs = [""]
        for column in self.partition_by:
            subdirs = [
                f"{parent}{name}/"
                for parent in subdirs
                for name in self._storage.names(f"{self.path}/{parent}")
                if name.startswith(f"{column}=")
            ]
        return [subdir.rstrip("/") for subdir in subdirs]
