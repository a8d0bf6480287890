"""The raw zone: one JSON snapshot per dataset and day, under ``DATASET/raw/year=Y/month=M/day=D``.

Snapshots are stored as JSON Lines, split into files by size, because a single JSON array cannot be
written or read in parallel. The ``objects`` module reads snapshots that were landed as arrays.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    json_tuple,
    make_date,
    map_filter,
    to_variant_object,
)
from pyspark.sql.types import DataType, StructType

from snapshotlake import schemas
from snapshotlake.functions.keys import parse_key_date
from snapshotlake.operators.days import collect_distinct_days, filter_by_days
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.schemas import (
    BIGINT,
    CATALOG_DATASET,
    INT,
    STATS_DATASET,
    STRING,
    struct,
)
from snapshotlake.sources import objects
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.quarantine import Quarantine
from snapshotlake.sources.storage import Storage
from snapshotlake.sources.table import Table

_DATE_PARTS = struct(year=INT, month=INT, day=INT)
_CATALOG_LINE_SCHEMA = struct(
    record_no=BIGINT, page=INT, pos=INT, mal_id=BIGINT, **schemas.CATALOG_FIELDS
)
_STATS_FIELDS = ("record_no", "mal_id", "data")


class SnapshotNotFound(LookupError):
    """Raised when a dataset has no snapshot for a requested date."""

    def __init__(self, dataset: str, days: Sequence[date], hint: str = ""):
        super().__init__(
            f"{dataset} has no snapshot for {', '.join(map(str, days))}{hint}"
        )


def select_catalog_snapshots(
    snapshots_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Filter catalog snapshots to the given dates. Raise ``SnapshotNotFound`` if any is missing."""
    filtered_df = filter_by_days(snapshots_df, "snapshot_date", days)
    if missing_days := set(days) - set(
        collect_distinct_days(filtered_df, "snapshot_date")
    ):
        raise SnapshotNotFound(CATALOG_DATASET, sorted(missing_days))
    return filtered_df


class RawZone:
    """Stores landed snapshots, failed requests and rejected records under one root.

    Write methods take rows with a ``snapshot_date`` column. They overwrite the partitions for
    those dates and for the dates in ``days``, which count as landed even when empty. All other
    partitions are left unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def journal(self, run_id: str) -> StepJournal:
        """Return the journal of completed steps for a run."""
        return StepJournal(self.spark, f"{self.root}/runs/{run_id}")

    def load_time(self, run_id: str) -> time:
        """Return the UTC time of day when a run started loading, preserved across restarts."""
        now = datetime.now(UTC).time()
        return time.fromisoformat(self.journal(run_id).once("load-time", now.isoformat))

    def days(self, dataset: str) -> list[date]:
        """Return a dataset's sorted snapshot dates, using only its partition directory names."""
        partitions = self._table(dataset, struct(), "text").partitions()
        return sorted(date(*map(int, partition)) for partition in partitions)

    def write_catalog(
        self, records_df: DataFrame, days: Sequence[date] = (), regroup: bool = True
    ) -> int:
        """Write catalog records with all columns, including nulls, and return the row count."""
        return self._write(CATALOG_DATASET, records_df, "json", days, regroup)

    def write_statistics(
        self, documents_df: DataFrame, days: Sequence[date] = ()
    ) -> int:
        """Write each JSON object in ``body`` with its ``mal_id`` and ``record_no`` added.

        The fields are added by string concatenation to preserve the rest of the raw response.
        """
        single_line_expr = r"btrim(replace(replace(body, '\n', ''), '\r', ''), ' \t')"
        lines_df = documents_df.withColumn("body", expr(single_line_expr)).selectExpr(
            """concat(left(body, length(body) - 1), ',"mal_id":', mal_id,
                      ',"record_no":', record_no, '}') AS value""",
            "snapshot_date",
        )
        return self._write(STATS_DATASET, lines_df, "text", days)

    def read_catalog(self, days: Sequence[date]) -> DataFrame:
        """Read catalog records for the given dates without listing or reading other partitions."""
        return self._read(CATALOG_DATASET, _CATALOG_LINE_SCHEMA, "json", days)

    def read_served_catalog(self, days: Sequence[date]) -> DataFrame:
        """Like ``read_catalog``, but return all source fields in a variant ``record`` column."""
        lines_df = self._read(CATALOG_DATASET, struct(value=STRING), "text", days)
        df = with_parsed_json(lines_df, "line", "value", schemas.JSON_OBJECT)
        payload = map_filter(
            "line", lambda name, _: ~name.isin("record_no", "page", "pos")
        )
        record_no = col("line")["record_no"].cast("bigint").alias("record_no")
        return df.select(
            record_no, "snapshot_date", to_variant_object(payload).alias("record")
        )

    def open_catalog(self, key: str) -> tuple[date, DataFrame]:
        """Return the snapshot date and records at ``key``, a date partition or JSON array file."""
        day = parse_key_date(key)
        path = f"{self.root}/{key}"
        if not key.endswith(".json"):
            return day, self.read_catalog([day])
        if not Storage(self.spark).exists(path):
            raise SnapshotNotFound(CATALOG_DATASET, [day])
        raw_df = objects.read_objects(self.spark, [path])
        records_df = objects.records(
            objects.explode_objects(raw_df, CATALOG_DATASET, schemas.CATALOG_RECORD)
        )
        return day, records_df.withColumnRenamed("pos", "record_no")

    def read_served_statistics(self, days: Sequence[date]) -> DataFrame:
        """Like ``read_statistics``, but return ``data`` as a JSON string with all source fields."""
        lines_df = self._read(STATS_DATASET, struct(value=STRING), "text", days)
        fields = json_tuple("value", *_STATS_FIELDS).alias(*_STATS_FIELDS)
        return lines_df.select(fields, "snapshot_date").withColumns(
            {name: col(name).cast("bigint") for name in ("record_no", "mal_id")}
        )

    def read_statistics(
        self, days: Sequence[date], data_schema: DataType = schemas.STATS_DATA
    ) -> DataFrame:
        """Read ``record_no``, ``mal_id``, ``data`` and ``snapshot_date`` for the given dates."""
        lines_df = self._read(STATS_DATASET, struct(value=STRING), "text", days)
        schema = struct(record_no=BIGINT, mal_id=BIGINT, data=data_schema)
        return with_parsed_json(lines_df, "line", "value", schema).select(
            "line.*", "snapshot_date"
        )

    def _write(
        self,
        dataset: str,
        df: DataFrame,
        file_format: str,
        days: Sequence[date],
        regroup: bool = True,
    ) -> int:
        table = self._table(dataset, df.drop("snapshot_date").schema, file_format)
        output_df = df.withColumns(
            {p: expr(f"{p}(snapshot_date)") for p in _DATE_PARTS.names}
        )
        write_report = table.write(output_df, regroup=regroup)
        table.write_empty(set(map(_day_partition, days)) - write_report.partitions)
        return write_report.rows_written

    def _read(
        self, dataset: str, schema: StructType, file_format: str, days: Sequence[date]
    ) -> DataFrame:
        table = self._table(dataset, schema, file_format)
        if missing_days := [
            day for day in days if not table.holds(_day_partition(day))
        ]:
            raise SnapshotNotFound(dataset, missing_days)
        exists = Storage(self.spark).exists
        if json_array_days := [
            d
            for d in days
            if exists(f"{table.folder(_day_partition(d))}/{dataset}.json")
        ]:
            raise SnapshotNotFound(
                dataset, json_array_days, " as JSON Lines, only as a JSON array"
            )
        df = table.read(map(_day_partition, days))
        return df.withColumn("snapshot_date", make_date(*_DATE_PARTS.names)).drop(
            *_DATE_PARTS.names
        )

    def _table(self, dataset: str, line_schema: StructType, file_format: str) -> Table:
        schema = StructType([*line_schema, *_DATE_PARTS])
        path = f"{self.root}/{dataset}/raw"
        return Table(
            self.spark, path, schema, _DATE_PARTS.names, file_format=file_format
        )


def _day_partition(day: date) -> tuple[int, int, int]:
    return day.year, day.month, day.day
