"""Store snapshots in the data lake as three flat Parquet tables, partitioned by day."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, try_variant_get
from pyspark.sql.types import StructType

from snapshotlake import schemas
from snapshotlake.functions.dates import epoch_millis
from snapshotlake.functions.json_values import cast_variant
from snapshotlake.functions.keys import partition_path, format_partition_path
from snapshotlake.operators.flatten import unpivot_fields
from snapshotlake.operators.picks import last_per_key
from snapshotlake.session import run_concurrently, overridden, with_settings
from snapshotlake.sources.catalog import create_namespace
from snapshotlake.sources.quarantine import Quarantine
from snapshotlake.sources.table import MERGED_ROWS, WriteReport
from snapshotlake.sources.wide_table import NO_SHREDDING_CONF, WideTable

log = logging.getLogger(__name__)

PARTITION = "partition_path"

_METADATA_COLUMNS = ("mal_id", "update_time", PARTITION)

# Maximum concurrent file writers per task, one per day. Up to this limit, tasks skip sorting by day.
_OPEN_DAYS = 32

# Lake quarantine category for catalog records with no ID.
RECORDS_WITHOUT_ID = "records_without_id"

_TABLE_COMMENTS = {
    "all_anime": "The catalog record of each title on each day",
    "anime_stats": "The audience counters of every fetched statistics document",
    "anime_scores": "The vote buckets of every fetched statistics document",
}


def with_lake_metadata(snapshots: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run's ``update_time`` and a partition column derived from ``snapshot_date``."""
    update_time = lit(epoch_millis(run_time)).cast("bigint")
    return snapshots.withColumns(
        {"update_time": update_time, PARTITION: partition_path("snapshot_date")}
    )


def deduplicate_titles(
    catalog: DataFrame, order: Sequence[str] = ("record_no",)
) -> DataFrame:
    """Return the last record per non-null ID and day, with its source record count."""
    valid_df = catalog.where("mal_id IS NOT NULL")
    aggregations = {MERGED_ROWS: count("*")}
    return last_per_key(valid_df, ["mal_id", "snapshot_date"], order, **aggregations)


def flatten_counters(documents: DataFrame) -> DataFrame:
    """Replace the ``data`` struct with its six counter columns."""
    return documents.select("*", *(f"data.{name}" for name in schemas.COUNTERS)).drop(
        "data"
    )


def explode_scores(documents: DataFrame) -> DataFrame:
    """Return one row per non-null histogram bucket, replacing ``data`` with the bucket's fields."""
    buckets = documents.withColumn("bucket", explode("data.scores"))
    return (
        buckets.where("bucket IS NOT NULL")
        .select("*", "bucket.*")
        .drop("data", "bucket")
    )


class Lake:
    """The three lake tables under one root path.

    By default, writes are idempotent: they overwrite only the date partitions present in the input
    or listed in ``days``. Setting ``mode`` to ``overwrite`` replaces the whole table. ``append``
    keeps existing rows, except that titles are upserted by ID and day.

    ``run_time`` is stored on every row as ``update_time``. The counter and vote tables hold most of
    the data and are written without a sort or shuffle for up to a month of ``days``. ``build``
    writes the declared schema, and ``build_all_fields`` also adds a column for every undeclared
    field it finds.
    """

    def __init__(
        self, spark: SparkSession, root: str, mode: str = "overwrite_partitions"
    ):
        def make_table(
            folder: str, schema: StructType, sort_by: Sequence[str] = ()
        ) -> WideTable:
            fields = [name for name in schema.names if name not in _METADATA_COLUMNS]
            return WideTable(
                spark, f"{root}/{folder}", schema, [PARTITION], fields, sort_by
            )

        self.spark = spark
        self.root = root
        self.mode = mode
        self.titles = make_table(
            "all_anime/processed", schemas.LAKE_TITLES, sort_by=["mal_id"]
        )
        self.counters = make_table("anime_stats/processed/stats", schemas.LAKE_COUNTERS)
        self.scores = make_table("anime_stats/processed/scores", schemas.LAKE_SCORES)
        self.tables = dict(
            zip(_TABLE_COMMENTS, (self.titles, self.counters, self.scores), strict=True)
        )
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def register(self, namespace: str) -> "Lake":
        """Register the SQL tables ``all_anime``, ``anime_stats`` and ``anime_scores``."""
        create_namespace(
            self.spark, namespace, self.root, "Daily snapshots as flat tables"
        )
        for name, table in self.tables.items():
            table.register(f"{namespace}.{name}", _TABLE_COMMENTS[name])
        return self

    def build(
        self,
        catalog: DataFrame,
        documents: DataFrame,
        run_time: datetime,
        days: Sequence[date] = (),
        order: Sequence[str] = ("record_no",),
    ) -> dict[str, WriteReport]:
        """Write all three tables and return a report for each. Raise if any write fails."""
        reports = run_concurrently(
            self.spark,
            lambda: self.write_titles(catalog, run_time, days, order),
            lambda: self.write_counters(documents, run_time, days),
            lambda: self.write_scores(documents, run_time, days),
        )
        log.info("all three lake tables under %s were written", self.root)
        return dict(zip(self.tables, reports, strict=True))

    def build_all_fields(
        self,
        catalog: DataFrame,
        documents: DataFrame,
        run_time: datetime,
        days: Sequence[date] = (),
        order: Sequence[str] = ("record_no",),
    ) -> dict[str, WriteReport]:
        """Like ``build``, but infer fields from catalog ``record`` and document ``data`` variants.

        Both inputs are scanned once per nesting level, so they should be materialized first.
        """
        mal_id = cast_variant(
            try_variant_get("record", "$.mal_id", "variant"), schemas.BIGINT
        )
        catalog = catalog.withColumn("mal_id", mal_id)
        histogram = try_variant_get("data", "$.scores", "array<variant>")
        buckets = documents.select(
            "mal_id", "snapshot_date", explode(histogram).alias("data")
        )
        buckets = buckets.where(col("data").try_cast(schemas.JSON_OBJECT).isNotNull())

        def flatten_variant(
            table: WideTable, df: DataFrame, variant_column: str, *drop_fields: str
        ) -> DataFrame:
            count_columns = [MERGED_ROWS] if MERGED_ROWS in df.columns else []
            df = with_lake_metadata(df, run_time).select(
                *_METADATA_COLUMNS, *count_columns, variant_column
            )
            return table.flattened(df, variant_column, drop_fields)

        def write_titles() -> WriteReport:
            df = flatten_variant(
                self.titles, deduplicate_titles(catalog, order), "record", "mal_id"
            )
            return self._store_titles(df, catalog, days)

        def write_statistics(
            table: WideTable, df: DataFrame, *drop_fields: str
        ) -> WriteReport:
            return self._store_unsorted(
                table, flatten_variant(table, df, "data", *drop_fields), days
            )

        with overridden(self.spark, NO_SHREDDING_CONF):
            reports = run_concurrently(
                self.spark,
                write_titles,
                lambda: write_statistics(self.counters, documents, "scores"),
                lambda: write_statistics(self.scores, buckets),
            )
        return dict(zip(self.tables, reports, strict=True))

    def read_values(self) -> DataFrame:
        """Unpivot all tables to one row per field value, with ``table_name``, partition and ID."""
        keys = [PARTITION, "mal_id"]
        unpivoted_dfs = (
            unpivot_fields(table.read(), table.fields, keys).withColumn(
                "table_name", lit(name)
            )
            for name, table in self.tables.items()
        )
        return reduce(DataFrame.union, unpivoted_dfs).selectExpr(
            "table_name", "* EXCEPT (table_name)"
        )

    def write_titles(
        self,
        catalog: DataFrame,
        run_time: datetime,
        days: Sequence[date] = (),
        order: Sequence[str] = ("record_no",),
    ) -> WriteReport:
        """Write the last record by ``order`` per ID and day; quarantine records with no ID."""
        return self._store_titles(
            with_lake_metadata(deduplicate_titles(catalog, order), run_time),
            catalog,
            days,
        )

    def write_counters(
        self, documents: DataFrame, run_time: datetime, days: Sequence[date] = ()
    ) -> WriteReport:
        """Write the counters of every document, including duplicates."""
        df = flatten_counters(with_lake_metadata(documents, run_time))
        return self._store_unsorted(self.counters, df, days)

    def write_scores(
        self, documents: DataFrame, run_time: datetime, days: Sequence[date] = ()
    ) -> WriteReport:
        """Write the vote buckets of every document, including duplicates."""
        df = explode_scores(with_lake_metadata(documents, run_time))
        return self._store_unsorted(self.scores, df, days)

    def compact(self, days: Sequence[date]) -> None:
        """Compact the small files left by streaming micro-batches in the given date partitions."""
        tasks = (
            partial(table.compact, day_partitions(days))
            for table in self.tables.values()
        )
        with overridden(self.spark, NO_SHREDDING_CONF):
            run_concurrently(self.spark, *tasks)

    def _store_unsorted(
        self, table: WideTable, df: DataFrame, days: Sequence[date]
    ) -> WriteReport:
        """Write rows without sorting, repartitioning first for ``_OPEN_DAYS`` or more days."""
        df = with_settings(
            df, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_DAYS)}
        )
        return table.write(
            df, self.mode, day_partitions(days), regroup=len(days) >= _OPEN_DAYS
        )

    def _store_titles(
        self, df: DataFrame, catalog: DataFrame, days: Sequence[date]
    ) -> WriteReport:
        if self.mode == "append":
            write = partial(self.titles.upsert, df, ["mal_id"])
        else:
            write = partial(self.titles.write, df, self.mode, day_partitions(days))
        report, rejected_count = run_concurrently(
            self.spark, write, lambda: self._quarantine_unidentified(catalog, days)
        )
        return replace(report, rows_in=report.rows_in + rejected_count)

    def _quarantine_unidentified(self, catalog: DataFrame, days: Sequence[date]) -> int:
        rejected_df = catalog.where("mal_id IS NULL").withColumn("reason", lit("no id"))
        return self.quarantine.put_days(
            RECORDS_WITHOUT_ID, rejected_df, "snapshot_date", days
        )


def day_partitions(days: Sequence[date]) -> list[tuple[str]]:
    """Return the lake partition values for the given days."""
    return [(format_partition_path(day),) for day in days]
