"""Queries that read raw snapshot objects and build the lake tables."""

from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, to_json
from pyspark.sql.types import ArrayType

from snapshotlake import schemas
from snapshotlake.analytics.audits import detect_schema_drift
from snapshotlake.functions.columns import quote_identifier
from snapshotlake.functions.dates import epoch_millis
from snapshotlake.operators.changes import classify_upsert_actions
from snapshotlake.operators.days import collect_distinct_days
from snapshotlake.operators.flatten import conform_to_schema
from snapshotlake.plans.archive import Archive
from snapshotlake.plans.lake import PARTITION, Lake, with_lake_metadata
from snapshotlake.plans.lake_builds import (
    UNREADABLE_OBJECTS,
    build_from_objects,
    run_daily_pipeline,
    build_with_schema_evolution,
    flatten_catalog,
    flatten_statistics,
)
from snapshotlake.queries.common import RUN_TIME, unique_sql_name
from snapshotlake.schemas import BIGINT, INT, STRING, struct
from snapshotlake.session import run_concurrently
from snapshotlake.sources.inputs import load, load_spread
from snapshotlake.sources.objects import (
    dated_objects,
    records,
    explode_objects,
    get_unreadable_objects,
)
from snapshotlake.sources.raw_zone import RawZone
from snapshotlake.sources.scratch import materialize, output_folder
from snapshotlake.sources.service import ReplayService
from snapshotlake.sources.table import SAVE_MODES

# Columns of the wide statistics table that downstream consumers depend on.
_WIDE_STATISTICS = struct(
    object_key=STRING,
    pos=INT,
    mal_id=BIGINT,
    **schemas.LANDED_COUNTERS,
    rewatch_total=BIGINT,
    rewatch_recent_week=BIGINT,
    rewatch_recent_source=STRING,
    flags=ArrayType(BIGINT),
)


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalog arrays into typed records and quarantine unreadable objects."""
    objects = load_spread(spark, data_dir, "snapshot_files")
    exploded = materialize(
        explode_objects(objects, schemas.CATALOG_DATASET, schemas.CATALOG_RECORD)
    )
    _create_lake(spark).quarantine.put_days(
        UNREADABLE_OBJECTS, get_unreadable_objects(exploded), "snapshot_date"
    )
    return records(exploded)


def infer_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type in the raw records, with the dates first and last seen."""
    return detect_schema_drift(load_spread(spark, data_dir, "snapshot_files"))


def flatten_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten statistics with schema drift into a wide table and return the expected columns."""
    objects = load_spread(spark, data_dir, "snapshot_files")
    return conform_to_schema(
        flatten_statistics(objects, _create_lake(spark), RUN_TIME).read(),
        _WIDE_STATISTICS,
    )


def flatten_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write catalog records with an inferred schema and read all fields back.

    Fields of mixed or unknown type are returned as JSON strings.
    """
    objects = load_spread(spark, data_dir, "snapshot_files")
    flattened = flatten_catalog(objects, _create_lake(spark), RUN_TIME).read()
    variant_columns = [
        field.name for field in flattened.schema if field.dataType == schemas.VARIANT
    ]
    return flattened.withColumns(
        {name: to_json(col(quote_identifier(name))) for name in variant_columns}
    )


def evolve_lake_schema(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Build the lake day by day with schema evolution and return all stored values."""
    lake = _create_registered_lake(spark)
    objects = load_spread(spark, data_dir, "snapshot_files")
    build_with_schema_evolution(objects, lake, datetime.now(UTC), day and [day])
    return lake.read_values()


def compact_raw_archive(
    spark: SparkSession, data_dir: str, prefixes: Mapping[str, str] | None = None
) -> DataFrame:
    """Compact the raw objects into one snapshot per dataset and day, and read the records back.

    If ``prefixes`` is omitted, each dataset is written to ``DATASET/compact``.
    """
    if prefixes is None:
        datasets = (
            dated_objects(load(spark, data_dir, "snapshot_files"))
            .select("dataset")
            .distinct()
        )
        prefixes = {dataset: f"{dataset}/compact" for (dataset,) in datasets.collect()}
    archive = Archive(spark, output_folder(spark, "archive"), prefixes)
    archive.republish(load_spread(spark, data_dir, "snapshot_files"), "all")
    return archive.read()


def build_lake(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Build the three lake tables from raw objects for one or all days, and return row counts."""
    objects = load_spread(spark, data_dir, "snapshot_files")
    return build_from_objects(
        objects, _create_registered_lake(spark), datetime.now(UTC), day and [day]
    )


def lake_catalog_table(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the lake's ``all_anime`` table, one row per title and day, and read it back."""
    lake = _create_registered_lake(spark)
    lake.write_titles(load(spark, data_dir, "catalog_snapshots"), run_time)
    return lake.titles.read()


def lake_counters_table(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the lake's ``anime_stats`` table, one row per document, and read it back."""
    lake = _create_registered_lake(spark)
    lake.write_counters(load(spark, data_dir, "stats_snapshots"), run_time)
    return lake.counters.read()


def lake_scores_table(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the lake's ``anime_scores`` table, one row per vote bucket, and read it back."""
    lake = _create_registered_lake(spark)
    days = collect_distinct_days(
        load(spark, data_dir, "stats_snapshots"), "snapshot_date"
    )
    documents = load_spread(spark, data_dir, "stats_snapshots", by="snapshot_date")
    lake.write_scores(documents, run_time, days)
    return lake.scores.read()


def lake_upsert_titles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert catalog snapshots into the lake table and return each row with its upsert action."""
    existing = load(spark, data_dir, "lake_titles")
    catalog = load(spark, data_dir, "catalog_snapshots")
    lake = Lake(spark, output_folder(spark, "lake"), mode="append")
    existing_partitions = lake.titles.write(existing, regroup=False).partitions
    new_partitions = (
        lake.write_titles(catalog, run_time).partitions - existing_partitions
    )

    keys = ["mal_id", PARTITION]
    in_existing_partition = col(PARTITION).isin(
        [path for (path,) in existing_partitions]
    )
    actions = classify_upsert_actions(
        existing,
        with_lake_metadata(catalog, run_time).where(in_existing_partition),
        keys,
    )
    inserted = lake.titles.read(new_partitions).withColumn("action", lit("inserted"))
    return inserted.unionByName(
        lake.titles.read(existing_partitions).join(actions, keys)
    )


def lake_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots to the existing lake table in each save mode and count old and new rows."""
    existing = load(spark, data_dir, "lake_titles")
    catalog = load(spark, data_dir, "catalog_snapshots")
    now = datetime.now(UTC)
    incoming = with_lake_metadata(catalog.where("mal_id IS NOT NULL"), now)
    is_new = col("update_time") == epoch_millis(now)

    def write_with_mode(mode: str) -> DataFrame:
        table = _create_lake(spark).titles
        table.write(existing, regroup=False)
        table.write(incoming, mode, regroup=False)
        return table.read().withColumn("mode", lit(mode))

    results = run_concurrently(
        spark, *(partial(write_with_mode, mode) for mode in SAVE_MODES)
    )
    return (
        reduce(DataFrame.union, results)
        .groupBy("mode", PARTITION)
        .agg(
            count_if(~is_new).alias("old_rows"),
            count_if(is_new).alias("new_rows"),
            count_distinct("mal_id").alias("titles"),
        )
    )


def responses_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on logged responses and count lake rows per catalog title and day."""
    service = ReplayService(
        load(spark, data_dir, "catalog_responses"),
        load(spark, data_dir, "stats_responses"),
    )
    lake = _create_registered_lake(spark)
    days = collect_distinct_days(service.catalog_log, "run_date")
    run_daily_pipeline(service, RawZone(spark, lake.root), lake, days, "replay")

    join_keys = [PARTITION, "mal_id"]
    result = lake.titles.read().select(*join_keys, "title")
    for count_column, table in {
        "counter_rows": lake.counters,
        "score_rows": lake.scores,
    }.items():
        counts = table.read().groupBy(join_keys).agg(count("*").alias(count_column))
        result = result.join(counts, join_keys, "left").fillna({count_column: 0})
    return result


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, output_folder(spark, "lake"))


def _create_registered_lake(spark: SparkSession) -> Lake:
    lake = _create_lake(spark)
    return lake.register(unique_sql_name(lake.root))
