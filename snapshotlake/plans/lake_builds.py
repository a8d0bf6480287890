"""Jobs that build the lake from landed objects, or from the API in a daily pipeline."""

from collections import Counter
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from snapshotlake.operators.days import collect_distinct_days
from snapshotlake.operators.flatten import flatten_json
from snapshotlake.plans.lake import (
    PARTITION,
    Lake,
    day_partitions,
    explode_scores,
    with_lake_metadata,
)
from snapshotlake.plans.landing import DEFAULT_FIELDS, IngestReport, ingest
from snapshotlake.schemas import (
    CATALOG_DATASET,
    CATALOG_RECORD,
    JSON_OBJECT,
    STATS_DATASET,
    VARIANT,
)
from snapshotlake.session import run_concurrently, overridden
from snapshotlake.sources.objects import (
    STATS_RECORD,
    UNTYPED_STATS_RECORD,
    dated_objects,
    filter_objects,
    records,
    explode_objects,
    get_unreadable_objects,
)
from snapshotlake.sources.raw_zone import RawZone
from snapshotlake.sources.scratch import materialize, materialized
from snapshotlake.sources.service import Service
from snapshotlake.sources.table import Table
from snapshotlake.sources.wide_table import NO_SHREDDING_CONF

DATASETS = (CATALOG_DATASET, STATS_DATASET)

# Lake quarantine categories for objects that are not JSON arrays.
UNREADABLE_OBJECTS = "unreadable_objects"
UNFLATTENED_OBJECTS = "unflattened_objects"


def run_daily_pipeline(
    service: Service,
    zone: RawZone,
    lake: Lake,
    days: Sequence[date],
    run_id: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> tuple[IngestReport, dict[str, int]]:
    """Ingest both snapshots and build the lake; return the ingest report and per-table row counts.

    Retrying with the same ``run_id`` resumes after the last completed stage, with the original days.
    """
    ingest_report = ingest(service, zone, days, run_id, fields=fields)
    build = partial(build_from_zone, zone, lake, ingest_report.days, datetime.now(UTC))
    return ingest_report, zone.journal(run_id).once("lake", build)


def build_from_zone(
    zone: RawZone, lake: Lake, days: Sequence[date], run_time: datetime
) -> dict[str, int]:
    """Build the lake for ``days`` with all raw zone fields and return per-table row counts."""
    with (
        overridden(lake.spark, NO_SHREDDING_CONF),
        materialized(zone.read_served_catalog(days)) as catalog,
        materialized(zone.read_statistics(days, VARIANT)) as documents,
    ):
        reports = lake.build_all_fields(catalog, documents, run_time, days)
    return {name: report.rows_written for name, report in reports.items()}


def build_with_schema_evolution(
    objects: DataFrame,
    lake: Lake,
    run_time: datetime,
    days: Sequence[date] | None = None,
) -> dict[str, int]:
    """Build the lake from JSON arrays one day at a time, adding columns for new fields.

    Each day reads only its own objects, and adding a field does not modify other date partitions.
    Returns the number of rows written per table.
    """
    days = _collect_snapshot_days(objects) if days is None else sorted(days)
    row_counts = Counter(dict.fromkeys(lake.tables, 0))
    # Overwrite mode replaces the whole table, so all days must be written in a single batch.
    for batch_days in [days] if lake.mode == "overwrite" else batched(days, 1):
        batch_objects = filter_objects(objects, DATASETS, batch_days)
        with (
            overridden(lake.spark, NO_SHREDDING_CONF),
            materialized(
                explode_objects(batch_objects, CATALOG_DATASET, VARIANT)
            ) as parsed_catalog,
            materialized(
                explode_objects(batch_objects, STATS_DATASET, UNTYPED_STATS_RECORD)
            ) as parsed_stats,
        ):
            is_object = col("record").try_cast(JSON_OBJECT).isNotNull()
            snapshots = parsed_catalog.where(is_object).drop("readable"), records(
                parsed_stats
            )
            reports, _ = run_concurrently(
                lake.spark,
                partial(
                    lake.build_all_fields,
                    *snapshots,
                    run_time,
                    batch_days,
                    ["object_key", "pos"],
                ),
                partial(
                    _quarantine_unreadable,
                    lake,
                    parsed_catalog,
                    parsed_stats,
                    batch_days,
                ),
            )
        row_counts.update(
            {name: report.rows_written for name, report in reports.items()}
        )
    return dict(row_counts)


def build_from_objects(
    objects: DataFrame,
    lake: Lake,
    run_time: datetime,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build the lake from JSON arrays in one pass, using the declared schemas.

    Processes all days unless ``days`` is given. Returns the ``rows_in``, ``rows_stored`` and
    distinct stored ``titles`` counts per table and partition. Each object is parsed only once, even
    if it feeds multiple tables.
    """
    if days is None:
        days = _collect_snapshot_days(objects)
    else:
        objects = filter_objects(objects, DATASETS, days)
    parsed_catalog, parsed_stats = run_concurrently(
        lake.spark,
        lambda: materialize(explode_objects(objects, CATALOG_DATASET, CATALOG_RECORD)),
        lambda: materialize(explode_objects(objects, STATS_DATASET, STATS_RECORD)),
    )
    catalog = records(parsed_catalog)
    documents = records(parsed_stats)
    run_concurrently(
        lake.spark,
        lambda: lake.build(
            catalog, documents, run_time, days, order=["object_key", "pos"]
        ),
        lambda: _quarantine_unreadable(lake, parsed_catalog, parsed_stats, days),
    )

    input_dfs = (
        with_lake_metadata(df, run_time)
        for df in (catalog, documents, explode_scores(documents))
    )
    reconciliation_dfs = (
        _build_reconciliation_rows(name, df, table.read(day_partitions(days)))
        for (name, table), df in zip(lake.tables.items(), input_dfs, strict=True)
    )
    return (
        reduce(DataFrame.union, reconciliation_dfs)
        .groupBy("table_name", PARTITION)
        .agg(
            count_if(~col("is_stored")).alias("rows_in"),
            count_if("is_stored").alias("rows_stored"),
            count_distinct("mal_id").alias("titles"),
        )
    )


def flatten_statistics(objects: DataFrame, lake: Lake, run_time: datetime) -> Table:
    """Overwrite the wide statistics table, with a column for every field found in ``data``.

    The histogram is excluded because it is stored in the vote table.
    """
    with (
        overridden(lake.spark, NO_SHREDDING_CONF),
        materialized(
            explode_objects(objects, STATS_DATASET, UNTYPED_STATS_RECORD)
        ) as parsed_stats,
    ):
        documents = with_lake_metadata(records(parsed_stats), run_time).drop(
            "snapshot_date"
        )
        flattened_df = flatten_json(documents, "data", drop=["scores"])
        return _write_wide_table(
            lake, STATS_DATASET, flattened_df, get_unreadable_objects(parsed_stats)
        )


def flatten_catalog(objects: DataFrame, lake: Lake, run_time: datetime) -> Table:
    """Overwrite the wide catalog table, with a column for every field found in any record."""
    with materialized(
        explode_objects(objects, CATALOG_DATASET, JSON_OBJECT)
    ) as parsed_catalog:
        entries = with_lake_metadata(
            parsed_catalog.where("record IS NOT NULL"), run_time
        )
        flattened_df = flatten_json(entries.drop("snapshot_date", "readable"), "record")
        return _write_wide_table(
            lake, CATALOG_DATASET, flattened_df, get_unreadable_objects(parsed_catalog)
        )


def _quarantine_unreadable(
    lake: Lake, listed: DataFrame, measured: DataFrame, days: Sequence[date]
) -> None:
    unreadable_df = get_unreadable_objects(listed).union(
        get_unreadable_objects(measured)
    )
    lake.quarantine.put_days(UNREADABLE_OBJECTS, unreadable_df, "snapshot_date", days)


def _collect_snapshot_days(objects: DataFrame) -> list[date]:
    return collect_distinct_days(
        dated_objects(objects).where(col("dataset").isin(*DATASETS)), "snapshot_date"
    )


def _write_wide_table(
    lake: Lake, dataset: str, flattened_df: DataFrame, unreadable_df: DataFrame
) -> Table:
    table = Table(
        lake.spark, f"{lake.root}/{dataset}/wide", flattened_df.schema, [PARTITION]
    )
    with overridden(lake.spark, NO_SHREDDING_CONF):
        run_concurrently(
            lake.spark,
            lambda: table.write(flattened_df, "overwrite", regroup=False),
            lambda: lake.quarantine.put(UNFLATTENED_OBJECTS, unreadable_df, dataset),
        )
    return table


def _build_reconciliation_rows(
    table_name: str, input_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Union input and stored rows, flagged by ``is_stored``. Only stored rows keep their ID."""
    combined_df = stored_df.selectExpr(PARTITION, "mal_id", "true AS is_stored").union(
        input_df.selectExpr(PARTITION, "NULL", "false")
    )
    return combined_df.withColumn("table_name", lit(table_name))
