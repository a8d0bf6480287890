"""The command line: one command per job. Each prints a line of JSON that says what it did."""

import json
import logging
import uuid
from argparse import REMAINDER, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from snapshotlake import queries
from snapshotlake.config import Config, ConfigError
from snapshotlake.operators.days import filter_by_day_range
from snapshotlake.operators.rules import ConstraintViolation
from snapshotlake.plans import atomic_loads, lake_builds, landing, staging
from snapshotlake.plans.sampling import parse_sample_size
from snapshotlake.schemas import STATS_DATASET
from snapshotlake.session import build_session
from snapshotlake.sources.objects import scan_objects, stream_objects
from snapshotlake.sources.raw_zone import SnapshotNotFound
from snapshotlake.sources.retries import ServiceUnavailable
from snapshotlake.streaming import lake_feeds, promotion, runner

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Config, Namespace], dict]

# Failures that an operator can act on without a stack trace.
_EXPECTED_ERRORS = (
    ConfigError,
    ConstraintViolation,
    ServiceUnavailable,
    SnapshotNotFound,
)


def ingest(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Land the catalog, then statistics for every title that it lists."""
    service = config.service(spark, args.run_id)
    pages = parse_sample_size(args.trial)
    zone = config.zone(spark)
    return asdict(
        landing.ingest(service, zone, args.days, args.run_id, pages, config.fields)
    )


def land_catalog(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Land the catalog alone."""
    service = config.service(spark, args.run_id)
    pages = parse_sample_size(args.trial)
    records = landing.land_catalog(
        service, config.zone(spark), args.days, pages, config.fields
    )
    return {"days": args.days, "records": records}


def land_stats(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Land statistics for the titles of one catalog snapshot."""
    zone = config.zone(spark)
    day, catalog = zone.open_catalog(args.snapshot)
    if (count := parse_sample_size(args.trial)) is not None:
        catalog = landing.limit_records_per_day(catalog, count)
    documents = landing.land_statistics(
        config.service(spark, args.run_id), zone, catalog, [day]
    )
    return {"days": [day], "documents": documents}


def build_lake(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Build the three lake tables from landed snapshots, with every field that they have."""
    lake, now = config.lake(spark), datetime.now(UTC)
    if not args.from_arrays:
        return lake_builds.build_from_zone(config.zone(spark), lake, args.days, now)
    objects = _read_landed_arrays(spark, args.from_arrays, args.days)
    return lake_builds.build_with_schema_evolution(objects, lake, now, args.days)


def compact_archive(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Republish a store's many small JSON arrays as one snapshot per dataset and day."""
    return config.archive(spark).republish(
        _read_landed_arrays(spark, args.store, args.days), args.run_id
    )


def compact_lake(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Merge the small files that watch-arrays leaves in the lake."""
    config.lake(spark).compact(args.days)
    return {"days": args.days}


def init_warehouse(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Create the warehouse's namespaces and tables, and check the keys of what they hold."""
    warehouse = config.warehouse(spark)
    if args.reset:
        warehouse.reset()
    warehouse.check_keys()
    return {
        "tables": [table.name for table in (*warehouse.tables, warehouse.report.table)]
    }


def load_warehouse(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Stage landed snapshots, promote everything staged, refresh the report and clear staging."""
    warehouse = config.warehouse(spark)
    staging.stage_from_zone(
        warehouse, config.zone(spark), args.days, args.run_id, args.strict
    )
    return warehouse.load()


def apply_load(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Stage and promote one load of staging rows, whole or not at all."""
    rows = spark.read.parquet(args.rows)
    return atomic_loads.apply_load(
        config.warehouse(spark), args.kind, rows, args.run_id
    )


def clear_staging(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Empty the catalog's staging table, or the one for statistics, and touch nothing else."""
    table = config.warehouse(spark).staging_tables[atomic_loads.KINDS.index(args.kind)]
    table.clear()
    return {"cleared": table.name}


def daily(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Run the whole chain: ingest, the lake, then the warehouse and its report."""
    zone = config.zone(spark)
    warehouse = config.warehouse(spark)
    landed, lake_rows = lake_builds.run_daily_pipeline(
        config.service(spark, args.run_id),
        zone,
        config.lake(spark),
        args.days,
        args.run_id,
        config.fields,
    )
    staging.stage_from_zone(warehouse, zone, landed.days, args.run_id)
    return {**asdict(landed), "lake": lake_rows, "warehouse": warehouse.load()}


def refresh_report(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Rebuild the stored report and the copies that serve lookups."""
    return {"report": config.warehouse(spark).refresh_report()}


def lookup(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Write the report rows of one id or one title, as the stored report has them."""
    warehouse = config.warehouse(spark)
    if args.title is None:
        rows = warehouse.by_id.get(args.id)
    else:
        rows = warehouse.by_title.get(args.title)
    filter_by_day_range(rows, "load_date", args.first, args.last).write.parquet(
        args.output
    )
    return {"output": args.output}


def stage_to_database(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Append landed catalog snapshots to an outside staging table, one transaction for each."""
    zone = config.zone(spark)
    catalog = zone.read_catalog(args.days)
    at = zone.load_time(args.run_id)
    staged, rejected = staging.stage_to_database(
        config.database(spark), args.table, catalog, at
    )
    if rejected:
        days = ", ".join(map(str, rejected))
        raise ConstraintViolation(
            f"favorites is out of range on {days}; other days were staged"
        )
    return {"staged": staged}


def watch_staging(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """In place of load-warehouse: promote staged rows on arrival and keep the report current."""
    warehouse = config.warehouse(spark)
    checkpoint = f"{config.root}/checkpoints/staging"
    streams = (
        table.read_stream(config.batch_bytes) for table in warehouse.staging_tables
    )
    runner.run(
        spark,
        promotion.refresh_report_stream(*streams, warehouse, checkpoint),
        args.every,
    )
    return {"checkpoint": checkpoint}


def watch_arrays(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Append statistics to the lake as another crawler lands them as JSON arrays."""
    checkpoint = f"{config.root}/checkpoints/arrays"
    objects = stream_objects(spark, args.store, STATS_DATASET, config.batch_bytes)
    writer = lake_feeds.stream_objects_to_lake(objects, config.lake(spark), checkpoint)
    runner.run(spark, writer, args.every)
    return {"checkpoint": checkpoint}


def query(spark: SparkSession, config: Config, args: Namespace) -> dict:
    """Run a named query over a folder of Parquet tables and write its result."""
    queries.get_queries_by_name()[args.name](spark, args.data_dir).write.parquet(
        args.output
    )
    return {"output": args.output}


def build_parser() -> ArgumentParser:
    """The parser of all commands and their options."""
    parser = ArgumentParser(prog="snapshotlake", description=__doc__)
    parser.add_argument(
        "--config", default="snapshotlake.toml", help="default: %(default)s"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_option in shared:
            add_option(options)
        return options

    add(daily, _days, _run_id)
    add(ingest, _days, _run_id, _trial)
    add(land_catalog, _days, _run_id, _trial)
    add(land_stats, _run_id, _snapshot, _trial)
    add(build_lake, _days).add_argument(
        "--from-arrays",
        metavar="STORE",
        help="read snapshots that were landed as JSON arrays",
    )
    add(compact_lake, _days)
    add(compact_archive, _days, _run_id, _store)
    add(init_warehouse).add_argument(
        "--reset",
        action="store_true",
        help="first drop both namespaces with all they hold",
    )
    add(load_warehouse, _days, _run_id).add_argument(
        "--strict",
        action="store_true",
        help="stage nothing if any value would be refused",
    )
    add(apply_load, _kind, _run_id).add_argument(
        "rows", help="Parquet with the staging columns"
    )
    add(clear_staging, _kind)
    add(refresh_report)
    add(lookup, _lookup_key, _output)
    add(stage_to_database, _days, _run_id).add_argument(
        "--table", default=staging.OUTSIDE_TABLE
    )
    add(watch_staging, _every)
    add(watch_arrays, _every, _store)
    add(query, _query_name, _output)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = build_parser().parse_args(arguments)
    if "days" in args and not args.days:
        args.days = [datetime.now(UTC).date()]
    if "run_id" in args:
        log.info(
            "to resume after a stop, repeat the command with --run-id %s", args.run_id
        )
    try:
        config = Config.read(args.config)
        summary = args.command(build_session(settings=config.spark), config, args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    print(json.dumps(summary, default=str))
    return 0


def _read_landed_arrays(
    spark: SparkSession, store: str, days: Sequence[date]
) -> DataFrame:
    catalog, statistics = (
        scan_objects(spark, store, name, days) for name in lake_builds.DATASETS
    )
    return catalog.union(statistics)


def _days(options: ArgumentParser) -> None:
    options.add_argument(
        "--day",
        dest="days",
        action="append",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="may be repeated; default: today in UTC",
    )


def _run_id(options: ArgumentParser) -> None:
    options.add_argument(
        "--run-id", default=uuid.uuid4().hex[:12], help="resume this run"
    )


def _trial(options: ArgumentParser) -> None:
    options.add_argument(
        "trial", nargs=REMAINDER, help="'sample -n N' makes the run a trial"
    )


def _snapshot(options: ArgumentParser) -> None:
    options.add_argument(
        "snapshot", help="the key of a dated folder, or of a JSON array in one"
    )


def _kind(options: ArgumentParser) -> None:
    options.add_argument(
        "--kind", choices=atomic_loads.KINDS, default=atomic_loads.KINDS[0]
    )


def _store(options: ArgumentParser) -> None:
    options.add_argument("store", help="the root of a store of landed JSON arrays")


def _every(options: ArgumentParser) -> None:
    options.add_argument(
        "--every", help="such as '5 minutes'; default: catch up once and stop"
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )


def _lookup_key(options: ArgumentParser) -> None:
    key = options.add_mutually_exclusive_group(required=True)
    key.add_argument("--id", type=int)
    key.add_argument("--title")
    options.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="first day"
    )
    options.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="last day"
    )


def _query_name(options: ArgumentParser) -> None:
    options.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="%(choices)s",
    )
    options.add_argument(
        "data_dir", help="a folder that holds the tables as TABLE.parquet"
    )
