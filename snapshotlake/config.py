"""Deployment settings loaded from a TOML file, with factories for the configured data stores."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from dataclasses import fields as declared_fields
from pathlib import Path

from pyspark.sql import SparkSession

from snapshotlake.plans.archive import Archive
from snapshotlake.plans.lake import Lake
from snapshotlake.plans.lake_builds import DATASETS
from snapshotlake.plans.landing import DEFAULT_FIELDS
from snapshotlake.plans.warehouse import Warehouse
from snapshotlake.sources.database import Database
from snapshotlake.sources.http import HttpClient
from snapshotlake.sources.inputs import load
from snapshotlake.sources.live_service import LiveService
from snapshotlake.sources.raw_zone import RawZone
from snapshotlake.sources.retries import MAX_ATTEMPTS
from snapshotlake.sources.service import ReplayService, Service
from snapshotlake.streaming.runner import BATCH_BYTES

LAKE_NAMESPACE = "anime_lake"


class ConfigError(ValueError):
    """Raised when a setting is unknown or a required setting is missing."""


@dataclass(frozen=True)
class Config:
    """Where the data lives and where it comes from. ``example.toml`` explains each setting."""

    root: str
    fields: Sequence[str] = DEFAULT_FIELDS
    service_url: str | None = None
    response_logs: str | None = None
    requests_per_second: float = 2.0
    workers: int = 4
    max_attempts: int = MAX_ATTEMPTS
    namespace_prefix: str = ""
    lake_mode: str = "overwrite_partitions"
    history_buckets: int = 16
    history_by_day: bool = True
    report_grain: str = "day"
    batch_bytes: int = BATCH_BYTES
    archive_prefixes: Mapping[str, str] = field(default_factory=dict)
    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "Config":
        """Load a TOML file, rejecting unknown settings so typos don't fall back to defaults."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := settings.keys() - {f.name for f in declared_fields(cls)}:
            raise ConfigError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        if "root" not in settings:
            raise ConfigError(f"{path} must set root")
        return cls(**settings)

    def zone(self, spark: SparkSession) -> RawZone:
        """Return the raw zone of date-partitioned JSON snapshots."""
        return RawZone(spark, self.root)

    def lake(self, spark: SparkSession) -> Lake:
        """Return the lake, with its tables registered in the session catalog."""
        lake = Lake(spark, self.root, self.lake_mode)
        return lake.register(self.namespace_prefix + LAKE_NAMESPACE)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the warehouse, creating any missing namespaces, tables and lookups."""
        layout = (self.history_buckets, self.report_grain, self.history_by_day)
        warehouse = Warehouse(
            spark, f"{self.root}/warehouse", self.namespace_prefix, *layout
        )
        warehouse.create().report.build_lookups()
        return warehouse

    def archive(self, spark: SparkSession) -> Archive:
        """Return the archive of compacted snapshots, under ``DATASET/compact`` by default."""
        defaults = {dataset: f"{dataset}/compact" for dataset in DATASETS}
        return Archive(spark, self.root, {**defaults, **self.archive_prefixes})

    def service(self, spark: SparkSession, run_id: str) -> Service:
        """Return a replay service if ``response_logs`` is set, otherwise the live service."""
        if self.response_logs:
            log_tables = ("catalog_responses", "stats_responses")
            return ReplayService(
                *(load(spark, self.response_logs, name) for name in log_tables)
            )
        if not self.service_url:
            raise ConfigError("set service_url or response_logs")
        client = HttpClient(self.service_url, self.requests_per_second, self.workers)
        return LiveService(
            spark, client, f"{self.root}/responses/{run_id}", self.max_attempts
        )

    def database(self, spark: SparkSession) -> Database:
        """Return the external database. All ``jdbc`` keys but ``url`` are connection properties."""
        properties = dict(self.jdbc)
        if "url" not in properties:
            raise ConfigError("set jdbc.url")
        return Database(spark, properties.pop("url"), properties)
