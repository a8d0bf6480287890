"""Ingest API responses into the raw zone as daily JSON snapshots."""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DataType

from snapshotlake.functions.columns import quote_identifier
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.ordering import limit_per_group
from snapshotlake.operators.skew import lookup_join
from snapshotlake.schemas import (
    BIGINT,
    CATALOG_FIELDS,
    DOUBLE,
    PAGE_SIZE,
    STRING,
    VARIANT,
    struct,
)
from snapshotlake.session import run_concurrently
from snapshotlake.sources.raw_zone import RawZone
from snapshotlake.sources.scratch import materialized
from snapshotlake.sources.service import OK, THROTTLED, Service

log = logging.getLogger(__name__)

# Top-level catalog entry fields selected by default.
DEFAULT_FIELDS = (
    "mal_id",
    "title",
    "status",
    "rating",
    "score",
    "favorites",
    "airing",
    "aired",
)

# Raw zone quarantine categories for failed requests and rejected entries.
FAILED_PAGES = "failed_pages"
FAILED_STATISTICS = "failed_statistics"
UNDATED_ENTRIES = "undated_entries"

_AIRED_SCHEMA = struct(**{"from": STRING, "to": STRING})
_FIELD_TYPES = {"mal_id": BIGINT, **CATALOG_FIELDS, "aired": _AIRED_SCHEMA}


@dataclass(frozen=True)
class IngestReport:
    """The snapshot dates and the record and document counts of a successful run."""

    days: list[date]
    records: int
    documents: int


def ingest(
    service: Service,
    zone: RawZone,
    days: Sequence[date],
    run_id: str,
    sample_pages: int | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> IngestReport:
    """Ingest the catalog, read it back, and ingest statistics for every title in it.

    ``sample_pages`` limits requests to that many pages and the corresponding number of titles.
    Errors in either stage propagate. Retrying with the same ``run_id`` resumes after the last
    completed stage with the original days and sample size, even if the date has since changed.
    """
    journal = zone.journal(run_id)
    saved_days, sample_pages = journal.once(
        "start", lambda: ([str(d) for d in days], sample_pages)
    )
    days = [date.fromisoformat(day) for day in saved_days]

    def ingest_statistics() -> int:
        catalog = zone.read_catalog(days)
        if sample_pages is not None:
            catalog = limit_records_per_day(catalog, sample_pages * PAGE_SIZE)
        return land_statistics(service, zone, catalog, days)

    record_count = journal.once(
        "catalog", lambda: land_catalog(service, zone, days, sample_pages, fields)
    )
    return IngestReport(
        days, record_count, journal.once("statistics", ingest_statistics)
    )


def land_catalog(
    service: Service,
    zone: RawZone,
    days: Sequence[date],
    page_limit: int | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> int:
    """Overwrite the catalog snapshots for ``days`` and return the number of records written.

    Each record keeps the given ``fields``; those without a declared type pass through unchanged.
    The ``aired`` object is flattened to ``aired_from`` and ``aired_to``, and entries without it are
    quarantined. ``record_no`` orders a day's records by ``page`` and ``pos``.
    """
    with materialized(
        explode_page_entries(service.pages(days, page_limit), fields)
    ) as entries:
        failed_df = failed_requests(
            entries.select("run_date", "page", "status", "succeeded")
        )
        undated_df = entries.where("undated IS NOT NULL").selectExpr(
            "run_date", "page", "pos", "undated AS entry", "'no aired object' AS reason"
        )
        record_count, failure_count, _ = run_concurrently(
            zone.spark,
            lambda: zone.write_catalog(_to_catalog_records(entries, fields), days),
            lambda: zone.quarantine.put_days(FAILED_PAGES, failed_df, "run_date", days),
            lambda: zone.quarantine.put_days(
                UNDATED_ENTRIES, undated_df, "run_date", days
            ),
        )
    log.info(
        "landed %d catalog records; %d page requests failed",
        record_count,
        failure_count,
    )
    return record_count


def land_statistics(
    service: Service, zone: RawZone, catalog: DataFrame, days: Sequence[date]
) -> int:
    """Overwrite the statistics snapshots for ``days`` and return the number of documents written.

    ``catalog`` holds the records for those days. Each ID is requested once per day, and its
    response is written once per matching catalog record.
    """
    join_keys = ["run_date", "mal_id"]
    valid_df = catalog.where("mal_id IS NOT NULL")
    record_keys = valid_df.selectExpr(
        "snapshot_date AS run_date", "mal_id", "record_no"
    )
    with ExitStack() as stack:
        materialized_keys = stack.enter_context(materialized(record_keys))
        raw_responses = service.statistics(
            materialized_keys.select(join_keys).distinct(), days
        )
        responses = stack.enter_context(
            materialized(validate_statistics_responses(raw_responses))
        )
        failed_df = failed_requests(responses.drop("body"))

        def write_documents() -> int:
            documents = lookup_join(
                materialized_keys, responses.where("succeeded"), join_keys
            )
            snapshots = documents.withColumnRenamed("run_date", "snapshot_date")
            return zone.write_statistics(snapshots, days)

        document_count, failure_count = run_concurrently(
            zone.spark,
            write_documents,
            lambda: zone.quarantine.put_days(
                FAILED_STATISTICS, failed_df, "run_date", days
            ),
        )
    log.info(
        "landed %d statistics documents; %d ids did not land",
        document_count,
        failure_count,
    )
    return document_count


def limit_records_per_day(catalog: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` records per day (all if ``None``), numbered by ``position``."""
    limited_df = limit_per_group(
        catalog, ["snapshot_date"], ["record_no"], limit, "position"
    )
    return limited_df.withColumn("position", col("position").cast("int"))


def explode_page_entries(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each page's ``data`` array, keeping one row for pages with no entries.

    ``entry`` holds the element's typed fields; ``undated`` holds its JSON if ``aired`` is missing.
    """
    entry_schema = struct(
        **{name: _FIELD_TYPES.get(name, VARIANT) for name in (*fields, "aired")}
    )
    has_undated = "exists(answer.data, entry -> entry.aired IS NULL)"
    raw_entries_expr = (
        f"IF({has_undated}, from_json(body, 'data ARRAY<STRING>').data, NULL) AS texts"
    )
    undated_expr = "IF(pos IS NOT NULL AND entry.aired IS NULL, coalesce(get(texts, pos), 'null'), NULL)"
    return (
        _parse_responses(pages, ArrayType(entry_schema))
        .selectExpr(
            "run_date", "page", "status", "succeeded", "answer.data", raw_entries_expr
        )
        .selectExpr("* EXCEPT (data)", "posexplode_outer(data) AS (pos, entry)")
        .selectExpr("* EXCEPT (texts)", f"{undated_expr} AS undated")
    )


def validate_page_responses(responses: DataFrame) -> DataFrame:
    """Add a ``succeeded`` flag to page responses; the body must contain a ``data`` array."""
    return _parse_responses(responses, ArrayType(struct(mal_id=BIGINT))).drop("answer")


def validate_statistics_responses(responses: DataFrame) -> DataFrame:
    """Add a ``succeeded`` flag to statistics responses; the body must contain a ``data`` object."""
    return _parse_responses(responses, struct(total=DOUBLE)).drop("answer")


def failed_requests(responses: DataFrame) -> DataFrame:
    """Return the failed requests, each with a failure ``reason``."""
    reason = f"""CASE WHEN status IS NULL THEN 'no response'
                      WHEN status = {THROTTLED} THEN 'throttled'
                      WHEN status = {OK} THEN 'unusable body'
                      ELSE 'error status' END AS reason"""
    return responses.where("NOT succeeded").drop("succeeded").selectExpr("*", reason)


def _to_catalog_records(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_exprs = [
        f"entry.{quote_identifier(name)}" for name in fields if name != "aired"
    ]
    if "aired" in fields:
        field_exprs += [
            "entry.aired.`from` AS aired_from",
            "entry.aired.`to` AS aired_to",
        ]
    return entries.where("entry.aired IS NOT NULL").selectExpr(
        "shiftleft(bigint(page), 32) + pos AS record_no",
        "run_date AS snapshot_date",
        "page",
        "pos",
        *field_exprs,
    )


def _parse_responses(responses: DataFrame, data_type: DataType) -> DataFrame:
    """Parse OK responses into ``answer`` and set ``succeeded`` if ``data`` has the expected type."""
    masked_df = responses.withColumn("body", expr(f"IF(status = {OK}, body, NULL)"))
    parsed_df = with_parsed_json(masked_df, "answer", "body", struct(data=data_type))
    return parsed_df.withColumn("succeeded", expr("answer.data IS NOT NULL"))
