"""Materialized report table and the lookup tables built from it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from snapshotlake.operators.changes import diff_rows
from snapshotlake.operators.days import (
    collect_distinct_days,
    days_in_range,
    filter_by_days,
)
from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.operators.skew import lookup_join, many_to_many_join
from snapshotlake.plans.report import (
    REPORT_COLUMNS,
    Histories,
    daily_report_for_keys,
    find_affected_days,
)
from snapshotlake.schemas import SCORES, STORED_REPORT, VOTE_COLUMNS
from snapshotlake.session import run_concurrently
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.lookup import LookupTable
from snapshotlake.sources.scratch import materialized
from snapshotlake.sources.table import Table

# Vote columns are stored with only the score as the column name.
_STORED_NAMES = dict(zip(VOTE_COLUMNS, map(str, SCORES), strict=True))
_READ_NAMES = {stored_name: name for name, stored_name in _STORED_NAMES.items()}

_GRAIN = ["anime_id", "load_date"]


class ReportLookup:
    """A stored copy of the report optimized for point lookups by ID or title."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.table = LookupTable(spark, path, STORED_REPORT, _GRAIN, key, "load_date")

    def refresh(self, report_df: DataFrame) -> None:
        """Overwrite the lookup table with ``report_df``, which should be read from storage."""
        self.table.replace(report_df.withColumnsRenamed(_STORED_NAMES))

    def get(self, key_value: int | str) -> DataFrame:
        """Return the rows for one key. Filters on ``load_date`` are also pushed down to the scan."""
        return self.table.get(key_value).withColumnsRenamed(_READ_NAMES)

    def candidates(self, requests_df: DataFrame) -> DataFrame:
        """Read the lookup table, pruned to the data that may contain the requested keys."""
        requested_keys = WantedKeys.of(requests_df, self.table.key)
        return self.table.candidates(requested_keys).withColumnsRenamed(_READ_NAMES)


class StoredReport:
    """A materialized report, partitioned by day and sorted by ID, that changes only on refresh.

    Every change is propagated to the ``lookups`` that have already been built.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookups: Sequence[ReportLookup] = ()
    ):
        self.table = Table(
            spark, path, STORED_REPORT, ["load_date"], sort_by=["anime_id"]
        )
        self._lookups = lookups

    def read(self) -> DataFrame:
        """Read the report with the vote columns named ``votes_1`` to ``votes_10``."""
        return self.table.read().withColumnsRenamed(_READ_NAMES)

    def build_lookups(self) -> None:
        """Build the lookups that do not exist yet."""
        self._copy_to([lookup for lookup in self._lookups if not lookup.table.layers()])

    def refresh(self, report_df: DataFrame) -> int:
        """Overwrite the report and return its row count."""
        write_result = self.table.write(
            report_df.withColumnsRenamed(_STORED_NAMES), "overwrite"
        )
        self._copy_to(self._built_lookups())
        return write_result.rows_written

    def catch_up(self, histories: Histories, added: Histories) -> None:
        """Incrementally update a daily report for ``added`` rows, which must be in ``histories``.

        Only the affected IDs and days are recomputed. The result matches a full refresh.
        """
        with _recompute_affected_rows(histories, added) as recomputed_df:
            self._replace(recomputed_df)

    def catch_up_and_publish(
        self, histories: Histories, added: Histories, feed_path: str
    ) -> DataFrame:
        """Like ``catch_up``, but return a change feed where ``change`` is each row's count delta.

        The feed is written to ``feed_path`` once, before the changes are applied, so a restart
        cannot lose it or overwrite it with an empty diff. Unchanged days are not rewritten.
        """
        spark = self.table.spark
        with _recompute_affected_rows(histories, added) as recomputed_df:
            # Histories are append-only, so an existing (ID, day) key never loses all its rows.
            affected_days_df = filter_by_days(
                self.read(),
                "load_date",
                collect_distinct_days(recomputed_df, "load_date"),
            )
            existing_df = affected_days_df.join(
                recomputed_df, _GRAIN, "left_semi"
            ).select(*REPORT_COLUMNS)
            writer = diff_rows(existing_df, recomputed_df).write.mode("overwrite")
            StepJournal(spark, feed_path).once(
                "feed", lambda: writer.parquet(f"{feed_path}/rows")
            )
            changes_df = spark.read.parquet(f"{feed_path}/rows")
            self._replace(recomputed_df.join(changes_df, _GRAIN, "left_semi"))
        return changes_df

    def _replace(self, updates_df: DataFrame) -> None:
        renamed_df = updates_df.withColumnsRenamed(_STORED_NAMES)
        lookup_upserts = (
            partial(lookup.table.upsert, renamed_df) for lookup in self._built_lookups()
        )
        run_concurrently(
            self.table.spark,
            partial(self.table.upsert, renamed_df, _GRAIN),
            *lookup_upserts,
        )

    def _built_lookups(self) -> list[ReportLookup]:
        return [lookup for lookup in self._lookups if lookup.table.layers()]

    def _copy_to(self, lookups: Sequence[ReportLookup]) -> None:
        run_concurrently(
            self.table.spark,
            *(partial(lookup.refresh, self.read()) for lookup in lookups),
        )


def query_by_id(lookup: ReportLookup, requests_df: DataFrame) -> DataFrame:
    """Return report rows for each request's ``anime_id`` and date range; null bounds are open-ended."""
    matched_df = many_to_many_join(
        _explode_requested_days(lookup, requests_df),
        lookup.candidates(requests_df),
        _GRAIN,
    )
    return matched_df.select("request_id", *REPORT_COLUMNS)


def query_by_title(lookup: ReportLookup, requests_df: DataFrame) -> DataFrame:
    """Return the report rows that exactly match each request's ``title``."""
    title_requests_df = _requested_titles(requests_df)
    matched_df = many_to_many_join(
        title_requests_df, lookup.candidates(title_requests_df), ["anime_title"]
    )
    return matched_df.select("request_id", *REPORT_COLUMNS)


def count_request_matches(
    id_lookup: ReportLookup, title_lookup: ReportLookup, requests_df: DataFrame
) -> DataFrame:
    """Return each request's match count (``rows``) and latest matching date (``last_day``).

    Requests match by ID, or by title if the ID is null. The report is pre-aggregated before the
    join to avoid materializing every matching row.
    """
    title_requests_df = _requested_titles(requests_df.where("anime_id IS NULL"))
    agg_exprs = [count("*").alias("rows"), F.max("load_date").alias("last_day")]
    daily_counts_df = id_lookup.candidates(requests_df).groupBy(_GRAIN).agg(*agg_exprs)
    title_counts_df = (
        title_lookup.candidates(title_requests_df)
        .groupBy("anime_title")
        .agg(*agg_exprs)
    )
    columns = ["request_id", "rows", "last_day"]
    return (
        lookup_join(
            _explode_requested_days(id_lookup, requests_df), daily_counts_df, _GRAIN
        )
        .select(columns)
        .union(
            lookup_join(title_requests_df, title_counts_df, ["anime_title"]).select(
                columns
            )
        )
        .union(requests_df.selectExpr("request_id", "0", "NULL"))
        .groupBy("request_id")
        .agg(F.sum("rows").alias("rows"), F.max("last_day").alias("last_day"))
    )


def _explode_requested_days(lookup: ReportLookup, requests_df: DataFrame) -> DataFrame:
    """Explode each date range into the report days it covers, to allow an equi-join."""
    requested_days = days_in_range(lookup.table.days(), "from_date", "to_date")
    id_requests_df = requests_df.where("anime_id IS NOT NULL")
    return id_requests_df.select(
        "request_id", "anime_id", explode(requested_days).alias("load_date")
    )


def _requested_titles(requests_df: DataFrame) -> DataFrame:
    return requests_df.where("title IS NOT NULL").selectExpr(
        "request_id", "title AS anime_title"
    )


@contextmanager
def _recompute_affected_rows(
    histories: Histories, added: Histories
) -> Iterator[DataFrame]:
    with (
        materialized(find_affected_days(histories, added)) as affected_keys_df,
        materialized(
            daily_report_for_keys(histories, affected_keys_df)
        ) as recomputed_df,
    ):
        yield recomputed_df
