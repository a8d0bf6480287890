"""The warehouse: two staging tables, three insert-only history tables and the stored report.

Promotion inserts only rows missing from a history table. Every step is therefore idempotent, and
an interrupted job can be completed by rerunning it. Assumes a single writer at a time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from snapshotlake.operators.arrival import with_arrival_sequence
from snapshotlake.operators.narrowing import ALL_KEYS, WantedKeys
from snapshotlake.operators.picks import find_rows_to_insert
from snapshotlake.operators.rules import require_key
from snapshotlake.plans import promotion
from snapshotlake.plans import warehouse_tables as declared
from snapshotlake.plans.report import REPORT_BUILDERS, Histories
from snapshotlake.plans.stored_report import ReportLookup, StoredReport
from snapshotlake.session import run_concurrently
from snapshotlake.sources.catalog import CatalogTable, create_namespace, drop_namespace
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.quarantine import Quarantine
from snapshotlake.sources.scratch import materialized


class Warehouse:
    """A warehouse stored under ``root``, in namespaces whose names start with ``prefix``.

    With ``buckets``, the history tables are bucketed by key, so that a promotion shuffles only the
    staged rows and not the history it checks them against. Allow a few hundred megabytes of the
    largest history table per bucket. With ``by_day``, the counter and score history tables are also
    partitioned by load day, so that an incremental report refresh reads only the days that changed.
    Both settings are fixed when the root is first opened.

    ``grain`` sets the stored report's grain: ``day`` or ``title`` (see ``plans.report``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int = 0,
        grain: str = "day",
        by_day: bool = False,
    ):
        if prefix and not prefix.isidentifier():
            raise ValueError(f"{prefix!r} cannot start the name of a namespace")
        if grain not in REPORT_BUILDERS:
            raise ValueError(
                f"grain must be one of {tuple(REPORT_BUILDERS)}, not {grain!r}"
            )
        journal = StepJournal(spark, root)
        layout = {
            # If the journal has "buckets" but no "by_day", the root has no day partitioning.
            "by_day": journal.once(
                "by_day", lambda: by_day and not journal.has("buckets")
            ),
            "buckets": journal.once("buckets", lambda: buckets),
        }
        make_table = partial(CatalogTable, spark, root=root, prefix=prefix, **layout)
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.grain = grain
        self.staged_titles = make_table(declared.STAGED_TITLES)
        self.staged_stats = make_table(declared.STAGED_STATS)
        self.titles = make_table(declared.TITLES)
        self.counters = make_table(declared.COUNTERS)
        self.scores = make_table(declared.SCORES)
        self.staging_tables = (self.staged_titles, self.staged_stats)
        self.history_tables = (self.titles, self.counters, self.scores)
        self.tables = (*self.staging_tables, *self.history_tables)
        self.by_id = ReportLookup(spark, f"{root}/lookups/by_id", "anime_id")
        self.by_title = ReportLookup(spark, f"{root}/lookups/by_title", "anime_title")
        report_path = f"{root}/{declared.REPORT_NAME.replace('.', '/')}"
        self.report = StoredReport(spark, report_path, (self.by_id, self.by_title))
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def create(self) -> "Warehouse":
        """Create any missing namespaces and tables, preserving existing data."""
        for name, comment in declared.NAMESPACES.items():
            create_namespace(self.spark, self.prefix + name, self.root, comment)
        for table in self.tables:
            table.create()
        self.report.table.register(
            self.prefix + declared.REPORT_NAME, declared.REPORT_COMMENT
        )
        return self

    def reset(self) -> "Warehouse":
        """Drop this warehouse's two namespaces and their contents, then recreate them empty."""
        for name in declared.NAMESPACES:
            drop_namespace(self.spark, self.prefix + name)
        self.create()
        non_empty_tables = [table for table in self.tables if table.size()]
        for table in non_empty_tables:
            table.clear()
        if non_empty_tables or self.report.table.partitions():
            self.refresh_report()
        return self

    def histories(self) -> Histories:
        """Return DataFrames for the three history tables."""
        return Histories(*(table.read_dated() for table in self.history_tables))

    def check_keys(self) -> None:
        """Raise if any history table has null or duplicate keys."""
        checks = (
            partial(require_key, t.read(), t.spec.key, t.name)
            for t in self.history_tables
        )
        run_concurrently(self.spark, *checks)

    def promote_titles(self, staged_df: DataFrame, batch_id: str) -> int:
        """Insert new title versions from staging and return the inserted row count.

        Rejected rows are quarantined as ``refused_titles`` under ``batch_id``.
        """
        states = promotion.title_states(staged_df)
        inserted_count, _ = run_concurrently(
            self.spark,
            lambda: insert_absent(self.titles, states, WantedKeys.of(staged_df, "id")),
            lambda: self.quarantine.put(
                "refused_titles", promotion.refused_titles(staged_df), batch_id
            ),
        )
        return inserted_count

    def promote_statistics(
        self,
        staged_df: DataFrame,
        batch_id: str,
        parts: Sequence[promotion.DocumentPart] = promotion.ALL_PARTS,
    ) -> dict[str, int]:
        """Insert new counter and score bucket states, parsing each staged document once.

        Returns the inserted row count per history table. Rejected rows are quarantined as
        ``refused_counters`` and ``refused_scores`` under ``batch_id``.
        """
        targets = {"counters": self.counters, "scores": self.scores}

        def promote_part(part: promotion.DocumentPart) -> tuple[str, int]:
            history = targets[part.history]
            quarantine_kind = f"refused_{part.history}"
            inserted_count, _ = run_concurrently(
                self.spark,
                lambda: insert_absent(history, part.states(sequenced_df), ids),
                lambda: self.quarantine.put(
                    quarantine_kind, part.refused(parsed_df), batch_id
                ),
            )
            return part.history, inserted_count

        with materialized(promotion.unfold(staged_df, parts)) as parsed_df:
            ids = WantedKeys.of(parsed_df, "anime_id")
            sequenced_df = with_arrival_sequence(parsed_df, promotion.ARRIVAL_COLUMN)
            return dict(
                run_concurrently(
                    self.spark, *(partial(promote_part, part) for part in parts)
                )
            )

    def refresh_report(self) -> int:
        """Rebuild the stored report and any existing lookups, and return the report's row count."""
        return self.report.refresh(REPORT_BUILDERS[self.grain](self.histories()))

    def load(self, clear_staging: bool = True) -> dict[str, int]:
        """Promote all staged rows, refresh the report, and only then clear staging.

        Returns the inserted row count per history table and the report's row count. A staging
        table that grew during the load is left intact for the next one.
        """
        initial_sizes = {table: table.size() for table in self.staging_tables}
        title_count, stats_counts = run_concurrently(
            self.spark,
            lambda: self.promote_titles(*_read_staged_batch(self.staged_titles)),
            lambda: self.promote_statistics(*_read_staged_batch(self.staged_stats)),
        )
        counts = {
            "titles": title_count,
            **stats_counts,
            "report": self.refresh_report(),
        }
        for table in self.staging_tables:
            if clear_staging and table.size() == initial_sizes[table]:
                table.clear()
        return counts


def new_states(
    history: CatalogTable, states: DataFrame, ids: WantedKeys = ALL_KEYS
) -> DataFrame:
    """Return the states missing from ``history``. ``ids`` must cover every ID in ``states``."""
    key_columns = history.spec.key
    existing_df = ids.narrow(history.read_settled(), key_columns[0])
    return find_rows_to_insert(
        existing_df, states, key_columns, promotion.get_dedup_order(states)
    )


def insert_absent(
    history: CatalogTable, states: DataFrame, ids: WantedKeys = ALL_KEYS
) -> int:
    """Append the result of ``new_states`` to a history table and return the inserted row count."""
    return history.append(new_states(history, states, ids))


def _read_staged_batch(staging_table: CatalogTable) -> tuple[DataFrame, str]:
    """Return the staged rows and a batch ID.

    The ID is derived from the file names so that a restart quarantines under the same ID.
    """
    staged_df = staging_table.snapshot()
    file_hashes_df = staged_df.select(
        xxhash64("_metadata.file_name").alias("file")
    ).distinct()
    return (
        staged_df,
        f"staged-{file_hashes_df.agg(F.hex(zeroifnull(bit_xor('file')))).first()[0]}",
    )
