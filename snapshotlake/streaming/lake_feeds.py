"""Streaming jobs that append to day-partitioned tables with exactly-once semantics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from snapshotlake.functions.dates import epoch_millis
from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.operators.skew import many_to_many_join
from snapshotlake.plans.lake import (
    Lake,
    flatten_counters,
    explode_scores,
    with_lake_metadata,
)
from snapshotlake.plans.lake_builds import UNREADABLE_OBJECTS
from snapshotlake.schemas import BIGINT, DATE, DOUBLE, STATS_DATASET, STRING, struct
from snapshotlake.session import run_concurrently
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.objects import (
    STATS_RECORD,
    records,
    explode_objects,
    get_unreadable_objects,
)
from snapshotlake.sources.scratch import materialized
from snapshotlake.sources.table import Partition, Table
from snapshotlake.streaming.runner import (
    foreach_batch,
    select_stream_rows,
    union_streams,
)

_KEY_COLUMNS = {"mal_id": BIGINT, "snapshot_date": DATE}
_CATALOG_COLUMNS = {"title": STRING, "status": STRING, "score": DOUBLE}
_STATS_COLUMNS = {"watching": BIGINT, "total": BIGINT}


def stream_objects_to_lake(
    objects: DataFrame, lake: Lake, checkpoint: str
) -> DataStreamWriter:
    """Append the counters and vote buckets of each statistics object to the lake as it lands."""
    journal = StepJournal(lake.spark, f"{checkpoint}/update_times")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # A retried batch reuses its timestamp, which the tables use to skip rows already written.
        update_time = datetime.fromisoformat(
            journal.once(batch_id, datetime.now(UTC).isoformat)
        )
        idempotency_key = ("update_time", epoch_millis(update_time))
        with materialized(
            explode_objects(batch_df, STATS_DATASET, STATS_RECORD)
        ) as exploded_df:
            documents = with_lake_metadata(records(exploded_df), update_time)
            run_concurrently(
                lake.spark,
                lambda: lake.counters.append_once(
                    flatten_counters(documents), *idempotency_key
                ),
                lambda: lake.scores.append_once(
                    explode_scores(documents), *idempotency_key
                ),
                lambda: lake.quarantine.put(
                    UNREADABLE_OBJECTS, get_unreadable_objects(exploded_df), batch_id
                ),
            )

    return foreach_batch(objects, checkpoint, process_batch)


class SnapshotJoiner:
    """Joins statistics documents to catalog records on title ID and snapshot date.

    A matching row may arrive arbitrarily late, so a stream-stream join would keep both inputs in
    the state store indefinitely. They are stored in Parquet instead, partitioned by day and sorted
    by ID, and each batch reads only its own days and IDs. The ``batch`` column identifies the batch
    that wrote each row.
    """

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, **fields: DataType) -> Table:
            schema = struct(**fields, batch=STRING)
            return Table(spark, f"{root}/{name}", schema, ["snapshot_date"], ["mal_id"])

        self.result = make_table(
            "pairs",
            catalog_no=BIGINT,
            stats_no=BIGINT,
            **_KEY_COLUMNS,
            **_CATALOG_COLUMNS,
            **_STATS_COLUMNS,
        )
        self._records = make_table(
            "records", catalog_no=BIGINT, **_KEY_COLUMNS, **_CATALOG_COLUMNS
        )
        self._documents = make_table(
            "documents", stats_no=BIGINT, **_KEY_COLUMNS, **_STATS_COLUMNS
        )
        self._checkpoint = f"{root}/checkpoint"

    def writer(self, catalog: DataFrame, documents: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends newly joined rows to ``result``."""
        combined_stream = union_streams(
            records=catalog.selectExpr(
                "record_no AS catalog_no", *_KEY_COLUMNS, *_CATALOG_COLUMNS
            ),
            documents=documents.selectExpr(
                "record_no AS stats_no",
                *_KEY_COLUMNS,
                *(f"data.{name}" for name in _STATS_COLUMNS),
            ),
        )
        return foreach_batch(combined_stream, self._checkpoint, self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: str) -> None:
        spark = self.result.spark
        is_new = col("batch") == batch_id

        def append_input(stream_name: str, table: Table) -> list[Partition]:
            return table.append_once(
                select_stream_rows(batch_df, stream_name).dropna(
                    subset=[*_KEY_COLUMNS]
                ),
                "batch",
                batch_id,
            )

        def join_new_rows(
            table: Table, partitions: list[Partition], other_df: DataFrame
        ) -> DataFrame:
            new_df = table.read(partitions).where(is_new).drop("batch")
            candidates_df = WantedKeys.of(new_df, "mal_id").narrow(
                other_df.drop("batch"), "mal_id"
            )
            return many_to_many_join(new_df, candidates_df, [*_KEY_COLUMNS])

        catalog_partitions, stats_partitions = run_concurrently(
            spark,
            lambda: append_input("records", self._records),
            lambda: append_input("documents", self._documents),
        )
        new_record_matches, old_record_matches = run_concurrently(
            spark,
            lambda: join_new_rows(
                self._records,
                catalog_partitions,
                self._documents.read(catalog_partitions),
            ),
            lambda: join_new_rows(
                self._documents,
                stats_partitions,
                self._records.read(stats_partitions).where(~is_new),
            ),
        )
        self.result.append_once(
            new_record_matches.unionByName(old_record_matches), "batch", batch_id
        )
