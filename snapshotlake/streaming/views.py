"""Two strategies for maintaining a materialized aggregate of a stream with out-of-order data."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.schemas import STRING, struct
from snapshotlake.sources.layers import LayeredTable
from snapshotlake.sources.scratch import materialized
from snapshotlake.sources.table import Table
from snapshotlake.streaming.runner import foreach_batch


class MaterializedView(NamedTuple):
    """A result table and the stream writer that updates it after every batch."""

    result: LayeredTable
    writer: DataStreamWriter


def build_upsert_view(
    aggregate_df: DataFrame, keys: Sequence[str], root: str
) -> MaterializedView:
    """Keep a streaming aggregate in Spark's state store, and upsert the rows each batch changes.

    Use this for aggregates with fixed-size state per key.
    """
    result = LayeredTable(
        aggregate_df.sparkSession, f"{root}/result", aggregate_df.schema, keys
    )
    writer = foreach_batch(
        aggregate_df,
        f"{root}/checkpoint",
        lambda batch_df, _: result.upsert(batch_df),
        "update",
    )
    return MaterializedView(result, writer)


def build_recomputed_view(
    events: DataFrame,
    key_col: str,
    date_col: str,
    summarize: Callable[[DataFrame], DataFrame],
    root: str,
) -> MaterializedView:
    """Store events partitioned by ``date_col``, and recompute each key and day a batch affects.

    Use this for aggregates that need every event, such as exact distinct counts. Their state would
    grow unbounded in a state store; in Parquet it is read only when a late row requires it.
    """
    spark = events.sparkSession
    event_schema = StructType([*events.schema, *struct(batch=STRING)])
    event_table = Table(
        spark, f"{root}/events", event_schema, [date_col], sort_by=[key_col]
    )
    result_schema = summarize(event_table.read([]).drop("batch")).schema
    result = LayeredTable(spark, f"{root}/result", result_schema, [key_col, date_col])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        partition_events = event_table.read(
            event_table.append_once(batch_df, "batch", batch_id)
        )
        batch_keys = (
            partition_events.where(col("batch") == batch_id)
            .select(key_col, date_col)
            .distinct()
        )
        candidates_df = WantedKeys.of(batch_keys, key_col).narrow(
            partition_events.drop("batch"), key_col
        )
        # Materialize so that each read in ``summarize`` does not rerun the join and hold its buffers.
        with materialized(
            candidates_df.join(batch_keys, [key_col, date_col], "left_semi")
        ) as affected_df:
            result.upsert(summarize(affected_df))

    return MaterializedView(
        result, foreach_batch(events, f"{root}/checkpoint", process_batch)
    )
