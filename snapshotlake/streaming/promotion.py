"""Promote staged rows as they arrive.

Keys must be deduplicated over all time, so no watermark could bound the state. The history table
serves as the state instead, which also makes batch retries idempotent. The first row to arrive for
each key is kept, so the history tables do not depend on batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.plans.promotion import ARRIVAL_COLUMN
from snapshotlake.plans.report import Histories
from snapshotlake.plans.warehouse import Warehouse
from snapshotlake.schemas import TITLE_KEY
from snapshotlake.session import run_concurrently
from snapshotlake.sources.scratch import materialized
from snapshotlake.streaming.runner import (
    foreach_batch,
    select_stream_rows,
    union_streams,
    with_arrival_order,
)


def promote_titles_stream(
    staged_df: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Promote each batch of staged catalog rows into the title history."""
    return foreach_batch(
        with_arrival_order(staged_df, ARRIVAL_COLUMN),
        checkpoint,
        warehouse.promote_titles,
    )


def promote_statistics_stream(
    staged_df: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Promote each batch of staged documents into the counter and score histories."""
    return foreach_batch(
        with_arrival_order(staged_df, ARRIVAL_COLUMN),
        checkpoint,
        warehouse.promote_statistics,
    )


def refresh_report_stream(
    titles: DataFrame, documents: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Promote staged titles and documents, and incrementally refresh the daily report and lookups."""
    if warehouse.grain != "day":
        raise ValueError(
            "only the report at day grain can be kept current batch by batch"
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Every read of a batch decodes all its columns, so materialize it without the JSON payload.
        pruned_df = batch_df.withColumn(
            "documents", col("documents").dropFields("scores")
        )
        with materialized(pruned_df) as materialized_df:
            new_titles = select_stream_rows(materialized_df, "titles")
            document_metadata = select_stream_rows(materialized_df, "documents")
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.promote_titles(new_titles, batch_id),
                lambda: warehouse.promote_statistics(
                    select_stream_rows(batch_df, "documents"), batch_id
                ),
            )
            # Derive the refresh scope from the batch, not from what this call inserted: a retried
            # batch inserts nothing, but its rows may still be missing from the report.
            histories = warehouse.histories()
            versions = _get_matching_versions(histories.titles, new_titles)
            warehouse.report.catch_up(
                histories, Histories(versions, document_metadata, document_metadata)
            )

    titles, documents = (
        with_arrival_order(stream, ARRIVAL_COLUMN) for stream in (titles, documents)
    )
    return foreach_batch(
        union_streams(titles=titles, documents=documents), checkpoint, process_batch
    )


def _get_matching_versions(history_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the stored versions that match a staged row on title key and load time."""
    join_keys = [*TITLE_KEY, "load_date"]
    join_condition = " AND ".join(
        f"stored.{name} <=> staged.{name}" for name in join_keys
    )
    staged_keys = staged_df.select(join_keys).distinct().alias("staged")
    candidates_df = (
        WantedKeys.of(staged_df, "id").narrow(history_df, "id").alias("stored")
    )
    return candidates_df.join(staged_keys, expr(join_condition), "left_semi")
