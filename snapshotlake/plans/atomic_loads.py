"""Apply staged rows to the warehouse as atomic loads.

A load is the catalog rows with the same ``load_date``, or the documents from one calendar day; rows
with a null date form one load per kind. A single invalid row rejects its entire load. New states
from accepted loads are written to a pending location and committed with a single marker before any
history table is modified. If the job fails after the commit, the next call appends the missing rows.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit

from snapshotlake.operators.rules import ConstraintViolation, first_violated_rule
from snapshotlake.plans import promotion
from snapshotlake.plans.warehouse import Warehouse, insert_absent, new_states
from snapshotlake.session import run_concurrently
from snapshotlake.sources.catalog import CatalogTable
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.scratch import materialized
from snapshotlake.sources.storage import Storage

KINDS = ("titles", "stats")

# Warehouse quarantine categories for rows that caused a load to be rejected.
REJECTED_TITLES = "rejected_titles"
REJECTED_DOCUMENTS = "rejected_documents"

# Maps each new-state count column in the load summary to its load kind, in history table order.
_LOAD_KIND_BY_METRIC = {
    "new_titles": "titles",
    "new_counters": "stats",
    "new_buckets": "stats",
}


def apply_load(
    warehouse: Warehouse, kind: str, df: DataFrame, run_id: str
) -> dict[str, int]:
    """Apply one ``titles`` or ``stats`` load and return inserted row counts; raise if rejected."""
    empty_dfs = (table.read().limit(0) for table in warehouse.staging_tables)
    staged = dict(zip(KINDS, empty_dfs, strict=True)) | {kind: df}
    summary_df = apply_loads(warehouse, *staged.values(), run_id)
    invalid_count, *inserted_counts = (
        summary_df.groupBy().sum("bad_records", *_LOAD_KIND_BY_METRIC).fillna(0).first()
    )
    if invalid_count:
        raise ConstraintViolation(
            f"the load was rejected for {invalid_count} bad rows; see the quarantine"
        )
    return dict(zip(_LOAD_KIND_BY_METRIC, inserted_counts, strict=True))


def apply_loads(
    warehouse: Warehouse, titles: DataFrame, documents: DataFrame, run_id: str
) -> DataFrame:
    """Apply all loads in the staged rows chronologically and return a per-load summary.

    Deduplication keeps the earliest row per key, so processing all accepted loads in one pass is
    equivalent to applying them one by one. Retries with the same ``run_id`` are idempotent.
    """
    loads_path = f"{warehouse.root}/loads"
    for previous_run_id in Storage(warehouse.spark).names(loads_path):
        _publish_pending_states(
            warehouse, f"{loads_path}/{previous_run_id}", insert_absent
        )
    folder = f"{loads_path}/{run_id}"
    prepare = partial(_prepare_loads, warehouse, titles, documents, run_id, folder)
    StepJournal(warehouse.spark, folder).once("commit", prepare)
    _publish_pending_states(warehouse, folder, CatalogTable.append)
    return warehouse.spark.read.parquet(f"{folder}/ledger")


def _prepare_loads(
    warehouse: Warehouse,
    titles: DataFrame,
    documents: DataFrame,
    run_id: str,
    folder: str,
) -> None:
    """Validate the loads, stage the accepted ones, and write the pending states and summary."""
    with ExitStack() as stack:
        parsed_df = stack.enter_context(materialized(promotion.unfold(documents)))
        parsed_df = parsed_df.withColumn(
            "reason", first_violated_rule(promotion.whole_document_rules())
        )
        titles = titles.withColumn(
            "reason", first_violated_rule(promotion.title_rules())
        )
        validation_df = _summarize_load_validation(titles, "titles").union(
            _summarize_load_validation(parsed_df, "stats")
        )
        loads = stack.enter_context(materialized(validation_df))

        accepted_titles = _filter_accepted_rows(titles, "titles", loads)
        accepted_documents = _filter_accepted_rows(parsed_df, "stats", loads)
        candidate_states = (
            promotion.title_states(accepted_titles),
            promotion.counter_states(accepted_documents),
            promotion.bucket_states(accepted_documents),
        )
        pending_writes = zip(
            warehouse.history_tables,
            candidate_states,
            _LOAD_KIND_BY_METRIC,
            strict=True,
        )
        invalid_titles, invalid_documents = (
            df.where("reason IS NOT NULL").drop("document", "is_faulty")
            for df in (titles, parsed_df)
        )
        run_concurrently(
            warehouse.spark,
            *(partial(_write_pending_states, *args, folder) for args in pending_writes),
            lambda: warehouse.staged_titles.append_missing(accepted_titles),
            lambda: warehouse.staged_stats.append_missing(
                _filter_accepted_rows(documents, "stats", loads)
            ),
            lambda: warehouse.quarantine.put(REJECTED_TITLES, invalid_titles, run_id),
            lambda: warehouse.quarantine.put(
                REJECTED_DOCUMENTS, invalid_documents, run_id
            ),
        )
        _build_load_summary(loads, folder).write.parquet(
            f"{folder}/ledger", "overwrite"
        )


def _publish_pending_states(
    warehouse: Warehouse, folder: str, append: Callable[..., int]
) -> None:
    """Append a committed run's states to the history tables, unless already applied."""
    spark = warehouse.spark
    journal = StepJournal(warehouse.spark, folder)
    if journal.has("commit") and not journal.has("applied"):
        states = (
            spark.read.parquet(f"{folder}/{name}") for name in _LOAD_KIND_BY_METRIC
        )
        pairs = zip(warehouse.history_tables, states, strict=True)
        journal.once(
            "applied",
            lambda: run_concurrently(spark, *(partial(append, *p) for p in pairs)),
        )


def _load_id(kind: str) -> Column:
    """Build a string load ID that is unique across load kinds and handles null dates."""
    load_time = col("load_date").cast("date") if kind == "stats" else col("load_date")
    return concat_ws(" ", lit(kind), load_time.cast("string")).alias("load")


def _summarize_load_validation(validated_df: DataFrame, kind: str) -> DataFrame:
    return validated_df.groupBy(_load_id(kind), lit(kind).alias("kind")).agg(
        expr("min(load_date) AS load_time"),
        expr("count(*) AS records"),
        expr("count(reason) AS bad_records"),
        expr("count(reason) = 0 AS accepted"),
    )


def _filter_accepted_rows(df: DataFrame, kind: str, loads: DataFrame) -> DataFrame:
    keyed_df = df.select("*", _load_id(kind))
    return keyed_df.join(loads.where("accepted"), "load", "left_semi").drop(
        "load", "reason"
    )


def _write_pending_states(
    history: CatalogTable, states: DataFrame, name: str, folder: str
) -> None:
    new_states(history, states).write.parquet(f"{folder}/{name}", "overwrite")


def _build_load_summary(loads: DataFrame, folder: str) -> DataFrame:
    new_state_dfs = (
        loads.sparkSession.read.parquet(f"{folder}/{name}").select(
            _load_id(kind), lit(name)
        )
        for name, kind in _LOAD_KIND_BY_METRIC.items()
    )
    count_exprs = (
        count_if(col("history") == name).alias(name) for name in _LOAD_KIND_BY_METRIC
    )
    counts_df = (
        reduce(DataFrame.union, new_state_dfs)
        .toDF("load", "history")
        .groupBy("load")
        .agg(*count_exprs)
    )
    return (
        loads.join(counts_df, "load", "left")
        .fillna(0, list(_LOAD_KIND_BY_METRIC))
        .drop("load")
    )
