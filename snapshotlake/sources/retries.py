"""Fetch responses over multiple attempts, retrying only the throttled requests."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from snapshotlake.operators.counting import observe_count
from snapshotlake.schemas import INT, STRING, struct
from snapshotlake.session import run_concurrently
from snapshotlake.sources.journal import StepJournal
from snapshotlake.sources.service import OK, THROTTLED, FetchFn
from snapshotlake.sources.storage import Storage

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 10


class ServiceUnavailable(RuntimeError):
    """Raised when the service is unreachable or does not report its catalog page count."""


def fetch_with_retries(
    requests: DataFrame,
    ask: FetchFn,
    folder: str,
    max_attempts: int = MAX_ATTEMPTS,
    parts: int = 1,
    must_answer: bool = False,
) -> DataFrame:
    """Send requests, retrying throttled ones until ``max_attempts``, and return all responses.

    The result adds ``status``, ``body``, ``attempt`` and ``is_final`` to the request columns.
    Requests are written once, into ``parts`` partitions that are fetched sequentially. Each
    attempt's responses are checkpointed under ``folder`` before they are read, so neither plan
    recomputation nor a restart with the same directory resends a completed attempt.

    If ``must_answer`` is set, a request with no response raises ``ServiceUnavailable`` and leaves
    the attempt incomplete, so a restart resends it. Otherwise the request is treated as failed.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    spark = requests.sparkSession
    journal = StepJournal(requests.sparkSession, folder)
    schema = StructType(
        [*requests.schema, *struct(status=INT, body=STRING, attempt=INT)]
    )
    reader = spark.read.schema(schema)

    def write_requests() -> list[str]:
        partition_col = pmod(xxhash64(*requests.columns), lit(parts))
        partitioned_df = requests.withColumn("part", partition_col).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(
            f"{folder}/requests", "overwrite", partitionBy="part"
        )
        return [
            name for name in Storage(spark).names(f"{folder}/requests") if "=" in name
        ]

    for partition in journal.once("requests", write_requests):
        log.info("fetching %s of %d", partition, parts)
        pending_df = spark.read.schema(requests.schema).parquet(
            f"{folder}/requests/{partition}"
        )
        for attempt in range(1, max_attempts + 1):
            path = f"{folder}/responses/{partition}/attempt={attempt}"
            send = partial(_send, ask, pending_df, attempt, path, must_answer)
            if not journal.once(f"{partition}-attempt-{attempt}", send):
                break
            pending_df = (
                reader.parquet(path)
                .where(f"status = {THROTTLED}")
                .select(requests.columns)
            )

    Storage(spark).make_folder(f"{folder}/responses")
    is_final_expr = (
        f"attempt = {max_attempts} OR NOT status <=> {THROTTLED} AS is_final"
    )
    return reader.parquet(f"{folder}/responses").selectExpr(
        *schema.names, is_final_expr
    )


def store_outcomes(responses: DataFrame, folder: str) -> None:
    """Write each request's final response once, to ``succeeded`` or ``failed`` under ``folder``."""
    final_df = responses.where("is_final").drop("is_final")
    succeeded_df = final_df.where(f"status = {OK}")
    failed_df = final_df.where(f"NOT status <=> {OK}").drop("body").hint("rebalance")
    run_concurrently(
        responses.sparkSession,
        lambda: succeeded_df.write.mode("overwrite").parquet(f"{folder}/succeeded"),
        lambda: failed_df.write.mode("overwrite").parquet(f"{folder}/failed"),
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Count total, successful, throttled and failed requests per ``run_date`` and attempt."""
    counts_df = responses.groupBy("run_date", "attempt").agg(
        expr("count(*) AS asked"),
        expr(f"count_if(status = {OK}) AS succeeded"),
        expr(f"count_if(status = {THROTTLED}) AS throttled"),
    )
    running_total = F.sum("succeeded").over(
        Window.partitionBy("run_date").orderBy("attempt")
    )
    return counts_df.withColumns(
        {
            "failed": expr("asked - succeeded - throttled"),
            "succeeded_so_far": running_total,
        }
    )


def _send(
    ask: FetchFn, requests: DataFrame, attempt: int, path: str, must_answer: bool
) -> int:
    """Run one attempt, write its responses and return the number of throttled requests."""
    throttled = observe_count(ask(requests, attempt), f"status = {THROTTLED}")
    no_response = observe_count(throttled.rows, "status IS NULL")
    no_response.rows.write.mode("overwrite").parquet(path)
    if must_answer and no_response.count:
        raise ServiceUnavailable(
            f"the connection was lost with {no_response.count} requests to go"
        )
    return throttled.count
