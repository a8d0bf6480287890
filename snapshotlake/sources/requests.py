"""Build the request DataFrames for a crawl and report the status of each request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull

from snapshotlake.functions.keys import (
    PAGE_PATH,
    STATISTICS_PATH,
    object_key,
    request_path,
)
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.ordering import number_rows
from snapshotlake.operators.skew import lookup_join
from snapshotlake.schemas import BIGINT, STATS_DATASET, struct
from snapshotlake.sources.service import OK, THROTTLED, get_final_responses

_PAGINATION = struct(pagination=struct(last_visible_page=BIGINT))
_PAGES_PER_BLOCK = 100_000


def get_page_counts(responses: DataFrame) -> DataFrame:
    """Return the maximum page count in successful responses per ``run_date``, as ``pages``."""
    pages_df = with_parsed_json(
        responses.where(f"status = {OK}"), "page_body", "body", _PAGINATION
    )
    return pages_df.groupBy("run_date").agg(
        expr("max(TRY_CAST(page_body.pagination.last_visible_page AS INT)) AS pages")
    )


def build_page_requests(page_counts_df: DataFrame) -> DataFrame:
    """Explode ``run_date`` and ``pages`` into one request per page, with its ``path``.

    Page ranges are split into blocks first so that large ranges are exploded in parallel.
    """
    num_partitions = page_counts_df.sparkSession.sparkContext.defaultParallelism
    blocks_df = page_counts_df.where("pages >= 1").selectExpr(
        "run_date",
        "pages",
        f"explode(sequence(1L, pages, {_PAGES_PER_BLOCK})) AS first",
    )
    pages_df = blocks_df.repartition(num_partitions, "run_date", "first").selectExpr(
        "run_date",
        f"explode(sequence(int(first), int(least(first + {_PAGES_PER_BLOCK - 1}, pages)))) AS page",
    )
    return pages_df.withColumn("path", request_path(PAGE_PATH, "page"))


def page_progress(responses: DataFrame) -> DataFrame:
    """Return each run's expected page requests with their response count and ``outcome``."""
    final_df = get_final_responses(responses.drop("body"), "page", responses=count("*"))
    return (
        build_page_requests(get_page_counts(responses))
        .join(final_df, ["run_date", "page"], "left")
        .selectExpr(
            "run_date",
            "page",
            "path",
            "coalesce(responses, 0) AS responses",
            f"""CASE WHEN status IS NULL THEN 'not_asked' WHEN status = {THROTTLED} THEN 'throttled'
                     WHEN status = {OK} THEN 'ok' ELSE 'failed' END AS outcome""",
        )
    )


def statistics_progress(catalog_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return a numbered statistics request and ``landed`` flag per catalog record with an ID."""
    keys = ["snapshot_date", "mal_id"]
    catalog_ids_df = catalog_df.where("mal_id IS NOT NULL").select("record_no", *keys)
    landed_df = (
        stats_df.where("data IS NOT NULL")
        .selectExpr(*keys, "true AS landed")
        .distinct()
    )
    requests = number_rows(catalog_ids_df, ["snapshot_date"], ["record_no"], "position")
    return lookup_join(requests, landed_df, keys, "left").select(
        "record_no",
        "snapshot_date",
        "position",
        "mal_id",
        request_path(STATISTICS_PATH, "mal_id").alias("path"),
        object_key(STATS_DATASET, "snapshot_date").alias("target_key"),
        isnotnull("landed").alias("landed"),
    )
