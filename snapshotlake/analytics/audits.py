"""Data quality checks on snapshots and staging tables, to run before promotion."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    concat,
    exists,
    explode,
    expr,
    flatten,
    forall,
    format_string,
    isnull,
    lag,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
)

from snapshotlake.analytics.latest import get_latest_per_day, daily_title_window
from snapshotlake.analytics.votes import summarize_daily_votes
from snapshotlake.functions.columns import any_of, sum_of
from snapshotlake.functions.dates import (
    calendar_day,
    is_invalid_date,
    parse_date_prefix,
)
from snapshotlake.operators.census import count_json_values
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.rules import explode_violations
from snapshotlake.plans.promotion import HAS_INVALID_BUCKET, HAS_INVALID_COUNTER, unfold
from snapshotlake.schemas import (
    AIRING,
    COUNTERS,
    LIST_STATES,
    RATINGS,
    SCORES,
    STATUSES,
    STORED_BUCKET,
    VARIANT,
)
from snapshotlake.sources.objects import dated_objects

# The API rounds percentages to one decimal place, which introduces an error of up to 0.05.
PERCENTAGE_TOLERANCE = 0.051

_FINDING_COLUMNS = ("record_no", "rule", "snapshot_date", "mal_id")


def find_catalog_violations(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog record and violated ``rule``."""
    rules = {
        "required": expr("mal_id IS NULL OR title IS NULL OR airing IS NULL"),
        "status": ~col("status").isin(*STATUSES),
        "rating": ~col("rating").isin(*RATINGS),
        "airing": expr(f"airing <> (status = '{AIRING}')"),
        "date": is_invalid_date("aired_from") | is_invalid_date("aired_to"),
        "date_order": parse_date_prefix("aired_to") < parse_date_prefix("aired_from"),
    }
    return explode_violations(catalog, rules).select(*_FINDING_COLUMNS)


def find_statistics_violations(documents: DataFrame) -> DataFrame:
    """Return one row per statistics document and violated ``rule``."""
    data = col("data")
    buckets = col("data.scores")
    has_all_scores = sort_array(buckets["score"]) == lit(list(SCORES)).cast(
        "array<bigint>"
    )
    has_valid_values = forall(
        buckets, lambda b: (b["votes"] >= 0) & b["percentage"].isNotNull()
    )
    with_metrics = documents.withColumns(
        {
            "is_complete": (has_all_scores & has_valid_values).eqNullSafe(True),
            "all_votes": aggregate(buckets["votes"], lit(0.0), lambda acc, x: acc + x),
        }
    )

    def exceeds_tolerance(bucket: Column) -> Column:
        expected_percentage = try_divide(100.0 * bucket["votes"], "all_votes")
        return F.abs(bucket["percentage"] - expected_percentage) > PERCENTAGE_TOLERANCE

    has_invalid_counter = any_of(
        data[name].isNull() | (data[name] < 0) for name in COUNTERS
    )
    is_complete = col("is_complete")
    is_empty = array_size(buckets).eqNullSafe(0)
    rules = {
        "no_data": data.isNull(),
        "counter": data.isNotNull() & has_invalid_counter,
        "total": data["total"]
        != sum_of(data[name].cast("decimal(20)") for name in LIST_STATES),
        "buckets": data.isNotNull() & ~is_complete & ~is_empty,
        "percentage": is_complete & exists(buckets, exceeds_tolerance),
    }
    return explode_violations(with_metrics, rules).select(*_FINDING_COLUMNS)


def find_counter_reversions(documents: DataFrame) -> DataFrame:
    """Find days whose final counters revert to an earlier state, indicating a stale response."""
    complete = documents.where(
        " AND ".join(f"data.{name} IS NOT NULL" for name in COUNTERS)
    )
    state_window = daily_title_window(*COUNTERS)
    return (
        get_latest_per_day(complete, **{name: f"data.{name}" for name in COUNTERS})
        .withColumn("previous_day", lag("snapshot_date").over(daily_title_window()))
        .withColumn("first_seen", F.min("snapshot_date").over(state_window))
        .withColumn("last_seen", lag("snapshot_date").over(state_window))
        .where("last_seen < previous_day")
        .select("mal_id", "snapshot_date", "first_seen", "last_seen", "total")
    )


def find_score_discrepancies(
    catalog: DataFrame, documents: DataFrame, min_votes: int, tolerance: float
) -> DataFrame:
    """Find days when a title's catalog score and mean vote differ by more than ``tolerance``.

    The two come from different endpoints. With at least ``min_votes``, the service's weighting no
    longer explains a difference: either a response was stale or the service discounts some votes.
    """
    vote_stats = summarize_daily_votes(documents).where(col("votes") >= min_votes)
    return (
        get_latest_per_day(catalog, "score")
        .join(vote_stats, ["mal_id", "snapshot_date"])
        .select("mal_id", "snapshot_date", "score", "votes", "mean_score")
        .where(F.abs(col("score") - col("mean_score")) > tolerance)
    )


def parse_staged_documents(staged: DataFrame) -> DataFrame:
    """Parse staged documents for the two checks below, keeping details only for invalid rows."""
    return unfold(staged).withColumn("document", expr("IF(is_faulty, document, NULL)"))


def summarize_staging_errors(parsed: DataFrame) -> DataFrame:
    """Count documents by error type per load day, and flag error-free days as ``accepted``."""
    return parsed.groupBy(calendar_day("load_date").alias("load_day")).agg(
        expr("count(*) AS documents"),
        expr("count_if(anime_id IS NULL) AS null_ids"),
        expr("count_if(is_faulty AND document IS NULL) AS unreadable"),
        expr(
            f"count_if(document IS NOT NULL AND ({HAS_INVALID_COUNTER})) AS bad_counters"
        ),
        expr(f"count_if({HAS_INVALID_BUCKET}) AS bad_histograms"),
        expr("NOT some(is_faulty) AS accepted"),
    )


def find_staging_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid ``field`` of each document, with its ``value`` and ``reason``."""
    reason_expr = """CASE
        WHEN field = 'anime_id' OR is_variant_null(found) THEN 'null'
        WHEN field = 'scores' THEN IF(scores IS NULL, 'null', 'not a JSON object')
        WHEN found IS NULL THEN 'absent'
        WHEN schema_of_variant(found) = 'STRING' THEN 'quoted'
        WHEN schema_of_variant(found) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN 'out of range'
        ELSE 'not a number' END AS reason"""
    value_expr = "IF(field = 'scores', scores, to_json(found)) AS value"
    return (
        with_parsed_json(parsed.where("is_faulty"), "untyped", "scores", VARIANT)
        .withColumn("field", explode(_invalid_fields()))
        .withColumn(
            "found", expr("IF(field LIKE '$%', try_variant_get(untyped, field), NULL)")
        )
        .selectExpr("anime_id", "load_date", "field", value_expr, reason_expr)
    )


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Count each JSON ``path`` and value ``kind`` in landed records, with first and last dates."""
    counts = count_json_values(
        dated_objects(objects), "content", ["dataset", "snapshot_date"]
    )
    return counts.groupBy("dataset", "path", "kind").agg(
        expr("sum(occurrences) AS occurrences"),
        expr("min(snapshot_date) AS first_day"),
        expr("max(snapshot_date) AS last_day"),
    )


def _invalid_fields() -> Column:
    """Build an array of the names of invalid staged columns and JSON paths of invalid values."""
    document = col("document")

    def get_null_paths(parent: Column, prefix: Column, names: Iterable[str]) -> Column:
        paths = {name: concat(prefix, lit(f".{name}")) for name in names}
        return array(
            *(when(parent[name].isNull(), path) for name, path in paths.items())
        )

    def get_bucket_errors(bucket: Column, index: Column) -> Column:
        return get_null_paths(
            bucket, format_string("$.scores[%s]", index), STORED_BUCKET
        )

    row_errors = array(
        when(isnull("anime_id"), "anime_id"), when(document.isNull(), "scores")
    )
    counter_errors = when(
        document.isNotNull(), get_null_paths(document, lit("$"), COUNTERS)
    )
    histogram_errors = flatten(transform(document["scores"], get_bucket_errors))
    return array_compact(
        flatten(array_compact(array(row_errors, counter_errors, histogram_errors)))
    )
