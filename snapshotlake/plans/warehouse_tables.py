"""Namespace and table definitions for the warehouse."""

from snapshotlake import schemas
from snapshotlake.sources.catalog import TableSpec

NAMESPACES = {
    "anime_stage": "Landed rows that wait for promotion",
    "anime": "Histories of titles, audiences and votes, and their report",
}

REPORT_NAME = "anime.anime_stats_and_scores"
REPORT_COMMENT = "Audience counters beside the vote histogram, per title and day"

_TITLE_ID_COMMENT = "Identifies the title at the source service"
_LOAD_DATE_COMMENT = "When the row was loaded, in UTC"

_TITLE_COMMENTS = {
    "id": _TITLE_ID_COMMENT,
    "title": "Name, exactly as served; not unique",
    "status": "Expected to be one of: " + "; ".join(schemas.STATUSES),
    "rating": "Age label, expected to be one of: " + "; ".join(schemas.RATINGS),
    "score": "The service's weighted mean vote; null while votes are few",
    "favorites": "Users who count the title among their favorites",
    "load_date": _LOAD_DATE_COMMENT,
    "airing": "Whether new episodes are being broadcast",
    "aired_from": "First day of broadcast",
    "aired_to": "Last day of broadcast",
}

STAGED_TITLES = TableSpec(
    "anime_stage.all_anime",
    schemas.STAGED_TITLES,
    "Catalog records as landed, unchecked",
    _TITLE_COMMENTS,
)

STAGED_STATS = TableSpec(
    "anime_stage.anime_stats_scores",
    schemas.STAGED_STATS,
    "Statistics documents as landed, unchecked",
    {
        "anime_id": _TITLE_ID_COMMENT,
        "scores": "The whole document as JSON: counters, and the histogram under scores",
        "load_date": _LOAD_DATE_COMMENT,
    },
)

TITLES = TableSpec(
    "anime.all_anime",
    schemas.TITLE_HISTORY,
    "Each version of a title, as first seen",
    _TITLE_COMMENTS,
    key=schemas.TITLE_KEY,
    bucket_by=schemas.TITLE_KEY,
)

COUNTERS = TableSpec(
    "anime.anime_stats",
    schemas.COUNTER_HISTORY,
    "Each distinct state of a title's audience counters, as first seen",
    {
        "anime_id": _TITLE_ID_COMMENT,
        "watching": "Users who are part-way through",
        "completed": "Users who have finished",
        "on_hold": "Users who have paused",
        "dropped": "Users who have given up",
        "plan_to_watch": "Users who mean to start",
        "total": "Users in any list state, as served and not recomputed",
        "load_date": _LOAD_DATE_COMMENT,
    },
    key=schemas.COUNTER_KEY,
    bucket_by=schemas.COUNTER_KEY,
    dated_by="load_date",
)

SCORES = TableSpec(
    "anime.anime_scores",
    schemas.SCORE_HISTORY,
    "Each distinct state of a title's vote buckets, as first seen",
    {
        "anime_id": _TITLE_ID_COMMENT,
        "score": "The bucket, normally 1 to 10",
        "votes": "Users who gave this score",
        "percentage": "The bucket's share of all votes, as served",
        "load_date": _LOAD_DATE_COMMENT,
    },
    key=schemas.SCORE_KEY,
    # Exclude doubles: Spark normalizes them in join keys, so the keys would not match the bucketing.
    bucket_by=("anime_id", "score", "votes"),
    dated_by="load_date",
)
