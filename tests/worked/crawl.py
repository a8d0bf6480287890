"""Test cases for the crawl monitoring and planning queries."""

from tests.samples import entry
from tests.worked.cases import (
    QueryCase,
    make_timestamp,
    day,
    make_stats_document,
    no_data,
    make_catalog_record,
    make_response,
)


def minute(number, *statuses):
    return [make_response(1, status, seconds=60 * number + 59) for status in statuses]


# ID 1 succeeds on attempt 1, so attempt 2 is redundant. ID 2 fails, and ID 3 is throttled after midnight.
LOG = [
    make_response(1, 500, attempt=2),
    make_response(1, 200),
    make_response(2, 429),
    make_response(2, 404, attempt=2),
    make_response(2, 200, attempt=2, data={}),
    make_response(3, 429, seconds=90_000),
]

CASES = {
    "fetch_live_responses": QueryCase(
        "run_date mal_id status",
        [
            (day(5), 1, 200),
            (day(6), 1, 200),
            (day(5), 2, 404),
            (day(5), 3, 503),
            (day(5), 4, None),
        ],
        catalog_snapshots=[
            make_catalog_record(6, 1),
            *(make_catalog_record(5, n) for n in (1, 1, 2, 3, 4, None)),
        ],
        stats_responses=[*LOG, make_response(3, 503, run=2)],
    ),
    "crawl_health": QueryCase(
        "endpoint requests ok failed unanswered responses throttled_share max_attempt ended_at",
        [("stats", 3, 1, 1, 1, 6, 1 / 3, 2, make_timestamp(2, 1))],
        stats_responses=LOG,
    ),
    "failed_requests": QueryCase(
        "page mal_id status reason",
        [
            (2, None, 200, "unusable body"),
            (None, 1, 200, "unusable body"),
            (None, 2, 404, "error status"),
            (None, 3, 429, "throttled"),
        ],
        catalog_responses=[
            make_response(1, 200, data=[]),
            make_response(2, 200, data={}),
        ],
        stats_responses=[*LOG, make_response(4, 200, data={})],
    ),
    # An episode spans a gap of five healthy minutes but not six. A minute with exactly 20% throttled is healthy.
    "throttle_episodes": QueryCase(
        "first_minute last_minute rough_minutes responses throttled",
        [
            (make_timestamp(1), make_timestamp(1, minutes=6), 2, 5, 2),
            (make_timestamp(1, minutes=13), make_timestamp(1, minutes=13), 1, 1, 1),
        ],
        catalog_responses=minute(0, 429) + minute(13, 429),
        stats_responses=minute(6, 429, 200, 200, 200)
        + minute(9, 429, 200, 200, 200, 200),
    ),
    "page_overlaps": QueryCase(
        "mal_id listings first_page last_page",
        [(1, 3, 1, 3)],
        catalog_responses=[
            make_response(1, 200, data=[*map(entry, [1, 1, 2, 2, None])]),
            make_response(2, 500, data=[entry(2)]),
            make_response(3, 200, data=[entry(1), entry(None)]),
        ],
    ),
    "snapshot_coverage": QueryCase(
        "snapshot_date matched without_stats without_title extra_records extra_documents coverage",
        [(day(1), 1, 1, 0, 1, 0, 0.5), (day(2), 0, 0, 1, 0, 1, None)],
        catalog_snapshots=[
            make_catalog_record(1, mal_id) for mal_id in (1, 1, 2, None, None)
        ],
        stats_snapshots=[
            make_stats_document(1, 1),
            no_data(1, 2),
            make_stats_document(2, 1),
            make_stats_document(2, 1),
        ],
    ),
    "missed_crawl_spans": QueryCase(
        "first_day last_day missed_days measured_again",
        [(day(2), day(4), 2, day(5)), (day(6), day(6), 1, None)],
        catalog_snapshots=[
            make_catalog_record(day_num, 1) for day_num in (1, 2, 2, 4, 6)
        ],
        stats_snapshots=[
            make_stats_document(1, 1),
            no_data(2, 1),
            make_stats_document(5, 1),
        ],
    ),
    "plan_recrawl": QueryCase(
        "priority mal_id daily_change unseen_change",
        [(1, 4, None, None), (2, 1, 6.0, 6.0), (3, 2, 2.0, 6.0), (4, 3, 0.0, 0.0)],
        stats_snapshots=[
            *(
                make_stats_document(day_num, 1, total)
                for day_num, total in [(2, 10), (3, 16), (4, 10)]
            ),
            *(
                make_stats_document(day_num, 2, total)
                for day_num, total in [(1, 0), (2, 2)]
            ),
            *(make_stats_document(day_num, 3, 500) for day_num in (1, 4)),
            make_stats_document(4, 4),
        ],
    ),
}
