"""Test cases for the streaming queries. Rows arrive in the listed order across several micro-batches."""

from tests.worked.cases import (
    QueryCase,
    make_timestamp,
    day,
    make_stats_document,
    no_data,
    make_catalog_record,
    make_response,
    staged,
)

CASES = {
    "stream_join_snapshots": QueryCase(
        "mal_id title total",
        [(1, "A", 5), (1, "A", None), (1, "B", 5), (1, "B", None), (2, "C", 7)],
        catalog_snapshots=[
            *(make_catalog_record(1, 1, t) for t in "AB"),
            make_catalog_record(1, None),
            make_catalog_record(2, 2, "C"),
        ],
        stats_snapshots=[
            make_stats_document(2, 2, 7),
            make_stats_document(1, 1, 5),
            make_stats_document(2, 1, 6),
            no_data(1, 1),
        ],
    ),
    "stream_daily_audience": QueryCase(
        "day readings first_total last_total peak_total",
        [(day(1), 5, 3, 6, 9), (day(2), 1, -3, -3, -3)],
        staged_stats=[
            *(
                staged(1, make_timestamp(1, 23), total=total)
                for total in (6, 5, "99", 2**31)
            ),
            staged(1, make_timestamp(2), total=-2.5),
            staged(1, make_timestamp(1, 12), total=9),
            *(staged(1, make_timestamp(1), total=total) for total in (4, 2.5, 3)),
            staged(1, make_timestamp(1, 23), total=6),
            staged(1, None, total=1),
        ],
    ),
    "stream_retry_recovery": QueryCase(
        "mal_id throttled_at throttles wait_seconds",
        [
            (1, make_timestamp(1, seconds=1), 2, 4.5),
            (2, make_timestamp(1), 1, 0.0),
            (3, make_timestamp(1), 1, None),
        ],
        stats_responses=[
            make_response(1, 200, 3, seconds=5.5),
            make_response(1, 429, 2, seconds=7),
            make_response(2, 200),
            make_response(1, 200, 1, seconds=0),
            make_response(3, 429),
            make_response(3, 500, 2, seconds=1),
            make_response(2, 429),
            make_response(1, 429, 1, seconds=1),
            make_response(1, 429, 1, seconds=2),
        ],
    ),
    "stream_current_catalog": QueryCase(
        "mal_id title first_seen last_seen records",
        [(1, None, day(1), day(5), 3)],
        catalog_snapshots=[
            make_catalog_record(5, 1, "A"),
            make_catalog_record(5, 1, None),
            make_catalog_record(1, 1),
            make_catalog_record(9, None),
        ],
    ),
    "stream_throttle_windows": QueryCase(
        "window_start responses throttled failed",
        [
            (make_timestamp(1, minutes=-20), 1, 1, 0),
            (make_timestamp(1, minutes=-10), 3, 1, 1),
            (make_timestamp(1), 3, 1, 1),
            (make_timestamp(1, minutes=10), 2, 0, 1),
        ],
        stats_responses=[
            make_response(1, 200, seconds=600),
            make_response(2, 503, seconds=600),
            make_response(3, 429, seconds=599.999999),
        ],
    ),
}
