"""Test cases for the daily catalog queries."""

from snapshotlake.schemas import AIRING
from tests.samples import entry
from tests.worked.cases import QueryCase, day, make_catalog_record, make_response


def make_named_entries(*names):
    return [{"name": name} for name in names]


CASES = {
    "title_version_intervals": QueryCase(
        "version title valid_from valid_to days_seen",
        [
            (1, "A", day(1), day(4), 2),
            (2, None, day(4), day(9), 2),
            (3, "A", day(9), None, 1),
        ],
        catalog_snapshots=[
            make_catalog_record(day_num, 1, title)
            for day_num, title in [
                (1, "A"),
                (3, "B"),
                (3, "A"),
                (4, None),
                (5, None),
                (9, "A"),
            ]
        ],
    ),
    "catalog_change_feed": QueryCase(
        "snapshot_date mal_id previous_date change changed_fields",
        [
            (day(3), 1, day(1), "changed", "title,score"),
            (day(3), 2, day(1), "removed", None),
            (day(4), 2, day(3), "added", None),
        ],
        catalog_snapshots=[
            make_catalog_record(1, 1),
            make_catalog_record(1, 2),
            make_catalog_record(3, 1, "t", score=1.0),
            make_catalog_record(4, 1, "other"),
            make_catalog_record(4, 1, "t", score=1.0),
            make_catalog_record(4, 2),
        ],
    ),
    "catalog_quality_audit": QueryCase(
        "mal_id rule",
        [
            (None, "required"),
            (2, "status"),
            (2, "rating"),
            (3, "airing"),
            (4, "date"),
            (5, "date_order"),
        ],
        catalog_snapshots=[
            make_catalog_record(1, None, None, airing=None),
            make_catalog_record(1, 2, status=f"{AIRING} ", rating="G"),
            make_catalog_record(1, 3, status=AIRING),
            make_catalog_record(1, 4, aired_from="2023-02-29", aired_to="2019"),
            make_catalog_record(
                1, 5, aired_from="2024-02-29", aired_to="2024-02-28T23:59:59-12:00"
            ),
            make_catalog_record(
                1, 6, aired_from="2024-02-29T23:00:00", aired_to="2024-02-29T01:00:00"
            ),
        ],
    ),
    "genre_audience": QueryCase(
        "genre titles mean_score measured members dropped",
        [
            ("Drama", 2, 8.0, 1, 10, 1),
            ("drama", 1, 8.0, 1, 10, 1),
            (None, 1, None, 0, None, None),
        ],
        catalog_responses=[
            make_response(
                2,
                200,
                data=[
                    entry(
                        1,
                        score=8,
                        genres=make_named_entries("Drama", "drama", "Drama", 7),
                    )
                ],
            ),
            make_response(
                1,
                200,
                data=[
                    entry(1, genres=make_named_entries("Stale")),
                    {"mal_id": 4, "genres": []},
                ],
            ),
            make_response(
                3, 200, data=[entry(2, score="9", genres=make_named_entries("Drama"))]
            ),
            make_response(4, 200, data=[entry(3, genres=[1])]),
        ],
        stats_responses=[
            make_response(1, 429),
            make_response(1, 200, 2, data={"total": 10, "completed": 5, "dropped": 1}),
            make_response(2, 200, data={"total": 10, "completed": 5, "dropped": 1.0}),
            make_response(3, 500, data={"total": 10, "completed": 5, "dropped": 1}),
        ],
    ),
}
