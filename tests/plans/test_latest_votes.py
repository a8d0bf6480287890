"""Tests for selecting the latest vote count per score at timestamp and integer boundary values."""

from snapshotlake.plans.report import pivot_latest_votes, votes_by_day, votes_by_title
from tests.support import make_df, collect_sorted

MOST, LEAST = 2**31 - 1, -(2**31)

STATES = [
    (1, MOST, "2024-03-10 02:30:00"),
    (1, LEAST, "2024-03-10 02:30:00.000001"),
    (2, MOST - 1, "9999-12-31 23:59:59.999999"),
    (2, MOST, "9999-12-31 23:59:59.999999"),
    (2, 5, None),
    (3, 7, "0001-01-01 00:00:00"),
    (3, 8, None),
    (3, 9, None),
    (4, None, "1969-12-31 23:59:59"),
    (4, LEAST, "1969-12-31 23:59:59"),
    # The first of these two timestamps falls in a DST gap in the session time zone.
    (5, 2, "2024-03-10 02:45:00"),
    (5, 1, "2024-03-10 03:15:00"),
]


def test_latest_votes_are_selected_by_microsecond_timestamp_then_vote_count(spark):
    scores_df = make_df(
        spark, "anime_id bigint, votes int, loaded string", STATES
    ).selectExpr("*", "1 AS score", "CAST(loaded AS TIMESTAMP_NTZ) AS load_date")

    def collect_votes_by_id(votes_df):
        return dict(collect_sorted(votes_df, "anime_id", "votes_1"))

    expected = {1: LEAST, 2: MOST, 3: 7, 4: LEAST, 5: 1}
    assert collect_votes_by_id(votes_by_day(scores_df)) == expected
    assert collect_votes_by_id(pivot_latest_votes(scores_df, ["anime_id"])) == expected
    assert collect_votes_by_id(votes_by_title(scores_df)) == expected | {2: 5, 3: 9}
