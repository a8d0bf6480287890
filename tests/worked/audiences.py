"""Test cases for the daily statistics queries."""

from snapshotlake.schemas import AIRING, FINISHED
from tests.worked.cases import (
    QueryCase,
    day,
    make_stats_document,
    no_data,
    make_catalog_record,
)


def make_daily_vote_documents(mal_id, score, counts):
    return [
        make_stats_document(n, mal_id, votes=[(score, votes)])
        for n, votes in enumerate(counts, start=1)
    ]


def make_uniform_histogram(first_percentage):
    return [(1, 1, first_percentage), *((score, 1, 10.0) for score in range(10, 1, -1))]


CASES = {
    "finale_effect": QueryCase(
        "mal_id finale_date before_date after_date watching_before completed_gain conversion",
        [
            (1, day(10), day(3), day(17), 40, 30, 0.75),
            (2, day(10), None, None, None, None, None),
            (3, day(10), day(9), day(11), 0, 5, None),
        ],
        catalog_snapshots=[
            *(make_catalog_record(1, mal_id, status=AIRING) for mal_id in (1, 2, 3, 4)),
            *(
                make_catalog_record(10, mal_id, status=FINISHED)
                for mal_id in (1, 2, 3, 4)
            ),
            make_catalog_record(10, 4, status=AIRING),
            make_catalog_record(11, 1, status=FINISHED),
        ],
        stats_snapshots=[
            make_stats_document(3, 1, watching=40, completed=10),
            make_stats_document(9, 1, watching=None),
            make_stats_document(11, 1, completed=20),
            make_stats_document(17, 1, completed=40),
            *(make_stats_document(day_num, 2, watching=9) for day_num in (2, 10, 18)),
            make_stats_document(8, 3, watching=9),
            make_stats_document(9, 3),
            make_stats_document(11, 3, completed=5),
        ],
    ),
    "audience_growth": QueryCase(
        "snapshot_date total gap_days gain gain_per_day gain_7d",
        [
            (day(1), 10, None, None, None, None),
            (day(2), 20, 1, 10, 10.0, 10),
            (day(8), 17, 6, -3, -0.5, 7),
            (day(9), 18, 1, 1, 1.0, -2),
        ],
        stats_snapshots=[
            make_stats_document(day_num, 1, total)
            for day_num, total in [
                (1, 10),
                (2, 99),
                (2, 20),
                (2, None),
                (8, 17),
                (9, 18),
            ]
        ],
    ),
    "trending_titles": QueryCase(
        "week_start place mal_id title gain total",
        [
            (day(1), 1, 1, "Sunday", 5, 15),
            *((day(1), n, n, None, 5, 15) for n in range(2, 21)),
        ],
        stats_snapshots=[
            *(make_stats_document(1, mal_id, 10) for mal_id in range(1, 23)),
            *(make_stats_document(7, mal_id, 15) for mal_id in range(1, 22)),
            make_stats_document(8, 22, 500),
            make_stats_document(9, 22, 500),
        ],
        catalog_snapshots=[
            *(make_catalog_record(7, 1, title) for title in ("Zoo", "Sunday", None)),
            make_catalog_record(8, 1, "Monday"),
        ],
    ),
    "rank_moves": QueryCase(
        "snapshot_date mal_id rank previous_rank move",
        [
            (day(1), 1, 1, None, None),
            (day(1), 2, 1, None, None),
            (day(1), 3, 3, None, None),
            (day(4), 1, 2, 1, -1),
            (day(4), 3, 1, 3, 2),
            (day(5), 2, 1, None, None),
        ],
        stats_snapshots=[
            *(
                make_stats_document(1, mal_id, total)
                for mal_id, total in [(1, 9), (2, 9), (3, 1)]
            ),
            make_stats_document(2, 1, None),
            *(
                make_stats_document(4, mal_id, total)
                for mal_id, total in [(1, 9), (3, 10)]
            ),
            make_stats_document(5, 2),
        ],
    ),
    "audience_concentration": QueryCase(
        "snapshot_date titles members top_share gini",
        [
            (day(1), 2, 100, 0.75, 0.25),
            (day(2), 100, 100, 0.01, 0),
            (day(3), 101, 101, 2 / 101, 0),
        ],
        stats_snapshots=[
            *(
                make_stats_document(1, mal_id, total)
                for mal_id, total in enumerate([25, 75, -1])
            ),
            *(make_stats_document(2, mal_id, 1) for mal_id in range(100)),
            *(make_stats_document(3, mal_id, 1) for mal_id in range(101)),
        ],
    ),
    "premiere_cohorts": QueryCase(
        "week titles observations watching_share",
        [(-1, 1, 1, 0.07), (0, 1, 2, 0.11), (1, 1, 1, 0.15), (26, 1, 1, 0.07)],
        catalog_snapshots=[
            make_catalog_record(day_num, mal_id, aired_from=premiere)
            for mal_id, premiere in [
                (1, "2024-01-08T23:00:00-05:00"),
                (2, "2023-07-03"),
            ]
            for day_num in (7, 8, 14, 15)
        ],
        stats_snapshots=[
            make_stats_document(day_num, mal_id, 100, watching=day_num)
            for mal_id in (1, 2)
            for day_num in (7, 8, 14, 15)
        ],
    ),
    "fit_growth_trends": QueryCase(
        "mal_id observations first_day slope intercept r_squared",
        [(1, 3, day(2), 2.0, 10.0, 1.0), (2, 3, day(1), 0.0, 7.0, None)],
        stats_snapshots=[
            *(
                make_stats_document(day_num, 1, total)
                for day_num, total in [(2, 10), (3, 12), (7, 20)]
            ),
            *(make_stats_document(day_num, 2, 7) for day_num in (1, 2, 3)),
            *(make_stats_document(day_num, 3, 7) for day_num in (1, 2, 2)),
        ],
    ),
    "vote_summary": QueryCase(
        "mal_id votes mean_score stddev_score median_score mode_score",
        [(1, 4, 5.0, 3.0, 2, 2), (3, 1, 10.0, 0.0, 10, 10)],
        stats_snapshots=[
            make_stats_document(
                1, 1, votes=[(8, 2), (2, 1), (2, 1), (11, 50), (0, 50), (5, -1)]
            ),
            make_stats_document(1, 2, votes=[(5, 5)]),
            make_stats_document(1, 2, votes=[(5, 0)]),
            make_stats_document(1, 3, votes=[(10, 1)]),
        ],
    ),
    # Not flagged: title 2 gains only 49 votes, title 3 is at exactly 10x its baseline, title 4 has too little history.
    "vote_bursts": QueryCase(
        "mal_id snapshot_date score gain rate usual_rate",
        [(1, day(9), 10, 50, 50.0, 4.0)],
        stats_snapshots=[
            *make_daily_vote_documents(1, 10, [0, 1, 3, 6, 10, 15, 21, 61, 111]),
            *make_daily_vote_documents(2, 1, [0] * 8 + [49]),
            *make_daily_vote_documents(3, 1, [*range(0, 40, 5), 85]),
            *make_daily_vote_documents(4, 1, [0] * 7 + [500]),
            *make_daily_vote_documents(5, 2, [0] * 8 + [500]),
        ],
    ),
    "reverted_counter_states": QueryCase(
        "snapshot_date first_seen last_seen total",
        [(day(5), day(1), day(2), 1), (day(7), day(3), day(3), 2)],
        stats_snapshots=[
            make_stats_document(day_num, 1, total)
            for day_num, total in enumerate([1, 1, 2, None, 1, 1, 2], start=1)
        ],
    ),
    "stats_consistency_audit": QueryCase(
        "mal_id rule",
        [
            (1, "no_data"),
            (2, "counter"),
            (3, "counter"),
            (3, "total"),
            (4, "buckets"),
            (5, "buckets"),
            (7, "percentage"),
        ],
        stats_snapshots=[
            no_data(1, 1),
            make_stats_document(1, 2, total=5, watching=None),
            make_stats_document(1, 3, dropped=-1),
            make_stats_document(1, 4, scores=None),
            make_stats_document(1, 5, votes=make_uniform_histogram(99.0)[:9]),
            make_stats_document(1, 6, votes=make_uniform_histogram(10.05)),
            make_stats_document(1, 7, votes=make_uniform_histogram(10.06)),
        ],
    ),
    "score_disagreements": QueryCase(
        "mal_id score votes mean_score",
        [(1, 7.5, 1_000, 8.0)],
        catalog_snapshots=[
            make_catalog_record(1, n, score=s)
            for n, s in [(1, 7.5), (2, 7.5), (3, 8.25)]
        ],
        stats_snapshots=[
            make_stats_document(1, n, votes=[(8, votes)])
            for n, votes in [(1, 1_000), (2, 999), (3, 1_000)]
        ],
    ),
    "history_growth": QueryCase(
        "history snapshot_date offered new",
        [
            ("counters", day(1), 2, 1),
            ("counters", day(2), 2, 1),
            ("scores", day(2), 2, 1),
        ],
        stats_snapshots=[
            make_stats_document(1, 1, 5),
            make_stats_document(1, 1, 5),
            make_stats_document(2, 1, 5, votes=[(1, 1), (2, None)]),
            make_stats_document(2, 1, 6, votes=[(1, 1)]),
            make_stats_document(2, 1, None),
        ],
    ),
}
