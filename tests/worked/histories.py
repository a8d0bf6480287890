"""Test cases for queries over the title, counter and score history tables."""

from datetime import date

from tests.worked.cases import (
    QueryCase,
    make_timestamp,
    make_vote_bucket,
    day,
    make_counter_state,
    make_title_version,
)

# Three versions share the latest load date. The tiebreak prefers non-airing versions, then the title that sorts first.
TIED_VERSIONS = [
    make_title_version(1, "undated"),
    make_title_version(1, "Old", make_timestamp(1)),
    make_title_version(1, "A", make_timestamp(2), airing=True),
    make_title_version(1, "B", make_timestamp(2), status="won", rating="G"),
    make_title_version(1, "a", make_timestamp(2)),
]
TIED_STATES = [
    make_counter_state(1, None, total=99),
    make_counter_state(1, make_timestamp(2), total=10, watching=9),
    make_counter_state(1, make_timestamp(2), total=11, watching=1, completed=9),
    make_counter_state(1, make_timestamp(2), total=11, watching=2, completed=6),
]
TIED_BUCKETS = [
    make_vote_bucket(1, None, 1, 99),
    make_vote_bucket(1, make_timestamp(1), 10, 3),
    make_vote_bucket(1, make_timestamp(2, 1), 1, 50),
    make_vote_bucket(1, make_timestamp(2, 2), 1, 4),
    make_vote_bucket(1, make_timestamp(2, 2), 1, 5),
    make_vote_bucket(1, make_timestamp(3), 11, 7),
]

CASES = {
    "report_current": QueryCase(
        "anime_id anime_title versions total watching votes_1 votes_2 votes_10",
        [(1, "B", 5, 11, 2, 5, None, 3), (2, "Bare", 1, None, None, None, None, None)],
        title_history=[*TIED_VERSIONS, make_title_version(2, "Bare")],
        counter_history=[*TIED_STATES, make_counter_state(3, make_timestamp(1))],
        score_history=TIED_BUCKETS,
    ),
    "report_daily_current_names": QueryCase(
        "anime_title watching votes_1 load_date",
        [("B", watching, 5, day(2)) for watching in (1, 2, 9)],
        title_history=TIED_VERSIONS,
        counter_history=TIED_STATES,
        score_history=TIED_BUCKETS,
    ),
    "pivot_votes_by_day": QueryCase(
        "day votes_1 votes_10",
        [(day(1), None, 3), (day(2), 5, None)],
        score_history=TIED_BUCKETS,
    ),
    "pivot_votes_by_title": QueryCase(
        "day votes_1 votes_10", [(day(1), 99, 3)], score_history=TIED_BUCKETS
    ),
    "report_filled_daily": QueryCase(
        "anime_id day watching age_days votes_1 votes_10",
        [
            (1, day(2), 2, 0, 5, 3),
            (1, day(3), 2, 1, 5, 3),
            (1, day(4), 2, 2, 5, 8),
            (2, day(4), 7, 0, None, None),
        ],
        counter_history=[
            *TIED_STATES,
            make_counter_state(2, make_timestamp(4), watching=7),
        ],
        score_history=[
            *TIED_BUCKETS,
            make_vote_bucket(1, make_timestamp(4, 23), 10, 8),
            make_vote_bucket(1, make_timestamp(5), 1, 6),
        ],
    ),
    "counters_with_title_as_of": QueryCase(
        "total title title_since",
        [
            (1, None, None),
            (2, "Old", make_timestamp(1)),
            (3, "B", make_timestamp(2)),
            (4, None, None),
        ],
        title_history=TIED_VERSIONS,
        counter_history=[
            make_counter_state(1, make_timestamp(1, microseconds=-1), total=1),
            make_counter_state(1, make_timestamp(2, microseconds=-1), total=2),
            make_counter_state(1, make_timestamp(2), total=3),
            make_counter_state(1, None, total=4),
        ],
    ),
    "lost_title_updates": QueryCase(
        "id stored_favorites staged_favorites staged_score staged_at",
        [(1, 1, 3, None, make_timestamp(4)), (3, 1, None, None, make_timestamp(1))],
        title_history=[
            *(
                make_title_version(title_id, "T", make_timestamp(2), favorites=1)
                for title_id in (1, 2, 4)
            ),
            make_title_version(3, "T", favorites=1),
        ],
        staged_titles=[
            make_title_version(1, "T", make_timestamp(3), favorites=9),
            make_title_version(1, "T", make_timestamp(4), favorites=2, score=9.0),
            make_title_version(1, "T", make_timestamp(4), favorites=3),
            make_title_version(2, "T", make_timestamp(2), favorites=5),
            make_title_version(2, "t", make_timestamp(3), favorites=5),
            make_title_version(3, "T", make_timestamp(1)),
            make_title_version(4, "T", make_timestamp(3), favorites=5),
            make_title_version(4, "T", make_timestamp(4), favorites=1),
        ],
    ),
    "report_gaps": QueryCase(
        "anime_id versions counter_days score_days reason",
        [
            (2, 1, 0, 0, "no_counters"),
            (3, 1, 1, 0, "no_scores"),
            (4, 1, 1, 1, "no_common_day"),
            (5, 0, 1, 1, "no_title"),
        ],
        title_history=[make_title_version(title_id, "T") for title_id in (1, 2, 3, 4)],
        counter_history=[
            make_counter_state(2, None),
            *(
                make_counter_state(anime_id, make_timestamp(1, 23))
                for anime_id in (1, 3, 4, 5)
            ),
        ],
        score_history=[
            make_vote_bucket(1, make_timestamp(1), 10, 1),
            make_vote_bucket(3, make_timestamp(1), 11, 1),
            make_vote_bucket(4, make_timestamp(2), 1, 1),
            make_vote_bucket(5, make_timestamp(1), 1, 1),
        ],
    ),
    "score_bucket_domain": QueryCase(
        "score expected states titles first_seen last_seen",
        [
            (1, True, 4, 1, make_timestamp(2, 1), make_timestamp(2, 2)),
            *((score, True, 0, 0, None, None) for score in range(2, 10)),
            (10, True, 1, 1, make_timestamp(1), make_timestamp(1)),
            (11, False, 1, 1, make_timestamp(3), make_timestamp(3)),
        ],
        score_history=TIED_BUCKETS,
    ),
    # The scores of all 300 votes sum to 1,819, so the prior adds 1,819 / 3 to each title's score sum.
    "weighted_ranking": QueryCase(
        "anime_id votes mean_score weighted_score rank",
        [
            (1, 8, 35 / 8, (35 + 1819 / 3) / 108, 3),
            (2, 100, 8.0, (800 + 1819 / 3) / 200, 1),
            (3, 100, 8.0, (800 + 1819 / 3) / 200, 1),
            (4, 92, 2.0, (184 + 1819 / 3) / 192, 4),
        ],
        score_history=[
            *TIED_BUCKETS,
            *(make_vote_bucket(anime_id, None, 8, 100) for anime_id in (2, 3)),
            make_vote_bucket(4, make_timestamp(1), 2, 92),
            make_vote_bucket(5, make_timestamp(1), 5, 9),
            make_vote_bucket(5, make_timestamp(2), 5, 0),
        ],
    ),
    "audience_funnel_cube": QueryCase(
        "level status rating titles members started completion_rate",
        [
            ("all", None, None, 2, 2**31 + 10, 8, 0.75),
            ("status_rating", "won", "G", 1, 11, 8, 0.75),
            ("status_rating", None, "G", 1, 2**31 - 1, 0, None),
            ("status", "won", None, 1, 11, 8, 0.75),
            ("status", None, None, 1, 2**31 - 1, 0, None),
            ("rating", None, "G", 2, 2**31 + 10, 8, 0.75),
        ],
        title_history=[
            *TIED_VERSIONS,
            make_title_version(2, "T", rating="G"),
            make_title_version(3, "T"),
        ],
        counter_history=[
            *TIED_STATES,
            make_counter_state(2, None, total=2**31 - 1, plan_to_watch=5),
        ],
    ),
    "season_leaders": QueryCase(
        "quarter place id season_titles season_mean",
        [(1, 1, 4, 4, 7.5), (1, 2, 2, 4, 7.5), (1, 3, 3, 4, 7.5), (2, 1, 5, 1, 1.0)],
        title_history=[
            make_title_version(1, "T", aired_from=date(2020, 1, 1), score=7.0),
            make_title_version(
                2, "T", aired_from=date(2020, 2, 1), score=7.0, favorites=0
            ),
            make_title_version(
                3, "T", aired_from=date(2020, 2, 1), score=7.0, favorites=0
            ),
            make_title_version(4, "T", aired_from=date(2020, 3, 31), score=9.0),
            make_title_version(5, "T", aired_from=date(2020, 4, 1), score=1.0),
            make_title_version(6, "T", aired_from=date(2020, 4, 1), score=9.0),
            make_title_version(
                6, "Newer", make_timestamp(1), aired_from=date(2020, 4, 1)
            ),
        ],
    ),
    "titles_on_air": QueryCase(
        "month on_air premieres finales",
        [(date(2023, 11, 1), 2, 2, 0), (date(2023, 12, 1), 2, 1, 0), (day(1), 1, 0, 1)],
        title_history=[
            make_title_version(1, "open", airing=True, aired_from=date(2023, 11, 30)),
            make_title_version(2, "one day", aired_from=date(2023, 11, 1)),
            make_title_version(
                3, "new year", aired_from=date(2023, 12, 31), aired_to=day(1)
            ),
            make_title_version(4, "reversed", aired_from=day(2), aired_to=day(1)),
            make_title_version(5, "too new", airing=True, aired_from=day(1)),
        ],
    ),
    "duplicate_titles": QueryCase(
        "name_key id ids first_id spellings",
        [("café x", 1, 2, 1, 3), ("café x", 2, 2, 1, 3)],
        title_history=[
            make_title_version(1, "Café X"),
            make_title_version(1, "café x"),
            make_title_version(2, " CAFÉ\t\nx "),
            make_title_version(3, "cafe x"),
            make_title_version(3, "Cafe X"),
            make_title_version(4, " "),
            make_title_version(5, ""),
        ],
    ),
    "title_alias_groups": QueryCase(
        "id group_id group_size names",
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1), (5, 5, 1, 0)],
        title_history=[
            make_title_version(*pair)
            for pair in [
                (1, "A"),
                (3, "A"),
                (3, "B"),
                (2, "B"),
                (4, "a"),
                (4, ""),
                (5, ""),
            ]
        ],
    ),
}
