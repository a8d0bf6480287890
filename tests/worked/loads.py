"""Test cases for validating and applying staged loads and rebuilding from raw landing files."""

from tests.worked.cases import (
    QueryCase,
    make_timestamp,
    make_vote_bucket,
    day,
    make_landed_object,
    staged,
    make_counter_state,
    make_title_version,
)


def make_histogram(votes, score=1):
    return [{"score": score, "votes": votes, "percentage": 1}]


# Boundary values on both sides of the validation limits. The last JSON payload is intentionally truncated.
BORDERLINE = [
    staged(
        1,
        make_timestamp(1, 23),
        total=2147483647.4,
        watching=-2.5,
        scores=make_histogram(0.5),
    ),
    staged(2, make_timestamp(1), scores="no array"),
    staged(
        3,
        make_timestamp(2),
        total=2147483647.5,
        scores=[*make_histogram("1"), *make_histogram(2)],
    ),
    staged(None, make_timestamp(2), dropped=True),
    (5, '{"total": 1', None),
]

CASES = {
    "evolve_lake_schema": QueryCase(
        "table_name partition_path mal_id field number_value text_value boolean_value array_size",
        [
            ("all_anime", "2024/1/1", 1, "episodes", 12.0, None, None, None),
            ("all_anime", "2024/1/2", 1, "episodes", None, "?", None, None),
            ("all_anime", "2024/1/2", 1, "score", None, "N/A", None, None),
            ("all_anime", "2024/1/2", 1, "Title", None, None, True, None),
            ("anime_stats", "2024/1/2", None, "a.b", 1.0, None, None, None),
            ("anime_stats", "2024/1/2", None, "a_b", 2.5, None, None, None),
            ("anime_stats", "2024/1/2", None, "mal_id", None, None, None, 2),
            ("anime_scores", "2024/1/2", None, "trend.up", None, None, False, None),
        ],
        snapshot_files=[
            make_landed_object(
                "all_anime",
                1,
                [{"mal_id": 1, "title": "lost"}, {"mal_id": 1, "episodes": 12}],
            ),
            make_landed_object(
                "all_anime", 1, [{"mal_id": 1.0, "episodes": 3}], "b.json"
            ),
            make_landed_object(
                "all_anime",
                2,
                [{"mal_id": 1, "episodes": "?", "score": "N/A", "Title": True}],
            ),
            make_landed_object(
                "anime_stats",
                2,
                '[{"mal_id": "1", "data": {"a": {"b": 1, "c": null}, "a_b": 2.5, "mal_id": [7, 8],'
                ' "scores": [{"trend": {"up": false}}, 4]}}]',
            ),
        ],
    ),
    "compact_raw_archive": QueryCase(
        "folder position mal_id record",
        [
            (
                "other/compact/year=2024/month=1/day=2",
                1,
                7,
                '{"mal_id":  7, "a": null}',
            ),
            (
                "other/compact/year=2024/month=1/day=2",
                2,
                None,
                '{"mal_id": 7.0,"record":"}"}',
            ),
            (
                "other/compact/year=2024/month=1/day=2",
                3,
                None,
                '{"n": 0.' + "1" * 60 + "}",
            ),
        ],
        snapshot_files=[
            make_landed_object("other", 2, '[{"n": 0.' + "1" * 60 + "}]", "a.json"),
            make_landed_object(
                "other", 2, ' [{"mal_id":\n 7, "a": null} ,5,"{}"]', "B.json"
            ),
            make_landed_object(
                "other", 2, '[{"mal_id": 7.0,"record":"}"}]', 'C,"record":}.json'
            ),
            make_landed_object("other", 2, "[{}]", "a.json.tmp"),
            make_landed_object("other", 2, "[{},]", "broken.json"),
        ],
    ),
    "flatten_catalog_files": QueryCase(
        "pos episodes trailer studio_name",
        [(0, "12", "null", None), (1, '"?"', None, "S")],
        snapshot_files=[
            make_landed_object(
                "all_anime",
                1,
                [
                    {"episodes": 12, "trailer": None},
                    {"episodes": "?", "studio": {"name": "S"}},
                ],
            )
        ],
    ),
    "serve_current_lookups": QueryCase(
        "request_id rows_before rows_after last_day",
        [
            (1, 1, 4, day(3)),
            (2, 1, 2, day(1)),
            (3, 0, 2, day(3)),
            (4, 0, 0, None),
            (5, 0, 0, None),
        ],
        title_history=[make_title_version(1, "Old")],
        counter_history=[make_counter_state(1, make_timestamp(1))],
        score_history=[make_vote_bucket(1, make_timestamp(1), 1, 1)],
        staged_titles=[make_title_version(1, "New", make_timestamp(3))],
        staged_stats=[
            staged(1, make_timestamp(day_num), total=1, scores=make_histogram(2))
            for day_num in (4, 3)
        ],
        report_requests=[
            (1, 1, "ignored", None, None),
            (2, 1, None, day(1), day(2)),
            (3, None, "New", day(9), None),
            (4, None, "new", None, None),
            (5, None, None, None, None),
        ],
    ),
    "apply_loads_atomically": QueryCase(
        "kind load_time records bad_records accepted new_titles new_counters new_buckets",
        [
            ("titles", make_timestamp(1, 8), 2, 1, False, 0, 0, 0),
            ("titles", make_timestamp(1, 9), 3, 0, True, 1, 0, 0),
            ("titles", None, 2, 0, True, 1, 0, 0),
            ("stats", make_timestamp(1, 8), 2, 1, False, 0, 0, 0),
            ("stats", make_timestamp(2, 5), 2, 0, True, 0, 2, 1),
        ],
        title_history=[make_title_version(9, "Known")],
        staged_titles=[
            *(make_title_version(1, title) for title in ("A", "B")),
            *(
                make_title_version(1, title, make_timestamp(1, 8))
                for title in ("A", None)
            ),
            *(
                make_title_version(*pair, make_timestamp(1, 9))
                for pair in [(1, "A"), (1, "A"), (9, "Known")]
            ),
        ],
        staged_stats=[
            staged(1, make_timestamp(1, 8), scores=make_histogram(1)),
            staged(2, make_timestamp(1, 23), scores=make_histogram(None)),
            *(
                staged(
                    1, make_timestamp(2, hour), total=hour % 2, scores=make_histogram(1)
                )
                for hour in (6, 5)
            ),
        ],
    ),
    "validate_staged_stats": QueryCase(
        "load_day documents null_ids unreadable bad_counters bad_histograms accepted",
        [
            (day(1), 2, 0, 0, 0, 0, True),
            (day(2), 2, 1, 0, 2, 1, False),
            (None, 1, 0, 1, 0, 0, False),
        ],
        staged_stats=BORDERLINE,
    ),
    "staged_stats_faults": QueryCase(
        "anime_id field value reason",
        [
            (3, "$.total", "2147483647.5", "out of range"),
            (3, "$.scores[0].votes", '"1"', "quoted"),
            (None, "anime_id", None, "null"),
            (None, "$.dropped", "true", "not a number"),
            (5, "scores", '{"total": 1', "not a JSON object"),
        ],
        staged_stats=BORDERLINE,
    ),
    "unfold_counters": QueryCase(
        "anime_id watching total",
        [(1, -3, 2**31 - 1), (2, 0, 0)],
        staged_stats=BORDERLINE,
    ),
    "unfold_scores": QueryCase(
        "anime_id votes", [(1, 1), (3, 2)], staged_stats=BORDERLINE
    ),
    "refused_titles": QueryCase(
        "id reason",
        [(None, "id is null"), (2, "airing is null"), (3, "aired_to is not a date")],
        staged_titles=[
            make_title_version(None, None),
            make_title_version(1, "", aired_from="2024-02-29 and more"),
            make_title_version(2, "T", airing=None, aired_from="?"),
            make_title_version(3, "T", aired_to="2023-02-29"),
        ],
    ),
}
