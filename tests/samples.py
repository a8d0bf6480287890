"""Builders for sample API responses, snapshots and staged rows. All values are synthetic."""

import json
from datetime import date, datetime, time

from snapshotlake import schemas
from snapshotlake.schemas import COUNTERS
from snapshotlake.sources.service import ReplayService
from tests.support import make_df

DAY_1, DAY_2, DAY_10 = (date(2024, 2, day) for day in (1, 2, 10))


def noon(day):
    return datetime.combine(day, time(12))


def entry(mal_id, title="Alpha", **more):
    """Build a catalog page entry."""
    aired = {"from": "2020-04-03T00:00:00+09:00", "to": None}
    return {"mal_id": mal_id, "title": title, "airing": False, "aired": aired, **more}


def make_page_body(*entries, last=1):
    return json.dumps({"pagination": {"last_visible_page": last}, "data": entries})


def statistics(total, votes=None, **more):
    """Build the ``data`` payload of a statistics document; ``votes`` maps scores to vote counts."""
    buckets = [
        {"score": k, "votes": n, "percentage": 50.0} for k, n in (votes or {}).items()
    ]
    return {**dict.fromkeys(COUNTERS, 0), "total": total, "scores": buckets, **more}


def make_stats_body(total, votes=None, **more):
    return json.dumps({"data": statistics(total, votes, **more)}, indent=1)


def make_response_log(*responses):
    """Build response log rows from ``(day, page or id, attempt, status, body)`` tuples."""
    return [
        (i, day, key, attempt, status, noon(day), body)
        for i, (day, key, attempt, status, body) in enumerate(responses)
    ]


CATALOG_LOG = make_response_log(
    (DAY_1, 1, 1, 429, None),
    (
        DAY_1,
        2,
        1,
        200,
        make_page_body(entry(3, "Gamma", episodes=24), entry(1, "Alpha II")),
    ),
    (
        DAY_1,
        1,
        2,
        200,
        make_page_body(
            entry(1, episodes=12), {"mal_id": 9}, entry(2, "Beta"), entry(None)
        ),
    ),
    (DAY_1, 3, 1, 500, None),
    (DAY_1, 4, 1, 429, None),
    (DAY_1, 5, 1, 200, "<html>"),
    (DAY_10, 1, 1, 200, make_page_body(entry(1))),
)
STATS_LOG = make_response_log(
    (DAY_1, 1, 1, 200, make_stats_body(10, {9: 1, 10: 3}, rewatch={"total": 2})),
    (DAY_1, 2, 1, 404, None),
    (DAY_1, 8, 1, 200, make_stats_body(80)),
    (DAY_10, 1, 1, 200, make_stats_body(11.0, {10: 4})),
)


def make_logged_service(spark, catalog_log=CATALOG_LOG, stats_log=STATS_LOG):
    return ReplayService(
        make_df(spark, schemas.CATALOG_RESPONSES, catalog_log),
        make_df(spark, schemas.STATS_RESPONSES, stats_log),
    )


def make_catalog_records(*records):
    """Build sequentially numbered catalog snapshot rows from ``(day, id, title)`` tuples."""
    return [
        {
            "record_no": i,
            "snapshot_date": day,
            "mal_id": mal_id,
            "title": title,
            "airing": False,
        }
        for i, (day, mal_id, title) in enumerate(records)
    ]


def make_stats_documents(*documents):
    """Build sequentially numbered statistics snapshot rows from ``(day, id, data)`` tuples."""
    return [(i, *document) for i, document in enumerate(documents)]


def make_staged_title(day, mal_id, title, airing=False, **more):
    return {
        "id": mal_id,
        "title": title,
        "airing": airing,
        "load_date": noon(day),
        **more,
    }


def make_staged_document(day, mal_id, total, votes=None, **more):
    return mal_id, json.dumps(statistics(total, votes, **more)), noon(day)
