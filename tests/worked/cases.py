"""Helpers for building input rows and running query test cases. All values are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from snapshotlake import queries
from snapshotlake.schemas import COUNTERS
from tests.support import sort_rows, collect_sorted, write_tables

_record_counter = count()


def day(day_num):
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day_num)


def make_timestamp(day_num, hours=0, **timedelta_kwargs):
    return datetime(2024, 1, day_num) + timedelta(hours=hours, **timedelta_kwargs)


def make_title_version(title_id, title, loaded_at=None, airing=False, **overrides):
    return {
        "id": title_id,
        "title": title,
        "airing": airing,
        "load_date": loaded_at,
        **overrides,
    }


def make_counter_state(anime_id, loaded_at, **counters):
    return {
        "anime_id": anime_id,
        "load_date": loaded_at,
        **dict.fromkeys(COUNTERS, 0),
        **counters,
    }


def make_vote_bucket(anime_id, loaded_at, score, votes):
    return anime_id, score, votes, 1.0, loaded_at


def make_catalog_record(day_num, mal_id, title="T", **overrides):
    """Build a catalog record with the next record number."""
    fields = {"mal_id": mal_id, "title": title, "airing": False, **overrides}
    return {"record_no": next(_record_counter), "snapshot_date": day(day_num), **fields}


def make_stats_document(day_num, mal_id, total=0, votes=(), **counters):
    """Build a statistics document with the next record number. Bucket percentages default to 1.0."""
    buckets = [
        dict(zip(("score", "votes", "percentage"), (*bucket, 1.0))) for bucket in votes
    ]
    data = {**dict.fromkeys(COUNTERS, 0), "total": total, "scores": buckets, **counters}
    return next(_record_counter), day(day_num), mal_id, data


def no_data(day_num, mal_id):
    return next(_record_counter), day(day_num), mal_id, None


def staged(anime_id, loaded_at, **fields):
    return anime_id, json.dumps({**dict.fromkeys(COUNTERS, 0), **fields}), loaded_at


def make_response(key, status, attempt=1, seconds=0, data=None, run=1):
    body = None if data is None else json.dumps({"data": data})
    return (
        next(_record_counter),
        day(run),
        key,
        attempt,
        status,
        make_timestamp(run, seconds=seconds),
        body,
    )


def make_landed_object(dataset, day_num, content, filename="a.json"):
    text = content if isinstance(content, str) else json.dumps(content)
    return f"{dataset}/raw/year=2024/month=1/day={day_num}/{filename}", text


class QueryCase:
    """A query's input tables and the expected rows for selected output columns."""

    def __init__(self, columns, expected, **tables):
        self.columns = columns.split()
        self.expected = expected
        self.tables = tables

    def check(self, result):
        expected = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in sort_rows(self.expected)
        ]
        assert collect_sorted(result, *self.columns) == expected


def run_cases(spark, cases, request, tmp_path_factory):
    """Run the selected cases concurrently and return completed futures keyed by query name."""

    def run_query(name, tmp_dir):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        data_dir = write_tables(tmp_dir, **cases[name].tables)
        return queries.get_queries_by_name()[name](session, data_dir).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }
