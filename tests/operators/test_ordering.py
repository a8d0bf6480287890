"""Distributed row numbering, ranking and as-of joins match their single-task equivalents."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank

from snapshotlake.operators.as_of import as_of_join
from snapshotlake.operators.ordering import (
    POSITION,
    limit_per_group,
    number_rows,
    rank_descending,
    write_sorted,
)
from tests.support import list_data_files, make_df, sort_rows, collect_sorted


@pytest.fixture
def lopsided(spread_out):
    """Return a DataFrame skewed toward one group and one value, with nulls in both columns."""
    return spread_out.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 4 > 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 7) END AS team",
        "CASE WHEN id % 3 > 0 THEN 5 WHEN id % 11 > 0 THEN hash(id) % 20 END AS points",
    )


def test_write_sorted_file_names_follow_sort_order(lopsided, folder):
    written_df = write_sorted(lopsided, [desc("id")], f"{folder}/sorted")
    files = sorted(list_data_files(folder))
    assert len(files) > 1
    ids = [row_id for path in files for row_id in pq.read_table(path)["id"].to_pylist()]
    assert ids == list(reversed(range(3_000)))
    assert collect_sorted(written_df, POSITION, "id") == list(enumerate(ids, start=1))


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_row_numbers_and_ranks_match_window_functions(lopsided, groups):
    window = Window.partitionBy(*groups)
    numbered_df = lopsided.withColumn(
        "n", F.row_number().over(window.orderBy("points", "id"))
    )
    assert collect_sorted(
        number_rows(lopsided, groups, ["points", "id"], "n")
    ) == collect_sorted(numbered_df)
    ranked_df = lopsided.withColumn("n", rank().over(window.orderBy(desc("points"))))
    assert collect_sorted(
        rank_descending(lopsided, groups, "points", "n")
    ) == collect_sorted(ranked_df)


@pytest.mark.parametrize("count", [0, 3, 1_500, None])
def test_limit_per_group_supports_any_limit(lopsided, count):
    row_number = F.row_number().over(Window.partitionBy("team").orderBy("id"))
    numbered_rows = collect_sorted(lopsided.withColumn("n", row_number))
    expected = [row for row in numbered_rows if count is None or row[-1] <= count]
    assert (
        collect_sorted(limit_per_group(lopsided, ["team"], ["id"], count, "n"))
        == expected
    )


@pytest.mark.parametrize("hot", [False, True])
def test_as_of_join_matches_brute_force(spread_out, request, hot):
    if hot:
        request.getfixturevalue("small_shards")
    choice = random.Random(1).choice
    keys = [1] * 8 + [2, 3, None]
    times = [None, *range(60), *[30] * 40]
    events = [(choice(keys), choice(times), i) for i in range(600)]
    versions = {
        (choice(keys), choice(times)): choice([None, "a", "b", "c"]) for _ in range(12)
    }

    def get_version_as_of(key, ts):
        start_times = [
            t for k, t in versions if k == key and None not in (key, ts, t) and t <= ts
        ]
        return (
            (max(start_times), versions[key, max(start_times)])
            if start_times
            else (None, None)
        )

    version_rows = [(key, since, name) for (key, since), name in versions.items()]
    joined_df = as_of_join(
        make_df(spread_out, "key int, at int, number int", events),
        make_df(spread_out, "key int, since int, name string", version_rows),
        ["key"],
        "at",
        "since",
    )
    assert collect_sorted(joined_df) == sort_rows(
        (*event, *get_version_as_of(*event[:2])) for event in events
    )
