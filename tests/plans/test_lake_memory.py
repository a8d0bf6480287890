"""The scores table is written without any task buffering all of its input rows."""

from datetime import timedelta
from unittest import mock

import pytest

from snapshotlake import schemas
from snapshotlake.functions.keys import format_partition_path
from snapshotlake.queries.common import RUN_TIME
from tests.samples import DAY_1
from tests.support import make_df, collect_sorted

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize(("count", "regrouped"), [(31, False), (40, True)])
def test_interleaved_days_use_concurrent_writers_or_repartition(
    spark, lake, count, regrouped
):
    days = [DAY_1 + timedelta(offset) for offset in range(count)]
    data = {"scores": [{"score": 7, "votes": 3, "percentage": 100.0}]}
    input_rows = [(i, day, i, data) for i, day in enumerate(days * 2)]
    documents_df = make_df(spark, schemas.STATS_SNAPSHOTS, input_rows)
    base_conf = spark.conf.getAll
    with mock.patch.object(lake.scores, "write", wraps=lake.scores.write) as write_spy:
        report = lake.write_scores(documents_df.coalesce(1), RUN_TIME, days)

    write_conf = write_spy.call_args.args[0].sparkSession.conf.getAll
    assert (
        write_conf == base_conf | {MAX_WRITERS_KEY: "32"}
        and spark.conf.getAll == base_conf
    )
    assert write_spy.call_args.kwargs["regroup"] == regrouped
    assert report.rows_written == len(input_rows)
    expected = [(i, format_partition_path(day)) for i, day, *_ in input_rows]
    assert collect_sorted(lake.scores.read(), "mal_id", "partition_path") == expected
