"""Tests that the retry recovery summary uses a single join, limiting concurrent buffers per task."""

import re
from datetime import datetime

from snapshotlake.streaming.monitors import _summarize_recoveries
from tests.samples import DAY_1
from tests.support import make_df, get_physical_plan, collect_sorted

EVENT_SCHEMA = (
    "run_date date, mal_id bigint, attempt int, status int, fetched_at timestamp_ntz"
)


def make_timestamp(second):
    return datetime(2024, 2, 1, second=second)


def test_summarizes_recovered_and_pending_requests_with_single_join(spark):
    events = [
        (1, 1, 200, 1),
        (1, 2, 429, 2),
        (1, 2, 429, 2),
        (1, 3, 429, 3),
        (1, 4, 200, 9),
    ]
    events += [
        (2, 1, 200, 1),
        (2, 2, 429, 4),
        (3, 1, 200, 5),
        (4, 1, 429, 6),
        (4, 2, 200, 6),
    ]
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(DAY_1, *row, make_timestamp(second)) for *row, second in events],
    )
    summary_df = _summarize_recoveries(events_df)
    assert (
        len(
            re.findall(r"^\(\d+\) \w+Join", get_physical_plan(summary_df), re.MULTILINE)
        )
        == 1
    )
    assert collect_sorted(summary_df) == [
        (DAY_1, 1, make_timestamp(2), 2, make_timestamp(9), 7.0),
        (DAY_1, 2, make_timestamp(4), 1, None, None),
        (DAY_1, 4, make_timestamp(6), 1, make_timestamp(6), 0.0),
    ]
