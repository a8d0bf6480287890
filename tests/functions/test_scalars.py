"""Tests for the date, storage key and title normalization functions."""

import unicodedata
from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from snapshotlake.functions import dates, keys
from snapshotlake.functions.text import normalize_title
from tests.support import make_df, collect_sorted


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(collect_sorted(df.select("x", expression)))


def test_parse_date_prefix_ignores_utc_offset(spark):
    expected = {
        "2020-04-03T00:00:00+09:00": date(2020, 4, 3),
        "2020-04-03T23:59:59-12:00": date(2020, 4, 3),
        "2024-02-29 and more": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "2019",
        "2019-05",
        "2023-02-29",
        "2020-4-3",
        " 2020-04-03",
        "0000-01-01",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, dates.parse_date_prefix("x"), "string", expected) == expected


def test_null_is_not_flagged_as_invalid_date(spark):
    expected = {None: False, "2020-04-03": False, "": True, "unknown": True}
    assert evaluate(spark, dates.is_invalid_date("x"), "string", expected) == expected


def test_days_and_weeks_ignore_session_time_zone(spark):
    days = {
        datetime(2024, 1, 1): date(2024, 1, 1),
        datetime(2023, 12, 31, 23, 59, 59, 999_999): date(2023, 12, 31),
    }
    assert evaluate(spark, dates.calendar_day("x"), "timestamp_ntz", days) == days
    week_starts = {
        date(2024, 1, 1): date(2024, 1, 1),
        date(2023, 12, 31): date(2023, 12, 25),
    }
    assert evaluate(spark, dates.week_start("x"), "date", week_starts) == week_starts


def test_epoch_millis_treats_naive_datetime_as_utc():
    timestamps = [
        datetime(2024, 3, 1),
        datetime(2024, 3, 1, tzinfo=UTC),
        datetime(2024, 3, 1, 9, tzinfo=timezone(timedelta(hours=9))),
    ]
    assert set(map(dates.epoch_millis, timestamps)) == {1709251200000}


def test_keys_and_paths_are_not_zero_padded(spark):
    day = date(2024, 2, 1)
    assert evaluate(spark, keys.partition_path("x"), "date", [day]) == {day: "2024/2/1"}
    assert keys.format_partition_path(day) == "2024/2/1"
    key = "all_anime/raw/year=2024/month=2/day=1/all_anime.json"
    assert evaluate(spark, keys.object_key("all_anime", "x"), "date", [day]) == {
        day: key
    }
    assert (
        keys.parse_key_date(key)
        == keys.parse_key_date(keys.snapshot_prefix("all_anime", day))
        == day
    )
    path = keys.request_path(keys.STATISTICS_PATH, "x")
    assert evaluate(spark, path, "bigint", [2**40]) == {
        2**40: f"/anime/{2**40}/statistics"
    }


def test_object_key_requires_full_match_and_valid_date(spark):
    valid_key = "a/raw/year=2024/month=2/day=29/b.json"
    invalid_keys = [
        valid_key + ".tmp",
        valid_key + "\n",
        "x/" + valid_key,
        valid_key.upper(),
        valid_key.replace("2024", "2023"),
        valid_key.replace("b.json", "c/b.json"),
        valid_key.replace("month=2", "month=99999999999"),
    ]
    expected = {valid_key: date(2024, 2, 29), **dict.fromkeys(invalid_keys)}
    assert evaluate(spark, keys.extract_key_date("x"), "string", expected) == expected
    with pytest.raises(ValueError, match="not of the form"):
        keys.parse_key_date("all_anime.json")


def test_normalize_title_matches_standard_library(spark):
    titles = [
        " Two \t\r\n Words ",
        "CAFÉ",
        "Café",
        "が",
        "ＡB",
        "İI",
        "ΟΔΟΣ",
        "a b",
        "",
    ]

    def reference_normalize(title):
        lowercased = unicodedata.normalize("NFC", title).lower()
        words = lowercased.translate(str.maketrans("\t\r\n", "   ")).split(" ")
        return " ".join(filter(None, words))

    actual = evaluate(spark, normalize_title("x"), "string", [*titles, None])
    assert actual == {
        None: None,
        **{title: reference_normalize(title) for title in titles},
    }
