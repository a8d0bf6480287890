"""Formats for request paths, object keys and partition values. Date parts are written unpadded."""

import re
from datetime import date
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    regexp_extract,
    when,
)

# Request paths of the service's two endpoints.
PAGE_PATH = "/anime?page=%d&sfw=true"
STATISTICS_PATH = "/anime/%d/statistics"

# Raw object keys have the format DATASET/raw/year=Y/month=M/day=D/NAME.json.
_DATE_PARTITION_PATTERN = r"year=([0-9]{1,4})/month=([0-9]{1,2})/day=([0-9]{1,2})"
_OBJECT_KEY_PATTERN = rf"\A([^/]+)/raw/{_DATE_PARTITION_PATTERN}/[^/]+\.json\z"


def request_path(template: str, number_col: str) -> Column:
    """Substitute an integer column for the ``%d`` placeholder in a request path template."""
    prefix, suffix = template.split("%d")
    return concat(lit(prefix), col(number_col).cast("string"), lit(suffix))


def partition_path(date_col: str) -> Column:
    """Format a date column as a ``Y/M/D`` lake partition path."""
    return concat_ws("/", F.year(date_col), F.month(date_col), F.day(date_col))


def format_partition_path(day: date) -> str:
    """Format a Python date as a ``Y/M/D`` lake partition path."""
    return f"{day.year}/{day.month}/{day.day}"


def object_key(dataset: str, date_col: str) -> Column:
    """Build the object key of a dataset's snapshot from a date column."""
    prefixes = (lit(f"{dataset}/raw/year="), lit("/month="), lit("/day="))
    segments = map(
        concat, prefixes, (F.year(date_col), F.month(date_col), F.day(date_col))
    )
    return concat(*segments, lit(f"/{dataset}.json"))


def snapshot_prefix(dataset: str, day: date) -> str:
    """Return the key prefix of a dataset's snapshot for the given day."""
    return f"{dataset}/raw/year={day.year}/month={day.month}/day={day.day}"


def snapshot_prefix_variants(dataset: str, day: date) -> list[str]:
    """List all key prefixes, zero-padded or not, that ``extract_key_date`` parses as ``day``."""
    years, months, days = (
        {f"{number:0{width}}" for width in range(1, max_width + 1)}
        for number, max_width in ((day.year, 4), (day.month, 2), (day.day, 2))
    )
    date_parts = product(years, months, days)
    return sorted(
        f"{dataset}/raw/year={y}/month={m}/day={d}/" for y, m, d in date_parts
    )


def parse_key_date(key: str) -> date:
    """Parse the partition date from a snapshot prefix or object key."""
    match = re.search(rf"/raw/{_DATE_PARTITION_PATTERN}(/|$)", key)
    if not match:
        raise ValueError(f"{key} is not of the form DATASET/raw/year=Y/month=M/day=D")
    return date(*map(int, match.group(1, 2, 3)))


def extract_key_dataset(key_col: str) -> Column:
    """Extract the dataset name from an object key; empty if the key is malformed."""
    return regexp_extract(key_col, _OBJECT_KEY_PATTERN, 1)


def extract_key_date(key_col: str) -> Column:
    """Extract the partition date from an object key; null if the key or date is invalid."""
    year, month, day = (
        regexp_extract(key_col, _OBJECT_KEY_PATTERN, group) for group in (2, 3, 4)
    )
    date_str = concat_ws("-", lpad(year, 4, "0"), month, day)
    return when(~date_str.startswith("0000"), date_str.try_cast("date"))
