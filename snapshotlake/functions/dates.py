"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    trunc,
    when,
)

# A plain cast would also accept ``2019`` and ``2019-4-3`` as dates.
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"


def date_literal(day: date) -> str:
    """Format a date as a SQL literal. Unlike ``lit``, this is correct for any calendar year."""
    return f"DATE '{day.isoformat()}'"


def parse_date_prefix(text_col: str) -> Column:
    """Parse a string column's ``YYYY-MM-DD`` prefix, ignoring UTC offsets; null if invalid."""
    prefix = substring(text_col, 1, 10)
    return when(prefix.rlike(_ISO_DATE_PATTERN), prefix.try_cast("date"))


def is_invalid_date(text_col: str) -> Column:
    """Check whether a string column is non-null but does not start with a valid date."""
    return isnotnull(text_col) & isnull(parse_date_prefix(text_col))


def calendar_day(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def week_start(day: str) -> Column:
    """Truncate a date column to the start of its week (Monday)."""
    return trunc(day, "week")


def descending_time_key(timestamp_col: str) -> Column:
    """Return an ascending sort key that orders timestamps latest first, with nulls last."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return struct(isnull(timestamp_col), epoch - col(timestamp_col))


def epoch_millis(moment: datetime) -> int:
    """Convert a datetime to Unix epoch milliseconds, treating naive datetimes as UTC."""
    return round(moment.replace(tzinfo=moment.tzinfo or UTC).timestamp() * 1000)
