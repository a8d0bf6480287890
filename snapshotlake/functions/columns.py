"""Helpers for expressions over multiple columns or array elements."""

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, columns)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a numeric array."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
