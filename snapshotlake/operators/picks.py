"""Deduplication and top-N selection per key. Each operator reduces rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **also: Column
) -> DataFrame:
    """Return the full row with the smallest ``order`` values per key; nulls sort first.

    Keyword arguments add aggregates computed over all rows of the key.
    """
    return _select_row_per_key(min_by, rows, keys, order, also)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **also: Column
) -> DataFrame:
    """Return the full row with the largest ``order`` values per key; nulls sort first.

    Keyword arguments add aggregates computed over all rows of the key.
    """
    return _select_row_per_key(max_by, rows, keys, order, also)


def nulls_last_order(*columns: str) -> list[Column]:
    """Build an ordering for ``first_per_key`` that sorts nulls last in each column."""
    return [
        F.expr(expr) for column in columns for expr in (f"{column} IS NULL", column)
    ]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key in sort order, numbered from 1 in ``output_col``.

    Spark applies limits of up to 1,000 within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, row_number).where(col(output_col) <= limit)


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to insert so that ``target`` contains every ``source`` key exactly once.

    Source rows are deduplicated by key, keeping the smallest ``order_cols`` values with nulls last.
    Both sides of the anti join have unique keys, so it cannot be skewed.
    """
    source_cols = [name for name in source.columns if name not in keys]
    value_cols = [name for name in target.columns if name not in keys]
    if len(source_cols) == 1:
        deduped = source.groupBy(*keys).agg(F.min(source_cols[0]).alias(source_cols[0]))
    elif len(value_cols) == 1 and [
        dict(source.dtypes)[name] for name in order_cols
    ] == ["bigint"]:
        # Unlike a struct, scalar values let Spark use hash aggregation instead of sort aggregation.
        sort_key = coalesce(order_cols[0], lit(2**63 - 1))
        deduped = source.groupBy(*keys).agg(
            min_by(value_cols[0], sort_key).alias(value_cols[0])
        )
    else:
        deduped = first_per_key(source, keys, nulls_last_order(*order_cols))
    return deduped.join(target.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )


def _select_row_per_key(
    agg_func,
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    also: dict[str, Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    extras = [column.alias(name) for name, column in also.items()]
    deduped = rows.groupBy(*keys).agg(
        agg_func(payload, struct(*order)).alias("_row"), *extras
    )
    return deduped.select(*keys, "_row.*", *also)
