"""Row numbers and ranks over groups of any size.

A window function would process each group in a single task. Instead, rows are range-partitioned and
sorted, one file per partition. A row's position is its index in its file plus the row counts of all
preceding files.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from snapshotlake.operators.picks import Order, top_n_per_key
from snapshotlake.schemas import BIGINT, STRING, struct
from snapshotlake.session import get_shuffle_partitions
from snapshotlake.sources.scratch import (
    create_local_dataframe,
    materialize,
    scratch_path,
    store,
)

POSITION = "_position"
SLICE = "_slice"

# Spark pads part numbers to five digits, so more files than this would not sort by name.
_MAX_FILES = 100_000

# The largest per-group limit that Spark applies before the shuffle.
_MAX_PUSHED_LIMIT = 1_000


def write_sorted(df: DataFrame, order: Order, path: str) -> DataFrame:
    """Write ``df`` to a new directory, globally sorted when its files are read in name order.

    Returns the written rows with two extra columns: ``POSITION``, the 1-based global row number,
    and ``SLICE``, which is constant within a file and increases across files.
    """
    spark = df.sparkSession
    if get_shuffle_partitions(spark) > _MAX_FILES:
        partitioned = df.repartitionByRange(_MAX_FILES, *order)
    else:
        partitioned = df.repartitionByRange(*order)
    stored = store(partitioned.sortWithinPartitions(*order), path)
    stored = stored.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )

    # Collects and broadcasts one row per file, so at most about ``_MAX_FILES`` rows.
    row_counts = dict(sorted(stored.groupBy("_file").count().collect()))
    offsets = list(
        zip(row_counts, accumulate(row_counts.values(), initial=1), strict=False)
    )
    offsets_df = create_local_dataframe(
        spark, offsets, struct(_file=STRING, **{SLICE: BIGINT})
    )
    return stored.join(broadcast(offsets_df), "_file").select(
        *df.columns, SLICE, expr(f"{SLICE} + _index AS {POSITION}")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1 in sort order, like ``row_number``."""
    sorted_df = write_sorted(df, [*keys, *order], scratch_path(df.sparkSession))
    numbered = _with_first_position(sorted_df, sorted_df, keys, "_group_start")
    return numbered.select(
        *df.columns, expr(f"{POSITION} - _group_start + 1 AS {output_col}")
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by ``value_col`` descending; ties share a rank and leave a gap."""
    # The row hash lets a long run of ties be split across range partitions.
    order = [*keys, desc(value_col), xxhash64(*df.columns)]
    sorted_df = write_sorted(df, order, scratch_path(df.sparkSession))
    ranked = _with_first_position(sorted_df, sorted_df, keys, "_group_start")
    ranked = _with_first_position(ranked, sorted_df, [*keys, value_col], "_tie_start")
    return ranked.select(
        *df.columns, expr(f"_tie_start - _group_start + 1 AS {output_col}")
    )


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int | None, output_col: str
) -> DataFrame:
    """Return each group's first ``limit`` rows (any size, or ``None`` for all), numbered from 1."""
    if limit is not None and limit < _MAX_PUSHED_LIMIT:
        return top_n_per_key(df, keys, order, limit, output_col)
    numbered = number_rows(df, keys, order, output_col)
    return numbered if limit is None else numbered.where(col(output_col) <= limit)


def _with_first_position(
    df: DataFrame, sorted_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the first position at which each row's ``keys`` occur.

    The first positions are materialized, so Spark knows their size and broadcasts them if small.
    Otherwise, having ``SLICE`` in the join key spreads keys that span files across tasks.
    """
    if not keys:
        return df.withColumn(output_col, lit(1))
    per_slice = sorted_df.groupBy(*keys, SLICE).agg(F.min(POSITION).alias(output_col))
    offsets = materialize(
        per_slice.withColumn(
            output_col, F.min(output_col).over(Window.partitionBy(*keys))
        )
    )
    aliases = {column: f"_first_{column}" for column in (*keys, SLICE)}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return df.join(offsets.withColumnsRenamed(aliases), expr(condition)).drop(
        *aliases.values()
    )
