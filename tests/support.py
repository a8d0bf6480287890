"""Helpers for building small tables, comparing results and injecting failures."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapshotlake import queries
from snapshotlake.sources.inputs import INPUT_SCHEMAS, input_path

Rows = Iterable[Mapping | tuple]
"""Each row is a tuple of all column values, or a mapping of column names to non-null values."""


class SimulatedCrash(RuntimeError):
    """Raised to simulate an application crash partway through a job."""


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: str | Path, **tables: Rows) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_path(str(folder), name),
        )
    return str(folder)


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting columns, and sort them with nulls first."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (
        [_to_hashable(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_rows(zip(*column_values, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``collect_sorted``."""
    return sorted(rows, key=lambda row: [_value_sort_key(value) for value in row])


def run_queries(
    spark: SparkSession, data_dir: str, query_names: Iterable[str]
) -> dict[str, Future]:
    """Run queries concurrently, each in its own session, and return completed futures by name."""

    def run_query(name: str) -> pa.Table:
        return queries.get_queries_by_name()[name](
            spark.newSession(), data_dir
        ).toArrow()

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_sql_on_tables(sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against only the given tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result matches the reference SQL run on the input tables in ``data_dir``."""
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    actual_counts = Counter(collect_sorted(actual))
    expected_counts = Counter(collect_sorted(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:2]}, missing {missing[:2]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def list_data_files(folder: str | Path) -> set[Path]:
    """Return the part files under a directory, excluding hidden paths that Spark ignores."""
    return {
        path
        for path in Path(folder).rglob("part-*")
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(folder).parts
        )
    }


def simulate_uncommitted_append(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write the files a completed task leaves if the application is killed before job commit."""
    task_dir = f"{path}/_temporary/0/task_20240201_0001_m_000000"
    df.coalesce(1).write.parquet(task_dir, partitionBy=list(partition_by) or None)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with untruncated filters and schemas."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stopped_at(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash before (or ``after``) the n-th call to a method and assert the block raises."""
    original: Callable = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    # Streaming queries wrap the error in their own exception type, so match on the message.
    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="for the test"
    ):
        yield


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _value_sort_key(value) -> tuple:
    if value is None:
        return ()
    return (
        (tuple(map(_value_sort_key, value)),) if isinstance(value, tuple) else (value,)
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        _value_sort_key(None if isinstance(value, float) else value) for value in row
    ]
    return non_float_key, [_value_sort_key(value) for value in row]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
