"""Profile the fields and types of JSON records with an unknown schema."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapshotlake.schemas import BIGINT, STRING, struct
from snapshotlake.session import pickle_package_by_value

pickle_package_by_value(__name__)

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "float",
}


def count_json_values(
    df: DataFrame, json_column: str, group_columns: Sequence[str]
) -> DataFrame:
    """Count the values inside the object elements of JSON arrays, by ``path`` and ``kind``.

    Returns partial ``occurrences`` per batch and ``group_columns``, for the caller to sum. Strings
    that are not JSON arrays are ignored. SQL would need one pass per nesting level, so the traversal
    runs on Arrow batches instead and only the counts are shuffled. JSON nested too deeply for Python
    (thousands of levels) fails the job rather than being silently skipped.
    """
    counts_schema = struct(path=STRING, kind=STRING, occurrences=BIGINT)
    schema = StructType([*df.select(*group_columns).schema, *counts_schema])
    arrow_schema = to_arrow_schema(schema)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for *group, content in zip(*batch.to_pydict().values(), strict=True):
                for path, json_type, occurrences in _walk(_records(content)):
                    counts[(*group, path, json_type)] += occurrences
            rows = [
                dict(zip(schema.names, (*key, n), strict=True))
                for key, n in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.select(*group_columns, json_column).mapInArrow(count_per_batch, schema)


def build_shape_decoder() -> json.JSONDecoder:
    """Build a strict decoder that accepts integers of any length, preserving only their type."""
    return json.JSONDecoder(parse_int=len, parse_constant=_reject_constant)


def _records(content: str | None) -> list[dict]:
    try:
        parsed = build_shape_decoder().decode(content or "")
    except json.JSONDecodeError:
        return []
    return (
        [item for item in parsed if isinstance(item, dict)]
        if isinstance(parsed, list)
        else []
    )


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("not a JSON number", constant, 0)


def _walk(records: list[dict]) -> Iterator[tuple[str, str, int]]:
    """Yield ``(path, type, count)``, traversing by path to count each path's values in bulk."""
    pending = _group_values_by_path("", records)
    while pending:
        path, values = pending.pop()
        type_counts = Counter(map(type, values))
        for value_type, occurrences in type_counts.items():
            yield path, _JSON_TYPE_NAMES[value_type], occurrences
        if dict in type_counts:
            pending += _group_values_by_path(
                f"{path}.", [value for value in values if isinstance(value, dict)]
            )
        if list in type_counts:
            elements = [
                item for value in values if isinstance(value, list) for item in value
            ]
            pending.append((f"{path}[]", elements))


def _group_values_by_path(prefix: str, objects: list[dict]) -> list[tuple[str, list]]:
    values = defaultdict(list)
    for obj in objects:
        for name, value in obj.items():
            values[name].append(value)
    # Field names may contain unpaired surrogates, which UTF-8 cannot encode.
    return [
        (prefix + name.encode(errors="replace").decode(), v)
        for name, v in values.items()
    ]
