"""Flatten JSON objects with an unknown schema into columns."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    to_variant_object,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from snapshotlake.functions.columns import quote_identifier
from snapshotlake.functions.json_values import cast_variant
from snapshotlake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, VARIANT

Path = tuple[str, ...]

# Numbers with up to this many digits round-trip through a double without losing precision.
_DOUBLE_DIGITS = 15

# A value's variant type. Object fields are truncated to keep the number of distinct types low, and
# integers too large for a double are tagged with their maximum precision.
_VALUE_TYPE_SQL = f"""CASE WHEN schema_of_variant(value) <> 'BIGINT'
                 THEN substring_index(schema_of_variant(value), 'OBJECT', 1)
                 WHEN abs(TRY_CAST(value AS DOUBLE)) < 1E{_DOUBLE_DIGITS} THEN 'BIGINT'
                 ELSE 'BIGINT(19)' END"""

_SCALAR_TYPES = {
    "BIGINT": BIGINT,
    "DECIMAL": DOUBLE,
    "DOUBLE": DOUBLE,
    "STRING": STRING,
    "BOOLEAN": BOOLEAN,
}


class FlattenedField(NamedTuple):
    """A column of a flattened table and the JSON path it is extracted from."""

    path: Path
    column: str
    type: DataType


def flatten_json(df: DataFrame, json_col: str, drop: Collection[str] = ()) -> DataFrame:
    """Replace a column of JSON objects with one column per inferred field, excluding ``drop``."""
    taken = [name for name in df.columns if name != json_col]
    return with_field_columns(
        df, json_col, infer_new_fields(df, json_col, drop, taken=taken)
    )


def infer_new_fields(
    df: DataFrame,
    json_col: str,
    drop: Collection[str] = (),
    existing_fields: Sequence[FlattenedField] = (),
    taken: Collection[str] = (),
) -> list[FlattenedField]:
    """Infer the fields needed, beyond ``existing_fields``, to store every value in ``json_col``.

    Nested objects are flattened recursively into underscore-joined names; arrays are left intact. A
    name that collides with another path or with ``taken`` gets a suffix. A field with a single JSON
    type gets the matching Spark type; otherwise it is a variant. An existing field whose type no
    longer fits all its values gets an additional variant column. ``df`` is scanned once per nesting
    level. Field names are collected to the driver, so object keys must be schema rather than data.
    """
    existing_types = defaultdict(list)
    for field in existing_fields:
        existing_types[field.path].append(field.type)
    new_types = {
        path: VARIANT if existing_types[path] else _resolve_column_type(kinds)
        for path, kinds in sorted(_collect_variant_types(df, json_col, drop).items())
        if not any(_can_cast_losslessly(dtype, kinds) for dtype in existing_types[path])
    }
    column_names = _unique_column_names(new_types, taken)
    return [
        FlattenedField(path, column_names[path], dtype)
        for path, dtype in new_types.items()
    ]


def with_field_columns(
    df: DataFrame, json_col: str, fields: Sequence[FlattenedField]
) -> DataFrame:
    """Replace a column of JSON objects with ``fields``; incompatible values become null."""
    other_cols = [name for name in df.columns if name != json_col]
    values = [
        _extract_path(json_col, field.path).alias(f"_{i}")
        for i, field in enumerate(fields)
    ]
    typed = [
        cast_variant(col(f"_{i}"), f.type).alias(f.column) for i, f in enumerate(fields)
    ]
    return df.select(*other_cols, *values).select(*other_cols, *typed)


def unpivot_fields(
    df: DataFrame, fields: Sequence[FlattenedField], keys: Sequence[str]
) -> DataFrame:
    """Unpivot a flattened table to one row per non-null value, with ``keys`` and dotted ``field``.

    One of ``number_value``, ``text_value``, ``boolean_value`` and ``array_size`` is populated,
    depending on the value's JSON type.
    """
    cols_by_path = defaultdict(list)
    for field in sorted(fields, key=lambda field: field.type != VARIANT):
        cols_by_path[field.path].append(
            _as_variant(col(quote_identifier(field.column)), field.type)
        )
    entries = (
        struct(lit(".".join(path)).alias("field"), coalesce(*values).alias("value"))
        for path, values in cols_by_path.items()
    )
    value = col("value")
    value_cols = {
        "number_value": cast_variant(value, DOUBLE),
        "text_value": cast_variant(value, STRING),
        "boolean_value": cast_variant(value, BOOLEAN),
        "array_size": array_size(value.try_cast(ArrayType(VARIANT))),
    }
    unpivoted = df.select(*keys, inline(array(*entries))).withColumns(value_cols)
    return unpivoted.drop("value").dropna("all", subset=list(value_cols))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a flattened table to ``schema``; missing columns and incompatible values become null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            return lit(None).cast(target_type)
        column = col(quote_identifier(name))
        if source_types[name] == target_type:
            return column
        return cast_variant(_as_variant(column, source_types[name]), target_type)

    return df.select(
        *(cast_column(field.name, field.dataType).alias(field.name) for field in schema)
    )


def _collect_variant_types(
    df: DataFrame, json_col: str, drop: Collection[str]
) -> dict[Path, set[str]]:
    """Collect the variant types at each path that has at least one non-object value."""
    level = df.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS path", f"{json_col} AS value"
    )
    kinds_by_path = defaultdict(set)
    has_objects = True
    while has_objects:
        level = (
            level.selectExpr("path", "explode(TRY_CAST(value AS MAP<STRING, VARIANT>))")
            .where((size("path") > 0) | ~col("key").isin(list(drop)))
            .selectExpr("array_append(path, key) AS path", "value")
        )
        type_rows = level.selectExpr("path", _VALUE_TYPE_SQL).distinct().collect()
        for path, kind in type_rows:
            kinds_by_path[tuple(path)].add(kind or "OBJECT")
        has_objects = any(not kind for _, kind in type_rows)
    return {
        path: kinds - {"OBJECT", "VOID"}
        for path, kinds in kinds_by_path.items()
        if "OBJECT" not in kinds or kinds - {"OBJECT", "VOID"}
    }


def _resolve_column_type(kinds: set[str]) -> DataType:
    types = {_to_spark_type(kind) for kind in kinds - {"ARRAY<VOID>"}}
    if len(types) != 1:
        return VARIANT
    (dtype,) = types
    return (
        dtype if isinstance(dtype, ArrayType) or "ARRAY<VOID>" not in kinds else VARIANT
    )


def _to_spark_type(kind: str) -> DataType:
    if kind.startswith("ARRAY<"):
        element_type = _to_spark_type(kind.removeprefix("ARRAY<").removesuffix(">"))
        # Variants report mixed integers and decimals as one type, so a cast would conflate them.
        return VARIANT if element_type in (VARIANT, DOUBLE) else ArrayType(element_type)
    if kind.startswith("DECIMAL") and not _fits_double(kind):
        return VARIANT
    return _SCALAR_TYPES.get(kind.split("(")[0], VARIANT)


def _fits_double(kind: str) -> bool:
    match = re.match(r"DECIMAL\((\d+)", kind)
    return int(match[1]) <= _DOUBLE_DIGITS if match else kind in ("BIGINT", "DOUBLE")


def _can_cast_losslessly(target_type: DataType, kinds: set[str]) -> bool:
    """Return whether every variant type in ``kinds`` casts to ``target_type`` without loss."""
    if target_type == DOUBLE:
        return all(map(_fits_double, kinds))
    if isinstance(target_type, ArrayType):
        kinds = kinds - {"ARRAY<VOID>"}
    return target_type == VARIANT or all(
        _to_spark_type(kind) == target_type for kind in kinds
    )


def _extract_path(json_col: str, path: Path) -> Column:
    value = col(json_col)
    for name in path:
        value = try_element_at(value.try_cast("map<string, variant>"), lit(name))
    return value


def _as_variant(column: Column, dtype: DataType) -> Column:
    return (
        to_variant_object(column)
        if isinstance(dtype, ArrayType)
        else column.cast(VARIANT)
    )


def _unique_column_names(
    paths: Collection[Path], taken: Collection[str]
) -> dict[Path, str]:
    """Assign unique names, ignoring case. On collision, prefer the deepest lowercase path."""
    used_names = {name.lower() for name in taken} | {""}

    def sort_key(path: Path) -> tuple:
        name = "_".join(path)
        return name.lower() in used_names, name != name.lower(), -len(path), path

    column_names = {}
    for path in sorted(paths, key=sort_key):
        base_name = "_".join(path)
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        column_names[path] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(column_names[path].lower())
    return column_names
